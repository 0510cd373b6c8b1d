"""Tell a text's language by summing over every way to cut its words into pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, uniform
from marketlake.llm.tokens import BLANK, MODEL, vocabulary
from marketlake.session import ship_package, stored

#: Documents of each language to learn from, on average, and passes over their words.
SAMPLE, PASSES = 500, 3
#: What every piece counts for in every language before any text is seen.
PRIOR = 0.02
#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Characters whose words are scored together.
AT_ONCE = 2_000_000

WORDS = re.compile(r"[^\W\d_]+")


class Pieces:
    """A fixed vocabulary, as a tree that many places of a text walk down at once."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted({p for p in pieces if p == p.lower() and (p == BLANK or p.removeprefix(BLANK).isalpha())})
        nodes = {"": 0}
        for piece in self.pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = sorted(((nodes[p[:-1]] << 21) + ord(p[-1]), node) for p, node in nodes.items() if p)
        self.steps, self.next = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[p] for p in self.pieces]] = np.arange(len(self.pieces))

    def __len__(self) -> int:
        """Pieces, and one for any letter that is none."""
        return len(self.pieces) + 1

    def found(self, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of every piece in a text of code points;
        ``room`` is what is left of the word at each of them."""
        at, node, length, out = np.arange(len(text)), np.zeros(len(text), np.int64), 0, []
        while len(at) and len(self.steps):
            step = (node << 21) + text[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, node, length = at[known], self.next[place[known]], length + 1
            if length == 1:
                alone = np.ones(len(text), bool)
                alone[at[self.piece[node] >= 0]] = False
            whole = self.piece[node] >= 0
            out.append((at[whole], np.full(whole.sum(), length), self.piece[node[whole]]))
            further = room[at] > length
            at, node = at[further], node[further]
        alone = np.flatnonzero(alone) if out else np.arange(len(text))
        out.append((alone, np.ones(len(alone), np.int64), np.full(len(alone), len(self.pieces))))
        return tuple(np.concatenate(x) for x in zip(*out))


def path_sums(word: np.ndarray, start: np.ndarray, end: np.ndarray, weight: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every place of every word, the logarithm of the summed probabilities
    of all ways to get there from the word's start: the forward algorithm.

    Words come with the longest first, so those that reach a place are the first ones.
    """
    order = np.lexsort((word, end))
    word, start, end, weight = word[order], start[order], end[order], weight[order]
    sums = np.zeros((sizes[0] + 1, len(sizes), weight.shape[1]))
    cuts = np.searchsorted(end, np.arange(1, sizes[0] + 2))
    for place, (i, j) in enumerate(zip(cuts, cuts[1:]), 1):
        w, before = word[i:j], sums[place - 1]
        ways = np.exp(sums[start[i:j], w] - before[w] + weight[i:j])
        first = np.flatnonzero(np.r_[True, w[1:] != w[:-1]])
        sums[place, : len(first)] = before[: len(first)] + np.log(np.add.reduceat(ways, first))
    return sums


def batches_of(words: list[str], languages: int) -> Iterator[np.ndarray]:
    """Places of words in the list, the longest first, in portions that fit into memory."""
    sizes = np.array([len(w) for w in words], np.int64)
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        n = max(1, AT_ONCE // languages // (int(sizes[order[0]]) + 2))
        yield order[:n]
        order = order[n:]


class LanguageModel:
    """Probabilities of the pieces in each language.

    A word is likely in a language if its pieces are, summed over all ways to
    cut it.  No piece reaches over a blank, so a text's likelihood is the
    product of its words'.
    """

    def __init__(self, pieces: Pieces, languages: list[str]):
        self.pieces, self.languages = pieces, languages
        self.weights = np.full((len(pieces), len(languages)), -np.log(len(pieces)))

    def fit(self, counts: np.ndarray) -> None:
        """Take how often each piece is used in each language."""
        counts = counts + PRIOR
        self.weights = np.log(counts / counts.sum(0))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, ...]:
        marked = [BLANK + w for w in words]
        text = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) for w in marked])
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        at, length, piece = self.pieces.found(text, (first + sizes)[word] - np.arange(len(text)))
        start = at - first[word[at]]
        return word[at], start, start + length, piece, sizes

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """Logarithm of every word's probability in every language."""
        out = np.empty((len(words), len(self.languages)))
        for own in batches_of(words, len(self.languages)):
            word, start, end, piece, sizes = self._lattice([words[i] for i in own])
            out[own] = path_sums(word, start, end, self.weights[piece], sizes)[sizes, np.arange(len(sizes))]
        return out

    def uses(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in words that stand so often in each language."""
        out = np.zeros(self.weights.shape)
        for own in batches_of(words, len(self.languages)):
            word, start, end, piece, sizes = self._lattice([words[i] for i in own])
            weight, size = self.weights[piece], sizes[word]
            there = path_sums(word, start, end, weight, sizes)
            back = path_sums(word, size - end, size - start, weight, sizes)
            share = np.exp(there[start, word] + weight + back[size - end, word] - there[size, word]) * counts[own][word]
            out += np.stack([np.bincount(piece, column, len(out)) for column in share.T], axis=1)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Every text's likeliest language and how sure it is."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        totals, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for owners, words in words_of(texts):
            codes, distinct = pd.factorize(np.array(words, object))
            scores = self.likelihoods(distinct.tolist())[codes]
            first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            totals[owners[first]] += np.add.reduceat(scores, first)
            seen[owners[first]] = True
        best = totals.argmax(1)
        sure = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if s else UNDETERMINED for b, s in zip(best, seen)], np.where(seen, sure, 0.0)


def words_of(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words of texts in lower case, with the number of their text, in portions of bounded size."""
    owners, words, size = [], [], 0
    for i, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            # a very long text is cut where a word ends
            end = WORDS.match(text, at + AT_ONCE) if len(text) - at > AT_ONCE else None
            end = end.end() if end else min(len(text), at + AT_ONCE)
            found = WORDS.findall(normalize("NFC", text[at:end]).lower())
            if not "".join(found).isalpha():
                # the pattern also takes signs such as fractions for letters
                found = [x for w in found for x in "".join(c if c.isalpha() else " " for c in w).split()]
            owners.append(np.full(len(found), i))
            words += found
            size, at = size + end - at, end
            if size >= AT_ONCE:
                if words:
                    yield np.concatenate(owners), words
                owners, words, size = [], [], 0
    if words:
        yield np.concatenate(owners), words


def sampled_words(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Words of about :data:`SAMPLE` documents of each language: ``word`` and
    ``counts``, how often it stands in each of ``languages``."""

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([[w for _, part in words_of([t]) for w in part] for t in texts], dtype=object)

    sizes = docs.groupBy("lang").agg(F.count("*").alias("_size"))
    some = docs.join(F.broadcast(sizes), "lang").where(uniform(F.col("doc_id")) * F.col("_size") < SAMPLE)
    rows = some.select("lang", F.explode(words("text")).alias("word"))
    return rows.groupBy("word").agg(F.array(*(F.count(F.when(F.col("lang") == x, 1)) for x in languages)).alias("counts"))


def learn_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """A model fitted to documents (``doc_id``, ``text``, ``lang``) of known language.

    A sample of :data:`SAMPLE` documents per language suffices.  Pieces that a
    language uses are counted over all ways to cut its words, each way as
    likely as the probabilities of the pass before make it (expectation
    maximisation).  Tasks hand over sums per piece; no text reaches the driver.
    Rows without text or language are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    model = LanguageModel(Pieces([BLANK, *vocabulary(model_file)]), languages)
    if not languages:
        return model
    words = stored(sampled_words(docs, languages), "words")
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum(shared.value.uses(b["word"].tolist(), np.stack(b["counts"].to_numpy())) for b in batches if len(b))
            if isinstance(total, np.ndarray):
                piece, language = np.nonzero(total)
                yield pd.DataFrame({"piece": piece, "language": language, "n": total[piece, language]})

        sums = words.mapInPandas(uses, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n"))
        found, counts = sums.toPandas(), np.zeros(model.weights.shape)
        counts[found["piece"], found["language"]] = found["n"]
        model.fit(counts)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc`` (the row of ``docs`` as a struct), ``lang_pred`` and ``score`` for every row.

    The whole text counts, and nothing but the text.  ``score`` is the
    probability of the language among those learned, all equally common.
    Texts that are null or hold no letter are ``und`` with a score of 0, and
    so are all texts if no language was learned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        language, score = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": language, "score": score})

    return docs.select(F.struct("*").alias("doc"), predicted("text").alias("_found")).select("doc", "_found.*")


def is_held_out(doc_id: Column) -> Column:
    """The fourth of the documents that nothing is learned from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out fourth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    rows = predict_languages(docs.select("doc_id", "text"), model)
    return rows.select("doc.doc_id", is_held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")
