"""Score texts for toxicity with a small recurrent network, trained here."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from sys import intern
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, uniform
from marketlake.session import ship_package

#: Words per window, words from one window to the next, size of a state.
WINDOW, STRIDE, STATE = 64, 48, 8
#: Numbers per word and per character group, slots for the latter, most words known by themselves.
WORD_SIZE, CHARS_SIZE, CHAR_SLOTS, MOST_WORDS = 8, 8, 1 << 15, 50_000
#: Labelled documents to learn from, at most.
SAMPLE = 4_000
#: Distinct words a process remembers, and windows scored at a time.
REMEMBERED, AT_ONCE = 200_000, 1_024


def tokens(text: str | None) -> list[str]:
    return (text or "").lower().split()


def char_groups(word: str) -> list[int]:
    """Slots of a word's beginnings of 3 to 7 bytes and of its last 4."""
    word = word.strip(".,;:!?|").encode()
    return [crc32(word[:n], n) % CHAR_SLOTS for n in (3, 4, 5, 6, 7)] + [crc32(word[-4:]) % CHAR_SLOTS]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def gathered(n: int, places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the rows that go to each of n places."""
    return np.stack([np.bincount(places, column, n) for column in rows.T], axis=1)


class Network:
    """A gated recurrent layer read in both directions, with attention pooling.

    A word enters as its own vector, if it is a known word, beside the mean of
    its character groups' vectors.  A window's logit is a weighted sum of its
    states, the weights a softmax of what each state scores for attention.
    """

    def __init__(self, words: list[str], seed: int = 1):
        random, x = np.random.default_rng(seed), WORD_SIZE + CHARS_SIZE

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.words = {w: i + 1 for i, w in enumerate(words)}
        self.p = {
            "word": draw(len(words) + 1, WORD_SIZE, scale=0.01), "chars": draw(CHAR_SLOTS, CHARS_SIZE, scale=0.01),
            "w": draw(2, x, 3 * STATE, scale=0.5), "u": draw(2, STATE, 3 * STATE, scale=0.3), "b": np.zeros((2, 1, 3 * STATE), np.float32),
            "attend": draw(2 * STATE, scale=0.5), "out": draw(2 * STATE, scale=0.5), "bias": np.full(1, -2, np.float32),
        }
        self.p["word"][0] = 0
        self.scale = (1.0, 0.0)

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of words, with the places and slots of their character groups."""
        groups = [char_groups(w) for w in words]
        at, slots = np.repeat(np.arange(len(words)), [len(g) for g in groups]), np.concatenate(groups)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        sizes = np.diff(np.r_[starts, len(at)])[:, None]
        chars = np.add.reduceat(self.p["chars"][slots], starts) / sizes
        return np.hstack([self.p["word"][[self.words.get(w, 0) for w in words]], chars]).astype(np.float32), at, slots

    def states(self, gates: np.ndarray, used: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (2, time, window, STATE) from the words' part of the gates; ``used`` masks the padding."""
        u, h = self.p["u"], np.zeros((2, gates.shape[2], STATE), np.float32)
        out = np.empty((*gates.shape[:3], STATE), np.float32)
        for t in range(gates.shape[1]):
            g, hu = gates[:, t], h @ u
            zr = sigmoid(g[..., : 2 * STATE] + hu[..., : 2 * STATE])
            z, r = zr[..., :STATE], zr[..., STATE:]
            n = np.tanh(g[..., 2 * STATE :] + r * hu[..., 2 * STATE :])
            m = used[:, t, :, None]
            if keep is not None:
                keep.append((h, z, r, n, hu[..., 2 * STATE :], m))
            h = h + m * (1 - z) * (n - h)
            out[:, t] = h
        return out

    def pooled(self, states: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        both = np.concatenate([states[0], states[1, ::-1]], axis=2)
        e = np.where(used, both @ self.p["attend"], -1e9)
        a = np.exp(e - e.max(0)) * used
        a /= np.maximum(a.sum(0), 1e-9)
        return both, a, np.einsum("tb,tbh->bh", a, both)

    def logits(self, table: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Logits of windows given as word numbers (window, time), -1 for padding, into a table of gate inputs."""
        used = (ids.T >= 0).astype(np.float32)
        two = np.stack([ids.T, ids.T[::-1]])
        gates = np.stack([table[two[d], d] for d in (0, 1)])
        _, _, c = self.pooled(self.states(gates, np.stack([used, used[::-1]])), used > 0)
        return c @ self.p["out"] + self.p["bias"]

    def gate_table(self, words: list[str]) -> np.ndarray:
        return np.stack([self.inputs(words)[0] @ self.p["w"][d] + self.p["b"][d] for d in (0, 1)], axis=1)

    def gradients(self, windows: list[list[str]], docs: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the log loss of documents, each judged by its worst window."""
        words = sorted({w for x in windows for w in x})
        number = {w: i for i, w in enumerate(words)}
        ids = np.full((len(windows), max(map(len, windows))), -1)
        for row, x in zip(ids, windows):
            row[: len(x)] = [number[w] for w in x]
        x, at, slots = self.inputs(words)
        p, used, two = self.p, (ids.T >= 0).astype(np.float32), np.stack([ids.T, ids.T[::-1]])
        gates, keep, masks = np.stack([(x @ p["w"][d] + p["b"][d])[two[d]] for d in (0, 1)]), [], np.stack([used, used[::-1]])
        both, a, c = self.pooled(self.states(gates, masks, keep), used > 0)
        logit = c @ p["out"] + p["bias"]
        order = np.lexsort((logit, docs))
        worst = order[np.r_[docs[order][1:] != docs[order][:-1], True]]
        d_logit = np.zeros(len(windows), np.float32)
        d_logit[worst] = (sigmoid(logit[worst]) - labels[docs[worst]]) / len(worst)

        g = {"out": c.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
        dc = d_logit[:, None] * p["out"]
        da = np.einsum("tbh,bh->tb", both, dc)
        de = a * (da - (a * da).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", de, both)
        d_both = a[..., None] * dc + de[..., None] * p["attend"]
        d_out = np.stack([d_both[..., :STATE], d_both[::-1, :, STATE:]])
        dh, d_gates, g["u"] = np.zeros_like(keep[0][0]), np.empty_like(gates), np.zeros_like(p["u"])
        for t in reversed(range(len(keep))):
            h, z, r, n, hn, m = keep[t]
            dh = dh + d_out[:, t]
            dn, dz = dh * m * (1 - z) * (1 - n * n), dh * m * (h - n) * z * (1 - z)
            dr = dn * hn * r * (1 - r)
            d_gates[:, t] = np.concatenate([dz, dr, dn], axis=2)
            d_hu = np.concatenate([dz, dr, dn * r], axis=2)
            g["u"] += h.transpose(0, 2, 1) @ d_hu
            dh = dh * (1 - m * (1 - z)) + d_hu @ p["u"].transpose(0, 2, 1)
        g["w"], g["b"], dx = np.empty_like(p["w"]), d_gates.sum((1, 2))[:, None], np.zeros_like(x)
        for d in (0, 1):
            own = two[d] >= 0
            per_word = gathered(len(words), two[d][own], d_gates[d][own])
            g["w"][d] = x.T @ per_word
            dx += per_word @ p["w"][d].T
        g["word"] = gathered(len(p["word"]), np.array([self.words.get(w, 0) for w in words]), dx[:, :WORD_SIZE])
        g["word"][0] = 0
        g["chars"] = gathered(CHAR_SLOTS, slots, dx[at, WORD_SIZE:] / np.bincount(at)[at, None])
        return g


def windows(words: list[str]) -> list[list[str]]:
    """All overlapping windows; a text without words has one with an empty word."""
    return [words[i : i + WINDOW] for i in range(0, max(1, len(words) - (WINDOW - STRIDE)), STRIDE)] if words else [[""]]


def train(texts: list[str], labels: list[int], steps: int = 350, batch: int = 96, rate: float = 0.01, decay: float = 2.0, seed: int = 1) -> Network:
    """A network fitted to labelled texts, and the scale that turns its logits into probabilities."""
    random, y = np.random.default_rng(seed), np.asarray(labels, np.float32)
    # one string per distinct word keeps the sample small in memory
    split = [windows([intern(w) for w in tokens(t)]) for t in texts]
    # words of one text alone can't tell anything about others
    held = Counter(w for x in split for w in {w for v in x for w in v})
    common = sorted((w for w, n in held.items() if n > 2), key=lambda w: (-held[w], w))
    net = Network(common[:MOST_WORDS], seed)
    if not 0 < y.sum() < len(y):
        net.scale = (0.0, -5.0 if not y.sum() else 5.0)
        return net
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    groups = [np.flatnonzero(y == 1), np.flatnonzero(y == 0)]
    for step in range(1, steps + 1):
        # half of a batch is toxic; the scale below puts the share right
        docs = np.concatenate([random.choice(own, batch // 2) for own in groups])
        some = [[x[i] for i in random.permutation(len(x))[:3]] for x in (split[d] for d in docs)]
        g = net.gradients([w for x in some for w in x], np.repeat(np.arange(batch), [len(x) for x in some]), y[docs])
        now = rate * min(1, 2 * (1 - step / steps) + 0.05)
        for k, v in g.items():
            first[k] += 0.1 * (v - first[k])
            second[k] += 0.01 * (v * v - second[k])
            if k in ("word", "chars"):
                # what few texts support fades, so single documents aren't learned by heart
                net.p[k] *= 1 - now * decay
            net.p[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    del split, first, second
    scorer, a, b = Scorer(net), 1.0, 0.0
    logits = np.concatenate([scorer.worst(texts[i : i + 100]) for i in range(0, len(texts), 100)])
    for _ in range(50):
        p = sigmoid(a * logits + b)
        w, e = p * (1 - p) + 1e-4, p - y
        hessian = np.array([[(w * logits**2).sum() + 10, (w * logits).sum()], [(w * logits).sum(), w.sum() + 1e-3]])
        a, b = np.array([a, b]) - np.linalg.solve(hessian, [(e * logits).sum() + 10 * (a - 1), e.sum()])
    net.scale = (float(a), float(b))
    return net


class Scorer:
    """Scores whole texts; remembers what the words it has met add to the gates."""

    def __init__(self, net: Network):
        self.net, self.number, self.table = net, {}, np.empty((0, 2, 3 * STATE), np.float32)

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest logit among each text's windows."""
        split = [tokens(t) or [""] for t in texts]
        if len(self.number) > REMEMBERED:
            self.number, self.table = {}, self.table[:0]
        new = list(dict.fromkeys(w for x in split for w in x if w not in self.number))
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.table = np.concatenate([self.table, self.net.gate_table(new)])
        ids = np.fromiter((self.number[w] for x in split for w in x), np.int64)
        sizes = np.array([len(x) for x in split])
        counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
        of, begin = np.repeat(np.arange(len(split)), counts), np.cumsum(sizes) - sizes
        start = (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        places = start[:, None] + np.arange(WINDOW)
        inside = places < sizes[of][:, None]
        cut = np.where(inside, ids[np.minimum(begin[of][:, None] + places, len(ids) - 1)], -1)
        logits = np.concatenate([self.net.logits(self.table, cut[i : i + AT_ONCE]) for i in range(0, len(cut), AT_ONCE)])
        return np.maximum.reduceat(logits, np.cumsum(counts) - counts)

    def scores(self, texts: list[str]) -> np.ndarray:
        a, b = self.net.scale
        return sigmoid(a * self.worst(texts).astype(np.float64) + b)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to labelled documents (``doc_id``, ``toxic``), at most :data:`SAMPLE` of them."""
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(uniform(F.col("doc_id")), "doc_id").limit(SAMPLE)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([r["text"] for r in rows], [int(r["toxic"] > 0) for r in rows])


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """``doc`` (the row of ``docs`` as a struct) and ``score``, 0 to 1, for every row.

    A text's score is that of its worst window, and the windows cover all of
    it.  Only the text matters.  Null and blank texts are scored as one empty word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts, out = batch.tolist(), []
            sizes = np.cumsum([len(t or "") for t in texts]) // 1_000_000
            for part in np.unique(sizes):
                out.append(scorer.scores([t for t, s in zip(texts, sizes) if s == part]))
            yield pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """The fifth of the documents that nothing is learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_network(spark: SparkSession, data_dir: str) -> Network:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return learn_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = score_toxicity(docs, toxicity_network(spark, data_dir))
    held_out = F.coalesce(is_held_out(F.col("doc.doc_id")), F.lit(False))
    return rows.select("doc.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
