"""Group spelling variants: words that one edit turns into a more frequent word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER, UPPER
from marketlake.session import ship_package, stored

#: Runs of Latin letters, after A to Z are in lower case.
LETTERS = r"[a-zÀ-ÿ]+"
#: Words that one acceptor holds, unless they differ at one place only.
WORDS_AT_ONCE = 4_096


class Acceptors:
    """Smallest automata that accept lists of words, with their equal states shared.

    ``arcs`` leads from a state on by letter; a word may end at the states in ``ends``.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.ends: set[int] = set()
        self._known: dict[tuple, int] = {}

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        state = self._known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            if final:
                self.ends.add(state)
        return state

    def add(self, words: list[str]) -> int:
        """The initial state of the automaton for these words, which are sorted.

        What follows the letters shared with the next word is finished, so it
        is looked up among the known states at once.
        """
        path, before = [[{}, False]], ""
        for word in [*words, ""]:
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            for letter in reversed(before[shared:]):
                done = path.pop()
                path[-1][0][letter] = self._state(*done)
            path += [[{}, False] for _ in word[shared:]]
            path[-1][1] |= bool(word) or words[:1] == [""]
            before = word
        return self._state(*path[0])

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ by one replaced letter."""
        alike = [(start, "")]
        while alike:
            state, head = alike.pop()
            arcs = self.arcs[state]
            alike += [(to, head + letter) for letter, to in arcs.items()]
            for (x, a), (y, b) in combinations(arcs.items(), 2):
                yield from self._same_rest(a, b, head + x, head + y)

    def inserted(self, short: int, long: int, places: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word and one with a letter more, put in before place ``places``.

        The letter counts as put in where the words first differ, so each pair comes once.
        """
        alike = [(short, long, "")]
        while alike:
            p, q, head = alike.pop()
            if len(head) + 1 < places:
                alike += [(to, self.arcs[q][letter], head + letter) for letter, to in self.arcs[p].items() if letter in self.arcs[q]]
            for x, after in self.arcs[q].items():
                if p in self.ends and after in self.ends:
                    yield head, head + x
                for letter, to in self.arcs[p].items():
                    if letter != x and letter in self.arcs[after]:
                        yield from self._same_rest(to, self.arcs[after][letter], head + letter, head + x + letter)

    def _same_rest(self, a: int, b: int, left: str, right: str) -> Iterator[tuple[str, str]]:
        """Accepted pairs that go on alike from two states."""
        todo = [(a, b, "")]
        while todo:
            a, b, rest = todo.pop()
            if a in self.ends and b in self.ends:
                yield left + rest, right + rest
            if len(self.arcs[a]) > len(self.arcs[b]):
                todo += [(self.arcs[a][x], to, rest + x) for x, to in self.arcs[b].items() if x in self.arcs[a]]
            else:
                todo += [(to, self.arcs[b][x], rest + x) for x, to in self.arcs[a].items() if x in self.arcs[b]]


def near_words(members: list[tuple[str, int]], size: int, begin: int, end: int) -> Iterator[tuple[str, int, int, str]]:
    """Near words within one part: word, their number, the largest count among
    them and the word that has it.

    All words have ``size`` letters or one more and are equal but for the
    letters from ``begin`` on, before ``end`` in the shorter ones.  Composing
    their acceptor with a one-edit transducer and the acceptor again leaves
    the pairs that one edit between these places tells apart.
    """
    tail = max(0, size - end)
    inner = [{w[begin : len(w) - tail]: (w, n) for w, n in members if len(w) == length} for length in (size, size + 1)]
    short, long = inner
    if not short or len(members) < 2:
        return
    both = Acceptors()
    start = both.add(sorted(short))
    pairs = [(short[a], short[b]) for a, b in both.replaced(start)] if len(short) > 1 else []
    if long:
        pairs += [(short[a], long[b]) for a, b in both.inserted(start, both.add(sorted(long)), end - begin)]
    found: dict[str, tuple[int, int, str]] = {}
    for left, right in pairs:
        for (word, _), (other, n) in ((left, right), (right, left)):
            near, most, best = found.get(word, (0, 0, ""))
            if n > most or n == most and other < best:
                most, best = n, other
            found[word] = near + 1, most, best
    for word, best in found.items():
        yield word, *best


def parts(words: DataFrame, size: Column, begin: Column, end: Column) -> DataFrame:
    """``words`` with ``part``: what a word must share with another one to differ from it
    by one edit between two places only."""
    tail = F.greatest(F.lit(0), size - end)
    head, rest = F.substring("word", F.lit(1), begin), F.substring("word", F.char_length("word") - tail + 1, tail)
    return words.withColumns({"size": size, "begin": begin, "end": end, "part": F.concat_ws(" ", size, begin, end, head, rest)})


def near_counts(words: DataFrame) -> DataFrame:
    """Near words of distinct words (``word``, ``n``): ``word``, ``n_near``, and
    ``form``, the near word of largest n, with ``form_n``; words without one are left out.

    Two words of nearly equal length differ by one edit either in their first
    or in their second half, so they share the other half, and words that
    share one are searched together.  Where too many words do, the half is
    halved again, down to single letters, so no task gets more than a bounded
    number of words at once, however alike they are.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    rows = words.withColumn("size", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)))
    rows = rows.withColumn("_cut", F.explode(F.array(F.struct(F.lit(0).alias("a"), half.alias("b")), F.struct(half.alias("a"), (F.col("size") + 1).alias("b")))))
    rows = parts(rows, F.col("size"), F.col("_cut.a"), F.col("_cut.b")).drop("_cut")
    ready = None
    while True:
        # equal hashes of different parts only split a part that needn't be
        key = F.xxhash64("part").alias("_key")
        large = rows.where("end - begin > 1").groupBy(key).count().where(F.col("count") > WORDS_AT_ONCE).select("_key")
        large = stored(large, "large-parts")
        if large.isEmpty():
            break
        rows = rows.withColumn("_key", key)
        split = rows.join(large, "_key", "left_semi").where("end - begin > 1").drop("_key")
        rest = rows.join(large.withColumn("_large", F.lit(True)), "_key", "left").where("_large IS NULL OR end - begin <= 1")
        rest = rest.drop("_key", "_large")
        ready = rest if ready is None else ready.union(rest)
        middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
        cuts = F.array(F.struct(F.col("begin").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("end").alias("b")))
        split = split.withColumn("_cut", F.explode(cuts))
        rows = stored(parts(split, F.col("size"), F.col("_cut.a"), F.col("_cut.b")).drop("_cut"), "parts")
    rows = rows if ready is None else ready.union(rows)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, out = (row for b in batches for row in zip(b["part"], b["word"], b["n"])), []
        for part, group in groupby(members, itemgetter(0)):
            size, begin, end = map(int, part.split(" ", 3)[:3])
            out += near_words([row[1:] for row in group], size, begin, end)
            if len(out) > 50_000:
                yield pd.DataFrame(out, columns=["word", "near", "most", "best"])
                out = []
        yield pd.DataFrame(out, columns=["word", "near", "most", "best"])

    found = rows.select("part", "word", "n").repartition("part").sortWithinPartitions("part")
    found = found.mapInPandas(search, "word string, near long, most long, best string")
    first = F.min(F.struct((-F.col("most")).alias("most"), "best"))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("first"))
    return found.select("word", "n_near", F.col("first.best").alias("form"), (-F.col("first.most")).alias("form_n"))


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``text``, A to Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its ``form``, that word's form and so on end.

    Each pass doubles the steps taken.  No words may lead back to themselves.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        after = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"), "roots")
        if after.where("_next IS NOT NULL").isEmpty():
            return after.drop("_next")
        roots = after.drop("_next")


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """The more frequent word that each ``word`` is likely a variant of.

    ``words`` has one row per occurrence.  Words of at least ``shortest``
    letters and ``least`` occurrences count, one row each: ``word``, ``n``
    (occurrences), ``n_near`` (words that one inserted, deleted or replaced
    letter makes of it), ``form`` and ``form_n`` (the most frequent of these,
    the first in code-point order of equal ones, if at least twice as frequent
    as the word; else null) and ``root`` (the last word reached by following
    forms, or the word itself).  Null words don't count.
    """
    ship_package(words.sparkSession)
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = stored(counts, "words")
    near = stored(near_counts(counts), "near-words")
    rows = counts.join(near, "word", "left")
    frequent = F.col("form_n") >= 2 * F.col("n")
    rows = rows.withColumns({"form": F.when(frequent, F.col("form")), "form_n": F.when(frequent, F.col("form_n"))})
    roots = last_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )
