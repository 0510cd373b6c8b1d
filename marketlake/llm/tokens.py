"""Count tokens without making them."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table
from marketlake.session import ship_package

#: The vocabulary's sign for a blank, and the score of an unknown character below the lowest score.
BLANK, UNKNOWN = "▁", 10.0
MODEL = "piece_bpe_32k.model"
#: Words whose counts one Python process remembers.
REMEMBERED = 1_000_000


class TokenCounter(dict):
    """Number of pieces in the best segmentation under a unigram vocabulary.

    ``pieces`` maps a piece to its score.  The best segmentation has the
    highest sum of scores; of two equal ones the one wins whose last piece is
    longer, and so on towards the start, as in the tokenizer itself.  An
    unknown character counts one token per UTF-8 byte.

    No piece has a blank after another character, so a text falls apart into
    words with the blanks before them.  The dictionary remembers their counts.
    """

    def __init__(self, pieces: dict[str, float]):
        import ahocorasick

        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"a blank inside the piece {piece!r}")
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN

    def __missing__(self, word: str) -> int:
        n = len(word)
        best, count = [0.0] + [None] * n, [0] * (n + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, match in self.matches.iter(word):
            ends[last + 1].append(match)
        for end in range(1, n + 1):
            # the longest piece first: a later one must score higher
            for length, score in sorted(ends[end], reverse=True):
                score += best[end - length]
                if best[end] is None or score > best[end]:
                    best[end], count[end] = score, count[end - length] + 1
            if word[end - 1] not in self.single:
                score = best[end - 1] + self.unknown
                if best[end] is None or score > best[end]:
                    best[end], count[end] = score, count[end - 1] + len(word[end - 1].encode())
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count[n]
        return count[n]

    def count(self, text: str) -> int:
        """Tokens of a text, which gets a blank in front; 0 for an empty one."""
        if not text:
            return 0
        words = re.findall(f"{BLANK}*[^{BLANK}]+|{BLANK}+", BLANK + text.replace(" ", BLANK))
        return sum(map(self.__getitem__, words))


def vocabulary(model_file: str) -> dict[str, float]:
    """Scores of a vocabulary file's ordinary pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


@lru_cache(maxsize=2)
def counter(model_file: str) -> TokenCounter:
    """One per Python process."""
    return TokenCounter(vocabulary(model_file))


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of every text; 0 for null and empty ones."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tokens = counter(model_file)
        return pd.Series([tokens.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc`` (the row of ``docs`` as a struct) and ``n_tokens`` for every row.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR and
    must be readable on all executors.
    """
    ship_package(docs.sparkSession)
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return docs.select(F.struct("*").alias("doc"), token_count(F.col("text"), model_file).alias("n_tokens"))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and tokens of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"))
    return count_tokens(docs).select("doc.doc_id", F.col("doc.chars").cast("long").alias("n_chars"), "n_tokens")
