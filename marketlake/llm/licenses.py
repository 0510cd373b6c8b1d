"""Recognise documents that are a known licence, and notices that name one."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table

#: Names of the licences whose texts lie beside this module, one file each.
TEXTS = Path(__file__).parent / "license_texts"

#: Where a text's terms end and advice on how to apply them follows, which copies often leave out.
END = "END OF TERMS AND CONDITIONS"

#: Wordings that place a work under a licence.
FSF = "under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License"
FSF_ONLY = "under the terms of the GNU {0} License version {1} as published by the Free Software Foundation"
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GFDL-1.2": ["under the terms of the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["under the terms of the GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": [FSF.format("General Public", "1")],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", *(f.format("General Public", "2") for f in (FSF, FSF_ONLY))],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", *(f.format("General Public", "3") for f in (FSF, FSF_ONLY))],
    "LGPL-2.0": [FSF.format("Library General Public", "2")],
    "LGPL-2.1": [f.format("Lesser General Public", "2.1") for f in (FSF, FSF_ONLY)],
    "LGPL-3.0": [f.format("Lesser General Public", "3") for f in (FSF, FSF_ONLY)],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}

#: Spellings that licences use for the same word, after punctuation became blanks.
SAME_WORDS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "https": "http",
}

#: A line that only says who holds the copyright since when.
HOLDER_LINE = r"^[^a-z0-9]*(portions )?(copyright\W*(\(c\)|©)|(copyright|\(c\)|©)\W*(\d{4}|year|yyyy)).{0,120}$|^\W*all rights reserved\W*$"

#: Words with which the terms of a licence begin.
OPENINGS = (
    "permission is hereby granted", "permission to use copy modify", "redistribution and use in source and binary forms",
    "this software is provided as is", "terms and conditions for use reproduction and distribution", "1 definitions",
    "everyone is permitted to copy and distribute verbatim copies",
)

#: What stands before them: the licence's name and who holds the copyright.
HEAD = (
    r"^(?:[a-z0-9 ]{1,40} license (?:mit |isc |bsd |zlib |version [a-z0-9 ]{1,30} )?(?:http www apache org licenses )?)?"
    rf"(?:(?:portions )?(?:copyright|c|\d{{4}}) .{{0,600}}?)?(?:all rights reserved )?(?=(?:{'|'.join(OPENINGS)})\b)"
)


def plain_words(text: Column) -> Column:
    """Lower-case words of one spelling, with single blanks for all else."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    return F.trim(reduce(lambda t, pair: F.replace(t, *map(F.lit, pair)), SAME_WORDS.items(), words))


def canonical(text: Column) -> Column:
    """A text's words without the licence's name and the copyright holders,
    however its lines are broken."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~F.lower(line).rlike(HOLDER_LINE))
    return F.regexp_replace(plain_words(F.array_join(lines, " ")), HEAD, "")


def known_digests(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    """(license, digest) of known texts: a table as small as the list of licences.

    Each text counts with and without what follows its terms, and also as one line.
    """
    forms = {(k, form) for k, v in texts.items() for t in (v, v.partition(END)[0] + END if END in v else v) for form in (t, " ".join(t.split()))}
    known = spark.createDataFrame(sorted(forms), "license string, text string")
    return F.broadcast(known.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct())


def notices(text: Column) -> Column:
    """The licences whose notices stand in a text, sorted; a notice may run over several lines."""
    known = F.array(*(F.struct(F.lit(k).alias("license"), F.concat(F.lit(" "), plain_words(F.lit(v)), F.lit(" ")).alias("words")) for k in sorted(NOTICES) for v in NOTICES[k]))
    # one element, so that the text's words are made once for all notices
    words = F.array(F.concat(F.lit(" "), plain_words(text), F.lit(" ")))
    found = F.flatten(F.transform(words, lambda w: F.filter(known, lambda n: F.contains(w, n["words"]))))
    named = F.array_distinct(F.transform(found, lambda n: n["license"]))
    return F.when(text.rlike("(?i)licen[cs]e"), named).otherwise(F.array().cast("array<string>"))


def license_scan(docs: DataFrame) -> DataFrame:
    """Known licences in every document.

    Columns: ``doc`` (the row of ``docs`` as a struct), ``digest`` (of the
    canonical whole text), ``license`` (whose text the document is; else
    null) and ``notices`` (licences that it says a work is under, sorted).

    Null and empty texts have the digest of the empty text and no licence.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = known_digests(spark, {p.stem: p.read_text() for p in TEXTS.glob("*.txt")})
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(canonical(text), 256).alias("digest"), notices(text).alias("notices"))
    return rows.join(whole, "digest", "left").select("doc", "digest", "license", "notices")


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the digest of its canonical text and the licences found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan(docs).select("doc.doc_id", "digest", "license", "notices")
