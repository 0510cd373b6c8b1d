"""Corpus operators on small rows made up for the tests, against plain versions in Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from marketlake.llm import embeddings, fingerprints, licenses, lines, mixing, packing, sharding, shingles, tokens, toxicity

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, row string, id int, n int"


def story(i, n=60):
    return " ".join(f"w{(i * 7919 + j * j) % 997}" for j in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared lines, nulls, blanks, one long text."""
    line = "This line stands in several documents.\n"
    rows = [story(i) for i in range(20)] + [story(3)] * 5 + [story(4) + " one more", None, "", " \n\t", "Two words", "two  WORDS", "one<|endoftext|> two <|endoftext|>"]
    return rows + [line + story(30 + i) + "\n  " + line.upper() for i in range(4)] + [story(99, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns row, id and n clash with names that the operators use inside."""
    rows = [(i * 3, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(docs, texts, none):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for x in (t or "").split("\n"):
            holders[x.strip(" \t\n\x0b\x0c\r").lower()].add(i * 3)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    got = {r.doc.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in lines.dedup_lines(docs).collect()}
    for i, t in enumerate(texts):
        old = (t or "").split("\n")
        new = [x for x in old if gone.get(x.strip(" \t\n\x0b\x0c\r").lower(), i * 3) == i * 3]
        assert got[i * 3] == ("\n".join(new), len(old), len(old) - len(new))
    assert lines.dedup_lines(none).count() == 0


def test_mix_meets_its_targets(docs, texts, none):
    size = mixing.word_count(docs["text"])
    rows = mixing.mix_sources(docs, size).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, r.doc.text or ""))
        got = r.copies * r["size"] + r.part
        assert 0 <= got <= 2 * r["size"]
        taken[r.doc.source] += got
        targets[r.doc.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    again = {(r.doc.doc_id, r.copies, r.part) for r in mixing.mix_sources(docs.repartition(5), size).collect()}
    assert again == {(r.doc.doc_id, r.copies, r.part) for r in rows}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.source] += len(re.findall(WORD, r.text or ""))
    assert words == taken
    assert mixing.mixed_documents(none).count() == 0


def test_mix_favours_quality_on_any_scale(spark):
    """Half of the words are taken twice; of qualities 1 to 5 that is 24.5 and 75.5 % of the texts."""
    rows = spark.createDataFrame([(i, "s", 10, 1 + i % 2 * 4) for i in range(4000)], "doc_id long, source string, size int, quality int")
    for scale in (1, 0.001):
        taken = Counter()
        for r in mixing.mix_sources(rows, rows["size"], rows["quality"] * scale).collect():
            taken[r.doc.quality] += r.part / 20_000
        assert taken == pytest.approx({1: 0.245, 5: 0.755}, abs=0.04)
    odd = spark.createDataFrame([(i, "s", 10, q) for i, q in enumerate([0.0, -1.0, None, float("nan"), float("inf"), 1.0])], "doc_id long, source string, size int, quality double")
    got = {r.doc.doc_id: r.part for r in mixing.mix_sources(odd, odd["size"], odd["quality"]).collect()}
    assert sum(got.values()) == 30 and got[0] == got[1] == 0 and got[4] == 10


def test_pipeline_mix_favours_prose(spark):
    texts = ["x " * 20, "words " * 20]
    docs = spark.createDataFrame([(i, texts[i % 2], "s") for i in range(4000)], "doc_id long, text string, source string")
    taken = Counter(r.text[0] for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert taken["w"] > 1.2 * taken["x"]


def test_targets_share_out_what_is_capped(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3015 words: a stops at 20, b and null share 2995 as 1 to 2
    assert got == pytest.approx({"a": 20, "b": 2995 / 3, None: 2995 * 2 / 3})


def test_shards(spark, docs, texts, none):
    rows = sharding.shard_documents(docs.where("length(text) < 5000 OR text IS NULL"), 4).collect()
    assert len(rows) == len(texts) - 1
    size, places = Counter(), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id // 3] or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        size[r.shard] += r["size"]
        places[text].add(r.shard)
    assert max(size.values()) - min(size.values()) < 2 * max(map(len, places))
    assert sharding.shard_documents(none).count() == 0
    many = spark.createDataFrame([(i, f"{i * i} " * (i % 50)) for i in range(4000)], "doc_id long, text string")
    size = Counter()
    for r in sharding.shard_documents(many).collect():
        size[r.shard] += r["size"]
    assert len(size) == 8 and max(size.values()) < 1.02 * min(size.values())


def test_packing(docs, texts, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids, at = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[i * 3])):
            assert (piece, start, crc) == (k, at, zlib.crc32(ids[at : at + length])) and (length == 1024 or not k)
            at += length
        assert at == len(ids)
    for row in places.values():
        at = 0
        for offset, length in sorted(row):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(n for row in places.values() for _, n in row)
    assert len(places) <= -(-total // 1024) + 1
    assert packing.pack_documents(none).count() == 0


def test_packing_swaps_the_smallest_for_a_closer_pair():
    assert packing.packing_plan({60: 1, 30: 1, 25: 1, 15: 1}, 100)[0] == ([60, 15, 25], 1)
    assert sum(n * len(x) for x, n in packing.packing_plan({7: 1000, 3: 999, 10: 5}, 10)) == 2004


def test_token_counts(docs, texts, none):
    from tokenizers import Tokenizer, models, normalizers

    pieces = tokens.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL))
    table = [("<unk>", 0.0), *pieces.items(), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    exact = Tokenizer(models.Unigram(table, unk_id=0, byte_fallback=True))
    exact.normalizer = normalizers.Sequence([normalizers.Replace(" ", "▁"), normalizers.Prepend("▁")])
    got = {r.doc.doc_id: r.n_tokens for r in tokens.count_tokens(docs).collect()}
    assert got == {i * 3: len(exact.encode(t).ids) if t else 0 for i, t in enumerate(texts)}
    counter = tokens.counter(os.path.join(os.environ["TOKENIZER_DIR"], tokens.MODEL))
    for text in ("a  b   c ", " ", "日本語 😀\n\n x", "ñandú él"):
        assert counter.count(text) == len(exact.encode(text).ids)
    assert tokens.count_tokens(none).count() == 0


def test_token_counter_keeps_the_longest_of_equal_scores():
    counter = tokens.TokenCounter({"a": -1.0, "aa": -2.0, "▁": 0.0})
    assert counter.count("aa") == 2


def vectors_of(spark):
    random = np.random.default_rng(0)
    base = random.standard_normal((40, 16))
    near = [b + 0.05 * random.standard_normal(16) for b in base[:10] for _ in range(6)]
    rows = [list(map(float, v)) for v in [*base, *near, *[base[0]] * 5]]
    return rows + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]


def test_embedding_links_match_brute_force(spark):
    rows = vectors_of(spark)
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embeddings.link_embeddings(df).collect()}
    assert len(got) == len(rows)
    usable = [i for i, v in enumerate(rows) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([rows[i] for i in usable])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    groups = np.array(usable)
    for _ in rows:
        groups = np.where(near, groups[None, :], len(rows)).min(1)
    for i, n, g in zip(usable, near.sum(1) - 1, groups):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (n, g, i == g)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows)) if i not in usable)
    assert embeddings.link_embeddings(df.limit(0)).count() == 0


def test_licenses(spark, docs, none):
    mit = (licenses.TEXTS / "MIT.txt").read_text()
    changed = "MIT License\n\nCopyright (c) 2019 Someone\n\n" + mit.replace("sublicense", "sub-license").replace(", ", " ,\n")
    rows = [(1, changed), (2, mit + " and more"), (3, "x\nReleased under the MIT Licence\ny"), (4, None), (5, "Some License")]
    got = {r.doc.doc_id: (r.license, r.notices) for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, [])}
    assert licenses.license_scan(docs).count() == docs.count() and licenses.license_scan(none).count() == 0


def test_whole_licenses_however_their_lines_are_broken(spark):
    known = {p.stem: p.read_text() for p in licenses.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} < set(known)
    rows = []
    for name, text in known.items():
        paragraphs = "\n\n".join(" ".join(p.split()) for p in text.split("\n\n"))
        rows += [(name, t) for t in (text, " ".join(text.split()), paragraphs)]
    rows += [(k, f"Copyright (c) 2020 Some One {' '.join(known[k].split())}") for k in ("MIT", "BSD-3-Clause", "ISC", "Zlib")]
    rows += [("Apache-2.0", known["Apache-2.0"].split("APPENDIX")[0]), (None, "Copyright 2020 is a year"), (None, "Copyright law is old")]
    got = licenses.license_scan(spark.createDataFrame(rows, "name string, text string")).collect()
    assert len(got) == len(rows) and [(r.doc.name, r.doc.text[:60]) for r in got if r.license != r.doc.name] == []
    assert len({r.digest for r in got if not r.license}) == 2


def test_license_notices_of_source_files(spark):
    apache = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    gpl = " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or"
    got = licenses.license_scan(spark.createDataFrame([(apache,), (gpl,), (apache + gpl,)], "text string")).collect()
    assert {r.doc.text: r.notices for r in got} == {apache: ["Apache-2.0"], gpl: ["GPL-2.0"], apache + gpl: ["Apache-2.0", "GPL-2.0"]}


def test_near_duplicates_match_brute_force(docs, texts, none):
    sets = []
    for t in texts:
        words = re.findall(WORD, (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id // 3: (r.n_shingles, r.component_id // 3) for r in shingles.near_duplicates(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert {r.doc_id // 3 for r in shingles.distinct_documents(docs).collect()} == set(group)
    assert shingles.near_duplicates(none).count() == 0


def test_near_duplicates_find_texts_with_words_added_at_one_end(spark):
    """85 shingles, all of them among the 100 of the longer text."""
    rows = []
    for i in range(20):
        words = story(i, 104).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[15:] if i % 2 else words[:89]))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: (85 if k % 2 else 100, k - k % 2) for k in range(40)}


def test_sets_are_built_only_for_rows_that_are_needed(spark):
    bits = shingles.row_bits(spark.createDataFrame([(-5,), (1 << 40,)], "row long"))
    texts = pd.DataFrame({"row": [-5, 7, 1 << 40], "text": ["one", "two", "three"]})
    (sets,) = shingles.points_and_sets(bits)(iter([texts]))
    assert set(sets["id"]) == {shingles.set_id(shingles.shingle_set(t)) for t in ("one", "three")}


def test_one_row_of_every_group_stays(spark):
    """Also of repeated rows and of texts without ids; blank texts are no group."""
    rows = [(1, story(1)), (1, story(1)), (2, story(1)), (None, story(2)), (None, story(2)), (None, story(3)), (None, story(3) + " more"), (4, ""), (4, "")]
    got = shingles.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "")[:20]) for r in got) == {(1, story(1)[:20]): 1, (None, story(2)[:20]): 1, (None, story(3)[:20]): 1, (4, ""): 2}


def test_fingerprints(docs, texts, none):
    count = lambda t: Counter(re.findall(WORD, t))
    near = lambda a, b: sum((count(a) & count(b)).values()) / max(1, sum((count(a) | count(b)).values()))
    rows, off = {r.doc_id // 3: r for r in fingerprints.edited_fingerprints(docs).collect()}, []
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        edited = t[: len(t) - len(t) // 4] + after[: len(t) // 4]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        if count(t):
            off.append(np.mean(np.array(rows[i].fingerprint) == rows[i].edited_fingerprint) - near(t, edited))
    assert rows[3].fingerprint == rows[20].fingerprint and abs(np.mean(off)) < 0.06
    assert fingerprints.edited_fingerprints(none).count() == 0


def test_toxicity_on_texts_it_has_not_seen(spark, none):
    """Two made-up insults mark a toxic text; the score finds them anywhere in a long one."""
    random = np.random.default_rng(2)
    plain = [" ".join(f"v{k}" for k in random.integers(0, 300, random.integers(5, 150))) for _ in range(600)]
    marked = [f"{t} {('blarg', 'snorf')[i % 2]} {plain[i - 1][:200]}" for i, t in enumerate(plain)]
    net = toxicity.train(plain[:250] + marked[250:500], [0] * 250 + [1] * 250)
    tests = [(i, t, None, "x", 1, 2) for i, t in enumerate(plain[500:] + marked[500:] + [None, "", " ".join(plain[500:560]) + " blarg"])]
    got = {r.doc.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(tests, SCHEMA), net).collect()}
    right = [(got[i] >= 0.5) == (i >= 100) for i in range(200)]
    assert np.mean(right) > 0.95 and got[202] > 0.5 and all(0 <= s <= 1 for s in got.values())
    assert toxicity.score_toxicity(none, net).count() == 0
