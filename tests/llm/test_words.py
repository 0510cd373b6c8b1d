"""Languages and spelling variants on words made up for the tests."""

from itertools import combinations

import numpy as np
import pytest

from marketlake.llm import languages, spelling

SYLLABLES = {"xa": "ka lo mi tu ren sho", "yb": "ble ing der th ost un", "zc": "çao ño èl quê ri pas"}


def invented(lang, n, seed):
    random, syllables = np.random.default_rng(seed), SYLLABLES[lang].split()
    return " ".join("".join(random.choice(syllables, random.integers(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, invented(lang, 40, i), lang, "x") for i, lang in enumerate(sorted(SYLLABLES) * 30)]
    rows += [(900, None, "xa", "x"), (901, invented("yb", 9, 1), None, "x"), (902, "", "zc", "x")]
    return languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, word string"))


def test_languages_of_unseen_texts(spark, model):
    assert model.languages == sorted(SYLLABLES)
    texts = [(invented(lang, n, 1000 + n), lang) for lang in SYLLABLES for n in (3, 30, 60_000)]
    texts += [(invented(lang, 20, 7).upper() + "!! 12 ½", lang) for lang in SYLLABLES]
    texts += [(None, "und"), ("", "und"), ("12 ½ _ ²!", "und"), ("kalomi" * 50_000, "xa")]
    rows = spark.createDataFrame([(i % 4, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = languages.predict_languages(rows, model).collect()
    assert [(r.doc.lang_pred, r.lang_pred) for r in got] == [(lang, lang) for _, lang in texts]
    assert all((r.score == 0) if r.lang_pred == "und" else (r.score > 0.9) for r in got)


def test_all_ways_to_cut_a_word_count(model):
    """The forward sums equal those over every single segmentation."""
    weights = dict(zip([*model.pieces.pieces, None], model.weights))

    def ways(word):
        cuts = [c for n in range(len(word)) for c in combinations(range(1, len(word)), n)]
        for c in cuts:
            parts = [word[i:j] for i, j in zip((0, *c), (*c, len(word)))]
            if all(p in weights or len(p) == 1 for p in parts):
                yield sum(weights.get(p, weights[None]) for p in parts)

    for word in ("a", "kalomi", "unding", "ñoçao", "字ka", "therding"):
        want = np.log(sum(np.exp(w) for w in ways("▁" + word)))
        assert np.allclose(model.likelihoods(["x", word, "longer" * 9])[1], want)


def test_no_language_learned(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    nothing = languages.learn_languages(none)
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in languages.predict_languages(one, nothing).collect()] == [("und", 0.0)]
    assert languages.predict_languages(none, nothing).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("at_once", [4_096, 4])
def test_spelling_variants(spark, monkeypatch, at_once):
    """Against all pairs; the small limit cuts parts down to single letters."""
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
    random = np.random.default_rng(5)
    counts = {"".join(random.choice(list("abé"), random.integers(5, 8))): int(random.integers(1, 40)) for _ in range(250)}
    counts |= {"aaaa": 50, "x" * 3000: 4, "x" * 3001: 9, "x" * 1500 + "y" + "x" * 1499: 3, "same": 7}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    rows = spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)] + [(None, 1)] * 5, "word string, n int")
    got = spelling.spelling_variants(rows).collect()
    want = {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉ9Ñx\nÀB"), (2, None), (3, ""), (3, "one ONE")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "ab"), (1, "cÉ"), (1, "Ñx"), (1, "Àb"), (3, "one"), (3, "one")]
    assert spelling.spelling_variants(spelling.letter_runs(docs)).count() == 0
