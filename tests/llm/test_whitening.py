"""Whitened components of vectors made up for the tests, against plain numpy."""

import numpy as np
import pytest

from marketlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int, steps int"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def test_components(spark):
    random = np.random.default_rng(3)
    spread = random.normal(size=(6, 6)) * [5, 3, 1, 1, 0.3, 0.1]
    good = [[float(np.float32(x)) for x in v] for v in random.normal(size=(300, 6)) @ spread.T + 700]
    good += [good[0]] * 100
    bad = [None, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] + [0.0] * 5]
    got = whitening.whiten(rows_of(spark, good + bad).repartition(5), components=4).toPandas()
    steps = np.floor(np.array(good) * 64).astype(int)
    fit = np.unique(steps, axis=0)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert len(got) == 4 * len(good) and (got["n"] == len(fit)).all() and got["identity_error"].max() < 1e-10
    whitened = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (steps - fit.mean(0)) @ vectors / np.sqrt(values)
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-7)
    assert np.allclose(got.groupby("component")["explained"].first(), values / (centred**2).sum() * len(fit))
    deviation = got[got["component"] == 1].sort_values("vec_id")["deviation"]
    assert deviation.tolist() == ((len(fit) * steps - fit.sum(0)) ** 2).sum(1).tolist()


def test_few_directions(spark):
    """Shorter vectors end in zeros; directions without spread are no components."""
    line = whitening.whiten(rows_of(spark, [[1.0, 2.0, 0.0], [2.0, 4.0], [3.0, 6.0], [3.0, 6.0, 0.0]])).toPandas()
    assert line["component"].tolist() == [1] * 4 and line["n"].tolist() == [3] * 4
    assert np.abs(line["whitened"]).tolist() == pytest.approx([1.5**0.5, 0, 1.5**0.5, 1.5**0.5], abs=1e-9)
    assert line["explained"].tolist() == pytest.approx([1] * 4)
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        same = whitening.whiten(rows_of(spark, vectors))
        assert same.count() == 0 and same.columns == list(line.columns)


def test_deviations_beyond_64_bits(spark):
    got = whitening.whiten(rows_of(spark, [[float(i << 20)] for i in range(900)])).toPandas()
    steps = [i << 26 for i in range(900)]
    want = [(900 * x - sum(steps)) ** 2 for x in steps]
    assert [None if np.isnan(x) else int(x) for x in got["deviation"]] == [pytest.approx(w, rel=1e-15) if w < 1 << 63 else None for w in want]
