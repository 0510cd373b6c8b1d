"""Turn embeddings into uncorrelated components of equal spread."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table
from marketlake.session import ship_package, stored

#: Steps per unit that entries are rounded down to; vectors with an entry from LIMIT on, up or down, are left out.
STEPS, LIMIT = 64, float(1 << 30)
#: A direction with less than this share of the largest variance is taken for rounding errors.
RANK = 1e-13


@dataclass
class Whitening:
    """What turns a vector of steps into components.

    Fitted to ``n`` vectors whose entries add up to ``n * middle + rest``.
    ``components`` holds one unit vector per column and ``variances`` how far
    the vectors spread along each; ``explained`` is its share of the whole.
    """

    n: int
    middle: np.ndarray
    rest: np.ndarray
    components: np.ndarray | None = None
    variances: np.ndarray | None = None
    explained: np.ndarray | None = None

    def centred(self, steps: pd.Series) -> np.ndarray:
        """Vectors less the mean, whose whole part is taken off before anything is rounded."""
        return (np.stack(steps.to_numpy()) - self.middle) - self.rest / self.n

    def whitened(self, steps: pd.Series) -> np.ndarray:
        return self.centred(steps) @ self.components / np.sqrt(self.variances)

    def deviations(self, steps: pd.Series) -> list[int | None]:
        """Sum of (n * entry - sum of entries)^2 over the dimensions, exact; None beyond 64 bits."""
        off = np.stack(steps.to_numpy()) - self.middle
        if self.n * (float(np.abs(off).max(initial=0)) + 1) * np.sqrt(off.shape[1]) >= 2.0**31:
            off = off.astype(object)
        totals = ((self.n * off - self.rest) ** 2).sum(1).tolist()
        return [t if t < 1 << 63 else None for t in totals]


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor L with L L' = a, of as many columns as ``a`` has independent ones.

    Every step takes the row with the most variance left, so rounding errors
    stay small and columns end where only they would be left.
    """
    left, columns = np.diag(a).copy(), []
    limit = RANK * left.max(initial=0)
    for _ in range(len(a)):
        pivot = int(left.argmax())
        if left[pivot] <= limit:
            break
        column = (a[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(a)))) / np.sqrt(left[pivot])
        left -= column**2
        left[pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of L L', by turning the
    columns of L in pairs until all are orthogonal (one-sided Jacobi).

    The squared lengths of the turned columns are the eigenvalues, their
    directions the eigenvectors; the product itself is never formed.
    """
    columns, turned = factor.T.copy(), True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                p, q = columns[i], columns[j]
                pp, qq, pq = p @ p, q @ q, p @ q
                if abs(pq) > 1e-15 * np.sqrt(pp * qq) * len(p):
                    turned = True
                    zeta = (qq - pp) / (2 * pq)
                    t = (1 if zeta >= 0 else -1) / (abs(zeta) + np.hypot(1, zeta))
                    c = 1 / np.hypot(1, t)
                    columns[i], columns[j] = c * (p - t * q), c * (q + t * p)
    values = (columns**2).sum(1)
    order = np.argsort(-values, kind="stable")
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


def scatter(vectors: DataFrame, numbers: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """The sum of v v' over the vectors v that ``numbers`` makes of ``steps``.

    Every task adds up its own vectors, and only these sums are shuffled.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                v = numbers(batch["steps"])
                total = v.T @ v + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "n": total.ravel()})

    rows = vectors.mapInPandas(products, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = rows.sort_values("place")["n"].to_numpy()
    return total.reshape(2 * (int(round(len(total) ** 0.5)),))


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Principal components of distinct vectors (``steps``, all of one length); None without vectors.

    The driver gets one number per pair of dimensions, however many vectors there are.
    """
    n = vectors.count()
    if not n:
        return None
    sums = vectors.select(F.posexplode("steps")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    sums = [int(r["sum"]) for r in sums.orderBy("pos").collect()]
    fitted = Whitening(n, np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64))
    if sums:
        covariance = scatter(vectors, fitted.centred) / n
        fitted.variances, fitted.components = jacobi(pivoted_cholesky(covariance))
        fitted.explained = fitted.variances / max(np.trace(covariance), np.finfo(float).tiny)
    return fitted


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Uncorrelated components of embeddings (``vec_id``, ``embedding``).

    Entries are first rounded down to 64ths.  Components are fitted to every
    distinct vector once, so copies don't pull them, and numbered from 1 by
    falling variance.  Returns one row per row of ``vectors`` and component:
    vec_id, ``component``, ``n`` (distinct vectors), ``deviation`` (the sum of
    (n * entry - sum of entries)^2 over the dimensions, in 64ths; null beyond
    64 bits), ``whitened`` (the vector's place along the component, of
    variance 1 over the distinct vectors), ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the whitened
    vectors' covariance is from the identity at most).

    Left out are vectors that are null or hold a null, non-finite or
    unusually large entry (2^30 or more).  Shorter vectors count as ending in
    zeros.  Directions in which the vectors don't differ are no components, so
    there may be fewer than asked for, and no rows if all vectors are equal.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    rows = vectors.where(usable).select("vec_id", F.transform(entries, lambda x: F.floor(x * STEPS)).alias("steps"))
    longest = rows.agg(F.max(F.size("steps"))).first()[0] or 0
    rows = rows.withColumn("steps", F.concat("steps", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("steps"))))
    distinct = stored(rows.select("steps").distinct(), "vectors")

    fitted = fit_whitening(distinct)
    if fitted is None or fitted.variances is None or not len(fitted.variances):
        return rows.where("false").selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error"
        )
    fitted.components, fitted.variances = fitted.components[:, :components], fitted.variances[:components]
    error = float(np.abs(scatter(distinct, fitted.whitened) / fitted.n - np.eye(len(fitted.variances))).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def placed(steps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"deviation": pd.array(fitted.deviations(steps), "Int64"), "whitened": list(fitted.whitened(steps))})

    rows = rows.select("vec_id", placed("steps").alias("_at"))
    rows = rows.select("vec_id", F.col("_at.deviation").alias("deviation"), F.posexplode("_at.whitened").alias("_place", "whitened"))
    explained = F.array(*(F.lit(float(x)) for x in fitted.explained[:components]))
    return rows.select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
