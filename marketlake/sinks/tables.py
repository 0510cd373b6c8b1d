"""A Parquet warehouse with atomic table replacement and per-date partitions.

Layout under a warehouse root:

* an unpartitioned table ``T`` is a folder ``T/`` of numbered versions
  ``T/v000001/``, ``T/v000002/``...  A version is committed when Spark's
  job commit has written its ``_SUCCESS`` marker.  Readers use the newest
  committed version, so a write that stops part-way is never visible and
  the previous version stays readable.  Version numbers are never reused,
  so a rerun cannot collide with a leftover of a stopped attempt.
* a table partitioned by ``date_id`` is written with Spark's dynamic
  partition overwrite: only the dates present in the incoming rows are
  replaced, every other date is left untouched.

Old versions are kept; nothing here deletes table data.  Parquet offers no
``MERGE`` or primary key, so keyed loads rewrite the table from a merge
plan (:mod:`marketlake.operators.merge`); a table format with MERGE (Delta
Lake, Iceberg) would avoid the full rewrite where one is available.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators import merge


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...] | None
    partition: str | None = None

    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


# The six warehouse tables: columns, primary key and partitioning.
WAREHOUSE_TABLES = {
    "dim_products": TableSpec(
        "dim_products",
        "product_id BIGINT, name STRING, price DOUBLE, list_price DOUBLE, original_price DOUBLE, "
        "description STRING, category_id BIGINT, brand_name STRING, category_name STRING",
        ("product_id",),
    ),
    "dim_sellers": TableSpec(
        "dim_sellers",
        "seller_id BIGINT, seller_link STRING, seller_logo STRING, seller_name STRING, store_id BIGINT",
        ("seller_id",),
    ),
    "dim_customers": TableSpec(
        "dim_customers",
        "customer_id BIGINT, name STRING, fullname STRING, region STRING, created_time TIMESTAMP_NTZ",
        ("customer_id",),
    ),
    "dim_date": TableSpec(
        "dim_date",
        "date_id BIGINT, date DATE, year INT, month INT, day INT, weekday STRING, day_of_week INT, "
        "week_of_year INT, quarter INT, is_weekend BOOLEAN",
        ("date_id",),
    ),
    "fact_daily_prices": TableSpec(
        "fact_daily_prices",
        "product_id BIGINT, price DOUBLE, list_price DOUBLE, original_price DOUBLE, stock_qty BIGINT, "
        "quantity_sold BIGINT, seller_id BIGINT, date_id BIGINT",
        None,
        partition="date_id",
    ),
    "fact_reviews": TableSpec(
        "fact_reviews",
        "review_id BIGINT, customer_id BIGINT, product_id BIGINT, seller_id BIGINT, rating BIGINT, "
        "thank_count BIGINT, date_id BIGINT",
        ("review_id",),
    ),
}

# Load order: calendar and dimensions before facts.
LOAD_ORDER = ("dim_date", "dim_products", "dim_sellers", "dim_customers", "fact_daily_prices", "fact_reviews")

_VERSION = re.compile(r"^v(\d{6,})$")


class Warehouse:
    """Tables under one root folder (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or WAREHOUSE_TABLES)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---------------------------------------------------------------- layout
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        d = self._Path(self.table_dir(name))
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory():
                done = self._fs.exists(self._Path(st.getPath(), "_SUCCESS"))
                out.append((int(m.group(1)), done))
        return sorted(out)

    def current_version(self, name: str) -> str | None:
        committed = [v for v, done in self._versions(name) if done]
        return f"{self.table_dir(name)}/v{committed[-1]:06d}" if committed else None

    def exists(self, name: str) -> bool:
        spec = self.tables[name]
        if spec.partition:
            return self._exists(f"{self.table_dir(name)}/_SUCCESS")
        return self.current_version(name) is not None

    # ----------------------------------------------------------------- reads
    def read(self, name: str) -> DataFrame:
        spec = self.tables[name]
        if spec.partition:
            path = self.table_dir(name)
        else:
            path = self.current_version(name)
            if path is None:
                raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        df = self.spark.read.schema(spec.schema()).parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema().fields])

    def count(self, name: str) -> int:
        return self.read(name).count()

    # ---------------------------------------------------------------- writes
    def ensure(self, name: str) -> None:
        """Create the table with its declared schema if it does not exist."""
        if self.exists(name):
            return
        spec = self.tables[name]
        empty = self.spark.createDataFrame([], spec.schema())
        if spec.partition:
            empty.write.mode("append").partitionBy(spec.partition).parquet(self.table_dir(name))
        else:
            self._write_version(name, empty)

    def ensure_all(self) -> None:
        for name in self.tables:
            self.ensure(name)

    def _write_version(self, name: str, df: DataFrame) -> None:
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        spec = self.tables[name]
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema().fields])
        out.write.mode("errorifexists").parquet(f"{self.table_dir(name)}/v{nxt:06d}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the table's next version; visible once committed."""
        if self.tables[name].partition:
            raise ValueError(f"{name} is partitioned; use replace_partitions")
        self._write_version(name, df)

    def upsert(self, name: str, source: DataFrame, checked: bool = False) -> None:
        """Keyed merge of ``source`` into the table (see :func:`merge.upsert`).

        Null or conflicting source keys raise before anything is written,
        unless the caller guarantees one row per non-null key
        (``checked``); an empty source writes nothing.
        """
        spec = self.tables[name]
        self.ensure(name)
        source = source.persist()
        try:
            if not checked:
                merge.check_keys(source, spec.key)
            if source.isEmpty():
                return
            self.replace(name, merge.upsert(self.read(name), source, spec.key))
        finally:
            source.unpersist()

    def insert_if_absent(self, name: str, rows: DataFrame) -> None:
        spec = self.tables[name]
        self.ensure(name)
        target = self.read(name)
        new = merge.conform(rows, target).distinct().join(target.select(*spec.key), list(spec.key), "left_anti")
        new = new.persist()
        try:
            if not new.isEmpty():
                self.replace(name, target.unionByName(new))
        finally:
            new.unpersist()

    def replace_partitions(self, name: str, rows: DataFrame, values=()) -> None:
        """Replace the stored rows of every partition value present in ``rows``.

        Those of ``values`` also go where ``rows`` has none for them.
        """
        spec = self.tables[name]
        self.ensure(name)
        for value in values:
            path = f"{self.table_dir(name)}/{spec.partition}={value}"
            if self._exists(path):
                nothing = self.spark.createDataFrame([], spec.schema()).drop(spec.partition)
                nothing.write.mode("overwrite").parquet(path)
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema().fields])
        # Otherwise every task would write a small file for every value.
        out = out.hint("rebalance", F.col(spec.partition))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(spec.partition)
            .parquet(self.table_dir(name))
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows without any key check."""
        spec = self.tables[name]
        self.ensure(name)
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema().fields])
        if spec.partition:
            out.write.mode("append").partitionBy(spec.partition).parquet(self.table_dir(name))
        else:
            self.replace(name, merge.append(self.read(name), out))

    def counts(self) -> DataFrame:
        """One row per table: table_name, row_count."""
        rows = [(name, self.count(name)) for name in self.tables]
        return self.spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")
