"""Key-based row selection: first row per key, anti joins, keyed upserts.

Written so that a key holding a large share of all rows does not land in one
task whole: "first row per key" is a ``row_number() == 1`` filter, which Spark
turns into a partial per-partition limit before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key in ``order`` (ties broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_tw_rn", F.row_number().over(w)).where("_tw_rn = 1").drop("_tw_rn")


def missing_rows(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key has no row in ``target`` (``NOT EXISTS``).

    A NULL key never matches, so such rows are always returned.
    """
    return incoming.join(target.select(*keys), list(keys), "left_anti").select(*incoming.columns)


def append_new_keys(incoming: DataFrame, key: str, path: str) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING`` into the Parquet table at ``path``, made if missing.

    Only rows whose key the table doesn't hold are written; a NULL key counts as a key here.
    ``incoming`` has one row per key. Returns the table as it is afterwards.
    """
    spark = incoming.sparkSession
    incoming.limit(0).write.mode("ignore").parquet(path)
    held = spark.read.schema(incoming.schema).parquet(path).select(F.col(key).alias("_tw_held"))
    incoming.join(held, F.col(key).eqNullSafe(F.col("_tw_held")), "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(incoming.schema).parquet(path)


def content_name(*tables: DataFrame) -> str:
    """A name for the rows of some tables, the same in whatever order and files they lie.

    Each table is read once and gives its number of rows and the sums of two 64-bit hashes per row.
    """
    totals = []
    for table in tables:
        values = [F.struct(F.col(name).isNull(), name) for name in table.columns]  # hashes skip NULLs
        sums = (F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2))
        totals.append(tuple(table.agg(F.count(F.lit(1)), *sums).first()))
    return hashlib.sha256(repr(totals).encode()).hexdigest()
