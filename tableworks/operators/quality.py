"""Declared constraints checked as data-quality jobs.

Parquet tables cannot enforce ``NOT NULL``, ``UNIQUE``, ``CHECK``,
``REFERENCES`` or ``VARCHAR(n)``, so each rule is a job that returns the
violating rows, identified by table name and the row's first column. Checks
on several columns of one table share one scan: the failing column names of
a row are collected in an array and exploded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _violations(df: DataFrame, table: str, id_col: str, tests: Mapping[str, Column],
                values: Mapping[str, Column] | None = None, value_name: str = "value") -> DataFrame:
    """One row per (row, column) whose test is true, optionally with a reported value."""
    def entry(col: str, test: Column) -> Column:
        fields = [F.lit(col).alias("column_name")]
        if values is not None:
            fields.append(values[col].alias(value_name))
        return F.when(test, F.struct(*fields))
    hits = F.filter(F.array(*[entry(c, t) for c, t in tests.items()]), lambda x: x.isNotNull())
    return df.select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                     F.inline(hits))


def null_violations(df: DataFrame, table: str, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``NOT NULL``: (table_name, row_id, column_name) for every NULL in ``columns``."""
    return _violations(df, table, id_col, {c: F.col(c).isNull() for c in columns})


def unique_violations(df: DataFrame, table: str, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``UNIQUE``: every row whose non-NULL value in a column occurs more than once.

    Duplicate values are found by an aggregate (combined map-side, so a hot
    value is counted in pieces) and joined back to their rows.
    """
    parts = []
    for c in columns:
        dups = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_tw_n"))
                .where("_tw_n > 1").select(c))
        parts.append(
            df.select(id_col, c).join(dups, c, "left_semi").select(
                F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
    return _union(parts)


def range_violations(df: DataFrame, column: str, low, high) -> DataFrame:
    """Inclusive range ``CHECK``: rows whose non-NULL value is outside [low, high]."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).between(low, high))


def allowed_value_violations(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """``CHECK ... IN``: rows whose non-NULL value is not exactly one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def foreign_key_violations(child: DataFrame, table: str, id_col: str, column: str,
                           parent: DataFrame, parent_key: str) -> DataFrame:
    """``REFERENCES``: child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return (child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(id_col).cast("bigint").alias("row_id"),
                    F.lit(column).alias("column_name"), F.col(column).cast("bigint").alias("missing_key")))


def char_length(column: str) -> Column:
    """``VARCHAR`` length: code points after removing trailing U+0020 spaces."""
    return F.char_length(F.rtrim(F.col(column)))


def length_violations(df: DataFrame, table: str, id_col: str,
                      limits: Mapping[str, int]) -> DataFrame:
    """``VARCHAR(n)``: (table_name, row_id, column_name, length) for values over their limit."""
    tests = {c: F.col(c).isNotNull() & (char_length(c) > n) for c, n in limits.items()}
    lengths = {c: char_length(c).cast("int") for c in limits}
    return _violations(df, table, id_col, tests, values=lengths, value_name="length")


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """``DEFAULT``: add each omitted column with its default; supplied columns stay as given."""
    for name, value in defaults.items():
        if name not in rows.columns:
            rows = rows.withColumn(name, value)
    return rows


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
