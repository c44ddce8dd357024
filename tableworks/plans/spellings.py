"""Bring names that are written in several ways to one spelling.

Categories, regions, study groups and attendance statuses are typed by hand. Values that differ only in case
and white space are one name, and its most frequent spelling becomes the standard one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.session import run_folder
from tableworks.sources.tables import read_table, table_path

#: The columns that hold such names, by table.
NAMES = {"product_csv": "category", "customer_csv": "region", "students": "group_number", "attendance": "status"}


def plain_name(spelling: Column) -> Column:
    """Lower case, single spaces inside, none at the ends. White space is all that Unicode calls so."""
    return F.trim(F.regexp_replace(F.lower(spelling), r"(?U)\s+", " "))


def replaced_spellings(table: DataFrame, column: str) -> DataFrame:
    """Each spelling that isn't its name's standard one: spelling, standard, row_count.

    The standard is the most frequent spelling, then the shortest, then the first by code point. Rows are
    counted per spelling first, so a frequent name doesn't gather its rows in one task.
    """
    counts = (table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    best = Window.partitionBy(plain_name(F.col("spelling"))).orderBy(F.desc("row_count"), F.length("spelling"), "spelling")
    return counts.select("spelling", F.first("spelling").over(best).alias("standard"), "row_count").where("spelling <> standard")


def with_standard_spellings(table: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """The table with every replaced spelling of the column changed to its standard one."""
    known = replaced.select(F.col("spelling").alias(column), F.col("standard").alias("_tw_standard"))
    return table.join(known, column, "left").withColumn(column, F.coalesce("_tw_standard", column)).select(*table.columns)


def standard_spellings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the tables with standard spellings to ``target`` (default: a new folder); return what was replaced."""
    target = target or run_folder(spark, "standard_spellings")
    found = []
    for name, column in NAMES.items():
        table, path = read_table(spark, folder, name), f"{target}/replaced/{name}"
        replaced_spellings(table, column).write.parquet(path)
        replaced = spark.read.parquet(path)
        with_standard_spellings(table, column, replaced).write.parquet(table_path(target, name))
        found.append(replaced.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, found)


_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
STANDARD_SPELLINGS_SQL = f"""
WITH names AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS spelling FROM {t}" for t, c in NAMES.items())}
),
counts AS (SELECT *, count(*) AS row_count FROM names WHERE spelling IS NOT NULL GROUP BY ALL),
best AS (
  SELECT table_name, column_name, spelling, first_value(spelling) OVER (
    PARTITION BY table_name, trim(regexp_replace(lower(spelling), '{_SPACE}', ' ', 'g'))
    ORDER BY row_count DESC, length(spelling), spelling) AS standard, row_count
  FROM counts
)
SELECT * FROM best WHERE spelling <> standard"""
