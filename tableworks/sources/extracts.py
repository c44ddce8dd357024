"""Sales extract files (CSV, fields by position) and relational databases over JDBC.

The CSV readers give the same typed rows as the stored extract tables:
fields bind by position, the header line is skipped, quotes are plain text,
and each row carries ``line_no``, its position in the file. Numbers parse
strictly (``try_cast``), so a malformed number becomes NULL and the loads
refuse the row instead of failing the job.

A strict load judges every id and number first. It stores the lines that are well formed as
typed rows, and the others as they are, each with the first column at fault.

The JDBC helpers write loaded tables to an outside database, skipping keys it
already holds, and read a query back as a partitioned DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.sources.device_text import read_lines

# Column names and types of each extract file, in file order.
EXTRACT_FIELDS = {
    "products": [("product_id", "bigint"), ("name", "string"), ("category", "string"), ("price", "double")],
    "customers": [("customer_id", "bigint"), ("name", "string"), ("region", "string")],
    "sales": [("sale_id", "bigint"), ("sale_date", "string"), ("product_id", "bigint"),
              ("customer_id", "bigint"), ("quantity", "int"), ("amount", "double")],
}


def read_extract_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of a ``products``, ``customers`` or ``sales`` CSV file, with ``line_no``.

    Blank lines are skipped, and so are lines without a readable id in their first
    field; missing trailing fields are NULL; extra fields are ignored.
    """
    fields = EXTRACT_FIELDS[kind]
    lines = read_lines(spark, path).where((F.col("line_no") > 1) & (F.col("line") != ""))
    parts = F.split("line", ",")
    cols = [F.get(parts, i).try_cast(t).alias(name) if t != "string" else F.get(parts, i).alias(name)
            for i, (name, t) in enumerate(fields)]
    return lines.select(*cols, (F.col("line_no") - 1).alias("line_no")).where(F.col(fields[0][0]).isNotNull())


# Digits with an optional minus, and for decimal numbers a point and more digits.
_WELL_FORMED = {"bigint": r"\A-?[0-9]+\z", "int": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+(\.[0-9]+)?\z"}


def judge_lines(lines: DataFrame, kind: str) -> DataFrame:
    """The typed fields of extract lines, with ``column_name``, the first malformed one of a line.

    ``lines`` has line_no and line. A line splits at every comma and quotes are plain text, so a comma in
    a name shifts the fields after it; fields beyond the last column are ignored. An id or number is
    malformed if it is empty, missing, padded, partly numeric or too large for its type.
    """
    parts = F.split("line", ",")
    fields, faults = [], []
    for at, (name, kind_of_value) in enumerate(EXTRACT_FIELDS[kind]):
        text = F.get(parts, at)
        value = text if kind_of_value == "string" else text.try_cast(kind_of_value)
        fields.append(value.alias(name))
        if kind_of_value != "string":
            good = text.rlike(_WELL_FORMED[kind_of_value]) & value.isNotNull()
            faults.append(F.when(~F.coalesce(good, F.lit(False)), F.lit(name)))
    return lines.select("line_no", "line", *fields, F.coalesce(*faults, F.lit(None)).alias("column_name"))


def load_lines(lines: DataFrame, kind: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the lines of one extract in a new ``folder``, in one pass; returns accepted and refused ones.

    Accepted lines are the typed rows that the warehouse loads. Refused ones keep their text, to be mended.
    """
    judged = judge_lines(lines, kind)
    refused = F.col("column_name").isNotNull()
    judged = judged.withColumn("line", F.when(refused, F.col("line"))).withColumn(
        "outcome", F.when(refused, "refused").otherwise("accepted"))
    judged.write.partitionBy("outcome").parquet(folder)
    stored = lines.sparkSession.read.schema(judged.schema).parquet(folder)
    names = [name for name, _ in EXTRACT_FIELDS[kind]]
    return (stored.where("outcome = 'accepted'").select(*names, "line_no"),
            stored.where("outcome = 'refused'").select("line_no", "column_name", "line"))


def load_extract_csv(spark: SparkSession, path: str, kind: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Strictly load a CSV file with a header line, see :func:`load_lines`; blank lines are skipped."""
    lines = read_lines(spark, path).where((F.col("line_no") > 1) & (F.col("line") != ""))
    return load_lines(lines.select((F.col("line_no") - 1).alias("line_no"), "line"), kind, folder)


def write_database(df: DataFrame, url: str, table: str, key: str,
                   properties: Mapping[str, str], existing_keys: DataFrame | None = None) -> None:
    """Append ``df`` to a database table, skipping rows whose ``key`` it already holds.

    ``existing_keys`` defaults to the table's keys read over the same
    connection; batches are written per partition by Spark's JDBC writer.
    """
    spark = df.sparkSession
    if existing_keys is None:
        existing_keys = read_database(spark, url, f"(SELECT {key} FROM {table}) keys", properties)
    fresh = df.join(existing_keys.select(key), key, "left_anti").select(*df.columns)
    fresh.write.jdbc(url, table, mode="append", properties=dict(properties))


def read_database(spark: SparkSession, url: str, query: str, properties: Mapping[str, str],
                  partition_column: str | None = None, lower: int = 0, upper: int = 0,
                  partitions: int = 1) -> DataFrame:
    """Read a table or a parenthesised query; with a partition column, read in parallel ranges."""
    if partition_column:
        return spark.read.jdbc(url, query, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=dict(properties))
    return spark.read.jdbc(url, query, properties=dict(properties))
