"""Insert batches of new rows into the gradebook tables, each batch as a whole or not at all.

A batch is refused if any of its rows breaks a declared rule of its table. Foreign keys are checked against the
students and subjects given, so batches inserted together can't refer to each other. Values that must be
unique go to the batch that comes first, unless that one is refused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableworks.operators import quality
from tableworks.operators.numbering import next_ids
from tableworks.plans import gradebook as gb
from tableworks.plans.search import with_search_vectors
from tableworks.session import run_folder


def _broken(rows: DataFrame, name: str, stored: dict[str, DataFrame]) -> DataFrame:
    """Batches with a row that breaks a rule which doesn't depend on other batches."""
    key = gb.KEYS[name]
    numbered = rows.withColumn(key, F.col("item"))
    faults = [gb.row_rule_violations({name: numbered}).select("row_id")]
    for child, column, parent, parent_key in gb.FOREIGN_KEYS:
        if child == name:
            faults.append(quality.foreign_key_violations(numbered, name, key, column, stored[parent], parent_key).select("row_id"))
    broken = gb.union_all(faults).distinct().join(rows.select("batch", F.col("item").alias("row_id")), "row_id").select("batch")
    for column in gb.UNIQUE[name]:
        if column != key:
            taken = rows.join(stored[name].select(column), column, "left_semi").select("batch")
            repeated = rows.groupBy("batch", column).count().where("count > 1").select("batch")
            broken = broken.union(taken).union(repeated)
    return broken.distinct()


def first_come(claims: DataFrame) -> DataFrame:
    """Batches that get all values they claim (batch, value), in ascending order of batches.

    A batch that is first for all its values gets them; others that want one of these are refused and
    free their own claims for the rest. This repeats until all are decided, and each round decides
    every batch without an undecided rival before it.
    """
    spark, out, at = claims.sparkSession, run_folder(claims.sparkSession, "batch_claims"), 0
    claims.distinct().write.parquet(f"{out}/undecided-0")
    spark.createDataFrame([], claims.select("batch").schema).write.parquet(f"{out}/accepted")
    while not (undecided := spark.read.parquet(f"{out}/undecided-{at}")).isEmpty():
        first = F.min("batch").over(Window.partitionBy("value"))
        ready = undecided.withColumn("leads", F.col("batch") == first).groupBy("batch").agg(F.bool_and("leads").alias("leads"))
        ready = ready.where("leads").select("batch")
        ready.write.mode("append").parquet(f"{out}/accepted")
        taken = undecided.join(ready, "batch", "left_semi").select("value")
        decided = undecided.join(taken, "value", "left_semi").select("batch").union(ready).distinct()
        at += 1
        undecided.join(decided, "batch", "left_anti").write.parquet(f"{out}/undecided-{at}")
    return spark.read.parquet(f"{out}/accepted")


def insert_batches(stored: dict[str, DataFrame], name: str, rows: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Judge batches of new rows for the table ``name``; returns (outcome per batch, accepted rows as stored).

    ``rows`` has the table's columns without its key, and ``batch`` and ``item``, which number the batches and all
    rows. New keys follow the largest stored one, by batch and item. Omitted creation times are ``now``, and
    notes get their search vectors. The outcome has table_name, batch, row_count, status and first_id.
    """
    key = gb.KEYS[name]
    good = rows.join(_broken(rows, name, stored), "batch", "left_anti")
    for column in gb.UNIQUE[name]:
        if column != key:
            good = good.join(first_come(good.select("batch", F.col(column).alias("value"))), "batch", "left_semi")
    new = next_ids(good, stored[name], key, ["batch", "item"])
    if "created_at" in stored[name].columns:
        new = gb.apply_created_at(new, now)
    first = new.groupBy("batch").agg(F.min(key).alias("first_id"))
    outcome = rows.groupBy("batch").agg(F.count(F.lit(1)).alias("row_count")).join(first, "batch", "left").select(
        F.lit(name).alias("table_name"), "batch", "row_count",
        F.when(F.col("first_id").isNull(), "refused").otherwise("inserted").alias("status"), "first_id")
    if "search_vector" in stored[name].columns:
        new = with_search_vectors(new)
    return outcome, new.select(*stored[name].columns)


def store_batches(folder: str, inserts: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Insert into the gradebook stored in ``folder``, appending each table's accepted rows at once.

    All batches are judged against the tables as they are before. Returns the outcome of every batch.
    """
    spark = next(iter(inserts.values())).sparkSession
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in gb.TABLES}
    out, outcomes = run_folder(spark, "gradebook_inserts"), []
    for name, rows in inserts.items():
        outcome, new = insert_batches(stored, name, rows, now)
        outcome.write.parquet(f"{out}/outcome/{name}")
        new.write.parquet(f"{out}/rows/{name}")
        outcomes.append(spark.read.parquet(f"{out}/outcome/{name}"))
    for name in inserts:
        spark.read.schema(stored[name].schema).parquet(f"{out}/rows/{name}").write.mode("append").parquet(f"{folder}/{name}")
    return gb.union_all(outcomes)
