"""Live account state from a stream of operations.

Operations arrive as Parquet files. Each micro-batch is sorted by arrival (``entered_at``, then
``seq``) within its accounts and folded like a replay, starting from the states that the last
batch left: balance, rate, and the highest ``seq`` received. An operation whose ``seq`` is at or
below the highest is ``late`` and changes nothing; an exact repeat of the row before it is
dropped. Input arriving in seq order therefore gives the replay's journal.

An account's operations stream through its task, so memory doesn't grow with a backlog. Each batch writes
its journal rows and the states of all accounts, and counts only once it is listed as finished. A
batch that runs again after a stop is known by its number. As every batch writes all states, few large ones cost less.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.account_fold import FOLDED_DDL
from tableworks.plans import ledger
from tableworks.sources.tables import SCHEMAS
from tableworks.streaming.common import file_stream

_BATCHES = "number BIGINT, attempt STRING"
_ARRIVAL = ["entered_at", "seq"]


def _finished(spark: SparkSession, out: str) -> DataFrame:
    spark.createDataFrame([], _BATCHES).write.mode("ignore").parquet(f"{out}/batches")
    return spark.read.schema(_BATCHES).parquet(f"{out}/batches")


def _folded(spark: SparkSession, out: str) -> DataFrame:
    schema = f"{FOLDED_DDL}, attempt STRING"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("attempt", "record").parquet(f"{out}/folded")
    return spark.read.schema(schema).parquet(f"{out}/folded")


def _states(spark: SparkSession, out: str) -> DataFrame:
    """The state of every account after the last finished batch, also of those that were never opened."""
    last = _finished(spark, out).agg(F.max_by("attempt", "number")).first()[0]
    return _folded(spark, out).where((F.col("attempt") == last) & (F.col("record") != "op")).select(
        "account_number", "owner_name", "kind", "balance", "interest_rate", "max_seq", "last_seq")


def post_arrivals(operations: DataFrame, opened: DataFrame, out: str, number: int, partitions: int | None = None) -> None:
    """Apply one batch of arrived operations to the live ledger at ``out``, unless it is applied already."""
    spark = operations.sparkSession
    finished = _finished(spark, out)
    if not finished.where(F.col("number") == number).isEmpty():
        return
    attempt, accounts = uuid.uuid4().hex, opened
    if not finished.isEmpty():
        held = _states(spark, out)
        accounts = held.unionByName(opened.join(held, "account_number", "left_anti"), allowMissingColumns=True)
    ledger.fold(accounts, operations, _ARRIVAL, partitions).withColumn("attempt", F.lit(attempt)).write.mode(
        "append").partitionBy("attempt", "record").parquet(f"{out}/folded")
    spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(attempt).alias("attempt")).write.mode(
        "append").parquet(f"{out}/batches")


def run_ledger_stream(spark: SparkSession, source: str, opened: DataFrame, out: str,
                      files_per_batch: int | None = None, state_partitions: int | None = None) -> None:
    """Run (or resume) the ledger stream from ``source`` until caught up.

    ``state_partitions`` is the number of tasks that share the accounts.
    """
    def post(operations: DataFrame, number: int) -> None:
        operations.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")  # off in a stream's own session
        post_arrivals(operations, opened, out, number, state_partitions)

    (file_stream(spark, source, SCHEMAS["operations"], files_per_batch).writeStream.foreachBatch(post)
     .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start().awaitTermination())


def stream_journal(spark: SparkSession, out: str) -> DataFrame:
    """Outcome of every operation that has arrived."""
    return ledger.journal(_folded(spark, out).join(_finished(spark, out), "attempt", "left_semi"))


def live_accounts(spark: SparkSession, out: str) -> DataFrame:
    """The live state of all opened accounts."""
    return _states(spark, out).where("kind is not null").select(*ledger.STATEMENT_COLUMNS)
