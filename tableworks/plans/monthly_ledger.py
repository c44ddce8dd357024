"""Post operations month by month into a stored journal.

Books are closed monthly, by the month in which operations were entered. Some come late: their ``seq`` lies below that
of entries posted in earlier months, whose balances then change. Only such an account is taken back, to its state before
its first late operation; all others go on from where the last month left them. Each month writes its own entries and
those that it restates, so the journal keeps every version, and its latest versions equal a replay of all operations so far.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.account_fold import FOLDED_DDL
from tableworks.plans import ledger
from tableworks.session import run_folder
from tableworks.sources.tables import read_table

_MONTHS = "month DATE, attempt STRING"
_STATE = ["account_number", "owner_name", "kind", "balance", "interest_rate", "max_seq"]


def by_month(operations: DataFrame) -> DataFrame:
    """Each operation once, with the first day of the month in which it was first entered."""
    first = F.min_by(F.struct("op", "value"), "entered_at").alias("first")
    return operations.groupBy("account_number", "seq").agg(first, F.min("entered_at").alias("entered_at")).select(
        "account_number", "seq", "first.*", F.trunc("entered_at", "month").alias("month"))


def _posted(spark: SparkSession, books: str) -> DataFrame:
    spark.createDataFrame([], _MONTHS).write.mode("ignore").parquet(f"{books}/months")
    return spark.read.schema(_MONTHS).parquet(f"{books}/months")


def _versions(spark: SparkSession, books: str) -> DataFrame:
    """Everything that the posted months wrote: entries (``record`` = op) and the states of all accounts (close)."""
    schema = f"{FOLDED_DDL}, attempt STRING"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("attempt", "record").parquet(f"{books}/folded")
    return spark.read.schema(schema).parquet(f"{books}/folded").join(F.broadcast(_posted(spark, books)), "attempt")


def post_month(opened: DataFrame, log: DataFrame, books: str, month: dt.date) -> None:
    """Post one month of ``log``, as :func:`by_month` gives it, onto the books; months come in order.

    A month that is posted already is left alone, and one that broke off doesn't count. The accounts with late
    operations are stored first: their size is known then, and if they are few, the history is neither shuffled nor sorted.
    """
    spark = log.sparkSession
    months = [row.month for row in _posted(spark, books).collect()]  # one row per month
    if month in months:
        return
    new = log.where(F.col("month") == month)
    accounts, operations = opened.withColumn("max_seq", F.lit(None).cast("bigint")).select(_STATE), new
    if months:
        written = _versions(spark, books)
        held = written.where((F.col("record") == "close") & (F.col("month") == max(months))).select(_STATE)
        late = (new.groupBy("account_number").agg(F.min("seq").alias("first_seq"))
                .join(held.select("account_number", "max_seq"), "account_number").where("first_seq < max_seq").drop("max_seq"))
        late.write.parquet(stored := f"{run_folder(spark, 'late_accounts')}/late")
        late = spark.read.schema(late.schema).parquet(stored)
        state = F.max_by(F.struct("balance", "interest_rate"), F.struct("seq", "month")).alias("state")
        before = (written.where("record = 'op'").join(late, "account_number").where("seq < first_seq")
                  .groupBy("account_number").agg(state))
        opening = opened.select("account_number", F.struct("balance", "interest_rate").alias("opening"))
        taken_back = (late.join(opening, "account_number").join(before, "account_number", "left")
                      .select("account_number", F.coalesce("state", "opening").alias("state")))
        accounts = held.join(taken_back, "account_number", "left").select(
            "account_number", "owner_name", "kind",
            *(F.when(F.col("state").isNull(), F.col(name)).otherwise(F.col("state")[name]).alias(name)
              for name in ("balance", "interest_rate")),
            F.when(F.col("state").isNull(), F.col("max_seq")).alias("max_seq"))
        again = log.where(F.col("month") < month).join(late, "account_number").where("seq > first_seq")
        operations = new.unionByName(again.select(new.columns))
    attempt = uuid.uuid4().hex
    ledger.fold(accounts, operations, ["seq"]).withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
        "attempt", "record").parquet(f"{books}/folded")
    spark.range(1).select(F.lit(month).alias("month"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(
        f"{books}/months")


def current_journal(spark: SparkSession, books: str) -> DataFrame:
    """The latest version of every entry."""
    entry = F.max_by(F.struct("op", "status", "balance", "interest_rate"), "month").alias("entry")
    return _versions(spark, books).where("record = 'op'").groupBy("account_number", "seq").agg(entry).select(
        "account_number", "seq", "entry.*")


def account_states(spark: SparkSession, books: str, month: dt.date) -> DataFrame:
    """The statement of every account after a month."""
    return _versions(spark, books).where((F.col("record") == "close") & (F.col("month") == month)).select(ledger.STATEMENT_COLUMNS)


def restated_entries(spark: SparkSession, books: str) -> DataFrame:
    """One row per month and earlier entry that the month restated, with the values before and after."""
    earlier = Window.partitionBy("account_number", "seq").orderBy("month")
    return (_versions(spark, books).where("record = 'op'")
            .withColumn("old", F.lag(F.struct("status", "balance")).over(earlier)).where("old IS NOT NULL")
            .select("month", "account_number", "seq", F.col("old.status").alias("old_status"), F.col("status").alias("new_status"),
                    F.col("old.balance").alias("old_balance"), F.col("balance").alias("new_balance")))


def post_all_months(opened: DataFrame, operations: DataFrame, books: str) -> None:
    """Post every month of the operations, oldest first. A run that was stopped goes on where it ended."""
    spark, path = operations.sparkSession, f"{run_folder(operations.sparkSession, 'monthly_log')}/log"
    by_month(operations).write.partitionBy("month").parquet(path)
    log = spark.read.schema("account_number STRING, seq BIGINT, op STRING, value DOUBLE, month DATE").parquet(path)
    for row in log.select("month").distinct().orderBy("month").collect():  # as many as the calendar has
        post_month(opened, log, books, row.month)


def ledger_monthly_posting(spark: SparkSession, folder: str) -> DataFrame:
    books = run_folder(spark, "monthly_ledger")
    post_all_months(ledger.open_accounts(read_table(spark, folder, "accounts")), read_table(spark, folder, "operations"), books)
    return restated_entries(spark, books)
