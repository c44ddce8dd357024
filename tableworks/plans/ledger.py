"""Bank ledger: open accounts, post operations, replay whole histories.

Accounts are ``regular`` or ``savings``. Operations are ``deposit``,
``withdraw``, ``interest`` (savings only) and ``set_rate`` (savings only).
Money is an unrounded double and arithmetic keeps the order
``balance + balance * (rate / 100)``. NULL and NaN amounts fail every
comparison, so they are refused.

Single postings (one deposit, withdrawal or rate change per account) are
column expressions over a left join. Replaying a history is a fold: whether
a withdrawal succeeds depends on every earlier outcome, so it cannot be a
running sum. The replay shuffles once by account (opening rows travel in
the same shuffle as the operations, so no join is needed), sorts each
partition by (account, seq) and folds with ``mapInArrow``, carrying one
account's state across Arrow batches: memory stays constant however long a
history is. Exact repeated operation rows meet side by side after the sort
and are dropped there, so de-duplication costs no extra shuffle.

The fold is sequential within an account by definition; a single very busy
account is replayed by one task while all other accounts spread over the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.account_fold import FOLDED_DDL, fold_accounts
from tableworks.session import run_folder
from tableworks.sources.tables import read_table

JOURNAL_SCHEMA = ("account_number STRING, seq BIGINT, op STRING, status STRING, balance DOUBLE, "
                  "interest_rate DOUBLE")
STATEMENT_COLUMNS = ["account_number", "owner_name", "kind", "balance", "interest_rate"]


def _number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def open_accounts(requests: DataFrame) -> DataFrame:
    """Opened accounts: negative balances become 0; savings rates below 0 or NULL become 0.

    Regular accounts (any kind other than ``savings``) carry a NULL rate.
    """
    savings = F.col("kind") == "savings"
    rate = F.col("interest_rate")
    return requests.select(
        "account_number", "owner_name", "kind",
        F.when(F.col("balance") < 0, F.lit(0.0)).otherwise(F.col("balance")).alias("balance"),
        F.when(savings, F.when(rate.isNull() | (rate < 0), F.lit(0.0)).otherwise(rate))
        .cast("double").alias("interest_rate"))


def _one_per_account(opened: DataFrame, batch: DataFrame) -> DataFrame:
    return opened.join(batch.select("account_number", F.col("value").alias("_tw_v"),
                                    F.lit(True).alias("_tw_has")), "account_number", "left")


def post_deposits(opened: DataFrame, deposits: DataFrame) -> DataFrame:
    """Apply at most one deposit (``account_number, value``) per account."""
    v = F.col("_tw_v")
    ok = _number(v) & (v > 0)
    has = F.col("_tw_has").isNotNull()
    return _one_per_account(opened, deposits).select(
        "account_number",
        F.when(has & ok, F.col("balance") + v).otherwise(F.col("balance")).alias("balance"),
        F.when(has, F.when(ok, F.lit("ok")).otherwise(F.lit("non_positive"))).alias("status"))


def post_withdrawals(opened: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Apply at most one withdrawal per account: refused if not positive or above the balance."""
    v, b = F.col("_tw_v"), F.col("balance")
    both = _number(v) & _number(b)
    ok = both & (v > 0) & (v <= b)
    short = both & (v > b)
    has = F.col("_tw_has").isNotNull()
    return _one_per_account(opened, withdrawals).select(
        "account_number",
        F.when(has & ok, b - v).otherwise(b).alias("balance"),
        F.when(has, F.when(ok, F.lit("ok")).when(short, F.lit("insufficient_funds"))
               .otherwise(F.lit("non_positive"))).alias("status"))


def apply_interest(opened: DataFrame) -> DataFrame:
    """One interest period: savings gain ``balance * (rate / 100)``; regular accounts unchanged."""
    savings = F.col("kind") == "savings"
    interest = F.when(savings, F.col("balance") * (F.col("interest_rate") / 100))
    return opened.select(
        "account_number", interest.alias("interest"),
        F.when(savings, F.col("balance") + interest).otherwise(F.col("balance")).alias("balance"))


def set_interest_rates(opened: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply at most one rate change per account; negative rates and regular accounts are refused."""
    v = F.col("_tw_v")
    savings = F.col("kind") == "savings"
    has = F.col("_tw_has").isNotNull()
    ok = _number(v) & (v >= 0)
    return _one_per_account(opened, changes).select(
        "account_number",
        F.when(has & savings & ok, v).otherwise(F.col("interest_rate")).alias("interest_rate"),
        F.when(has, F.when(~savings, F.lit("not_savings")).when(ok, F.lit("ok"))
               .otherwise(F.lit("negative_rate"))).alias("status"))


# ---------------------------------------------------------------------------
# Replay
# ---------------------------------------------------------------------------


def fold(accounts: DataFrame, operations: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Apply each account's operations in ``order``; see :mod:`tableworks.operators.account_fold` for the rows.

    ``accounts`` may carry ``max_seq`` and ``last_seq``, the highest and the last seq that each has received.
    """
    rows = accounts.withColumn("posted", F.lit(False)).unionByName(
        operations.select("account_number", "seq", "op", "value", *(c for c in order if c != "seq")).withColumn("posted", F.lit(True)),
        allowMissingColumns=True)
    for name in ("max_seq", "last_seq"):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast("bigint"))
    grouped = rows.repartition(*([partitions] if partitions else []), "account_number")
    return grouped.sortWithinPartitions("account_number", "posted", *order).select(
        "account_number", "posted", "seq", "op", "value", "balance", "interest_rate", "owner_name", "kind", "max_seq", "last_seq"
    ).mapInArrow(fold_accounts, FOLDED_DDL)


def replay(opened: DataFrame, operations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fold every account's operations in seq order.

    Returns rows with ``record`` = ``op`` (one per distinct operation: status,
    balance and rate after it) or ``close`` (one per opened account: closing
    owner, kind, balance and rate).
    """
    return fold(opened, operations, ["seq"], partitions)


def journal(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("record") == "op").select(
        "account_number", "seq", "op", "status", "balance", "interest_rate")


def statements(folded: DataFrame) -> DataFrame:
    return folded.where(F.col("record") == "close").select(*STATEMENT_COLUMNS)


def reconcile(live_journal: DataFrame, live_accounts: DataFrame, closing: DataFrame) -> DataFrame:
    """Live and replayed state of every account whose live state leaves out late operations, with their number."""
    late = live_journal.where("status = 'late'").groupBy("account_number").agg(F.count(F.lit(1)).alias("late_operations"))

    def state(accounts: DataFrame, name: str) -> DataFrame:
        return accounts.select("account_number", F.col("balance").alias(f"{name}_balance"), F.col("interest_rate").alias(f"{name}_rate"))

    return late.join(state(live_accounts, "live"), "account_number").join(state(closing, "replayed"), "account_number").select(
        "account_number", "late_operations", "live_balance", "replayed_balance", "live_rate", "replayed_rate")


def status_counts(journal_rows: DataFrame) -> DataFrame:
    return journal_rows.groupBy("op", "status").agg(F.count(F.lit(1)).alias("operations"))


def balance_history(journal_rows: DataFrame, operations: DataFrame, opened: DataFrame) -> DataFrame:
    """Per opened account and day with operations: their number and the closing balance.

    The closing balance is that after the highest ``seq`` entered so far, so a day that
    brings only late operations repeats the balance of the day before.
    """
    days = operations.select("account_number", "seq", F.to_date("entered_at").alias("day")).groupBy(
        "account_number", "seq").agg(F.min("day").alias("day"))
    last = F.max(F.struct("seq", "balance")).alias("last")
    daily = (journal_rows.select("account_number", "seq", "balance").join(days, ["account_number", "seq"])
             .groupBy("account_number", "day").agg(F.count(F.lit(1)).alias("operations"), last))
    so_far = Window.partitionBy("account_number").orderBy("day")
    return (daily.join(opened.select("account_number"), "account_number", "left_semi")
            .select("account_number", "day", "operations", F.max("last").over(so_far)["balance"].alias("closing_balance")))


def balance_by_day(history: DataFrame, opened: DataFrame) -> DataFrame:
    """Per day and kind of account: all balances at the day's end and the accounts that were active.

    Each day adds its changes to the opening total, so idle accounts need no row of their own.
    """
    before = F.lag("closing_balance").over(Window.partitionBy("account_number").orderBy("day"))
    accounts = opened.select("account_number", "kind", F.col("balance").alias("opening"))
    changes = (history.join(accounts, "account_number")
               .withColumn("change", F.col("closing_balance") - F.coalesce(before, F.col("opening")))
               .groupBy("day", "kind").agg(F.sum("change").alias("change"), F.count(F.lit(1)).alias("active_accounts")))
    opening = accounts.groupBy("kind").agg(F.sum("opening").alias("opening"))
    # One row per day and kind: as many as the calendar has, whatever the number of accounts.
    grid = opening.withColumn("day", F.explode(changes.agg(F.collect_set("day")).scalar()))
    total = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.partitionBy("kind").orderBy("day"))
    return grid.join(changes, ["day", "kind"], "left").select(
        "day", "kind", (F.col("opening") + total).alias("total_balance"),
        F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"))


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return open_accounts(read_table(spark, folder, "accounts")), read_table(spark, folder, "operations")


def replay_job(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Replay all histories; write the journal and the closing states once, read both back."""
    out = run_folder(spark, "ledger_replay")
    replay(*_inputs(spark, folder)).write.partitionBy("record").parquet(f"{out}/folded")
    folded = spark.read.parquet(f"{out}/folded")
    return {"journal": journal(folded), "statements": statements(folded)}


def open_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_accounts(read_table(spark, folder, "accounts"))


def apply_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    return apply_interest(open_accounts(read_table(spark, folder, "accounts")))


def ledger_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replay_job(spark, folder)["journal"]


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    return replay_job(spark, folder)["statements"]


def ledger_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    opened, operations = _inputs(spark, folder)
    return balance_history(replay_job(spark, folder)["journal"], operations, opened)


def bank_balance_by_day(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'balance_history')}/history"
    ledger_balance_history(spark, folder).write.parquet(path)
    return balance_by_day(spark.read.parquet(path), open_accounts(read_table(spark, folder, "accounts")))


def ledger_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return status_counts(journal(replay(*_inputs(spark, folder))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

OPEN_ACCOUNTS_SQL = """
SELECT account_number, owner_name, kind,
       CASE WHEN balance < 0 THEN 0.0 ELSE balance END AS balance,
       CASE WHEN kind = 'savings' THEN
         CASE WHEN interest_rate IS NULL OR interest_rate < 0 THEN 0.0 ELSE interest_rate END END
         AS interest_rate
FROM accounts"""
APPLY_INTEREST_SQL = f"""
SELECT account_number,
       CASE WHEN kind = 'savings' THEN balance * (interest_rate / 100) END AS interest,
       CASE WHEN kind = 'savings' THEN balance + balance * (interest_rate / 100) ELSE balance END AS balance
FROM ({OPEN_ACCOUNTS_SQL})"""
_REPLAY_CTE = f"""
opened AS ({OPEN_ACCOUNTS_SQL}),
ops AS (SELECT DISTINCT account_number, seq, op, value FROM operations),
steps AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.account_number ORDER BY o.seq) AS k
  FROM ops o SEMI JOIN opened a ON o.account_number = a.account_number),
walk(account_number, k, seq, op, status, balance, rate, sav) AS (
  SELECT account_number, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, balance, interest_rate,
         kind = 'savings'
  FROM opened
  UNION ALL
  SELECT w.account_number, s.k, s.seq, s.op,
    CASE
      WHEN s.op = 'deposit' THEN CASE WHEN NOT isnan(s.value) AND s.value > 0 THEN 'ok' ELSE 'non_positive' END
      WHEN s.op = 'withdraw' THEN CASE
        WHEN NOT isnan(s.value) AND NOT isnan(w.balance) AND s.value > 0 AND s.value <= w.balance THEN 'ok'
        WHEN NOT isnan(s.value) AND NOT isnan(w.balance) AND s.value > w.balance THEN 'insufficient_funds'
        ELSE 'non_positive' END
      WHEN s.op = 'interest' THEN CASE WHEN w.sav THEN 'ok' ELSE 'not_savings' END
      WHEN s.op = 'set_rate' THEN CASE WHEN NOT w.sav THEN 'not_savings'
        WHEN NOT isnan(s.value) AND s.value >= 0 THEN 'ok' ELSE 'negative_rate' END
    END,
    CASE
      WHEN s.op = 'deposit' AND NOT isnan(s.value) AND s.value > 0 THEN w.balance + s.value
      WHEN s.op = 'withdraw' AND NOT isnan(s.value) AND NOT isnan(w.balance) AND s.value > 0
           AND s.value <= w.balance THEN w.balance - s.value
      WHEN s.op = 'interest' AND w.sav THEN w.balance + w.balance * (w.rate / 100)
      ELSE w.balance END,
    CASE WHEN s.op = 'set_rate' AND w.sav AND NOT isnan(s.value) AND s.value >= 0 THEN s.value
         ELSE w.rate END,
    w.sav
  FROM walk w JOIN steps s ON s.account_number = w.account_number AND s.k = w.k + 1)"""
LEDGER_REPLAY_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT account_number, seq, op, status, balance, rate AS interest_rate FROM walk WHERE k > 0
UNION ALL
SELECT account_number, seq, op, 'unknown_account', NULL, NULL FROM ops o
WHERE NOT EXISTS (SELECT 1 FROM opened a WHERE a.account_number = o.account_number)"""
ACCOUNT_STATEMENTS_SQL = f"""WITH RECURSIVE {_REPLAY_CTE}
SELECT a.account_number, a.owner_name, a.kind, w.balance, w.rate AS interest_rate
FROM opened a
JOIN (SELECT account_number, max(k) AS k FROM walk GROUP BY account_number) l
  ON l.account_number = a.account_number
JOIN walk w ON w.account_number = l.account_number AND w.k = l.k"""
LEDGER_STATUS_COUNTS_SQL = (f"SELECT op, status, count(*) AS operations FROM ({LEDGER_REPLAY_SQL}) "
                            f"GROUP BY op, status")
