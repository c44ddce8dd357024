"""Streaming jobs on small arrivals built here: late rows, repeats across batches, restarts."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from tableworks.plans import ledger, sales
from tableworks.streaming import attendance as live_attendance
from tableworks.streaming import ledger as live_ledger
from tableworks.streaming import sales as live_sales

T0 = dt.datetime(2024, 1, 1)


def _arrive(spark, rows, schema, folder):
    """Append one file of rows to the source folder (one micro-batch per file)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


OPS = "account_number STRING, seq BIGINT, op STRING, value DOUBLE, entered_at TIMESTAMP_NTZ"


def test_ledger_stream_marks_late_and_drops_repeats(spark, scratch):
    accounts = spark.createDataFrame([("A", "Ann", "savings", 100.0, 10.0), ("B", "Bob", "regular", 50.0, None)],
                                     "account_number STRING, owner_name STRING, kind STRING, balance DOUBLE, "
                                     "interest_rate DOUBLE")
    opened = ledger.open_accounts(accounts)
    src, out = f"{scratch}/ops", f"{scratch}/ledger"
    _arrive(spark, [("A", 1, "deposit", 50.0, T0), ("A", 3, "interest", None, T0.replace(hour=1)),
                    ("B", 1, "withdraw", 80.0, T0)], OPS, src)
    live_ledger.run_ledger_stream(spark, src, opened, out, state_partitions=2)
    _arrive(spark, [("A", 3, "interest", None, T0.replace(hour=1)),     # exact repeat of the last row
                    ("A", 2, "withdraw", 10.0, T0.replace(hour=2)),     # arrives after seq 3: late
                    ("A", 4, "withdraw", 200.0, T0.replace(hour=3)),
                    ("Z", 1, "deposit", 5.0, T0)], OPS, src)
    live_ledger.run_ledger_stream(spark, src, opened, out, state_partitions=2)
    live_ledger.run_ledger_stream(spark, src, opened, out, state_partitions=2)   # nothing new
    got = {(r.account_number, r.seq): (r.status, r.balance) for r in live_ledger.stream_journal(spark, out).collect()}
    assert got == {("A", 1): ("ok", 150.0), ("A", 3): ("ok", 165.0), ("B", 1): ("insufficient_funds", 50.0),
                   ("A", 2): ("late", 165.0), ("A", 4): ("insufficient_funds", 165.0),
                   ("Z", 1): ("unknown_account", None)}
    assert {tuple(r) for r in live_ledger.live_accounts(spark, out).collect()} == {
        ("A", "Ann", "savings", 165.0, 10.0), ("B", "Bob", "regular", 50.0, None)}
    closing = ledger.statements(ledger.replay(opened, spark.read.schema(OPS).parquet(src)))
    compared = ledger.reconcile(live_ledger.stream_journal(spark, out), live_ledger.live_accounts(spark, out), closing)
    assert [tuple(r) for r in compared.collect()] == [("A", 1, 165.0, pytest.approx(154.0), 10.0, 10.0)]


SALES = ("sale_id BIGINT, sale_date STRING, product_id BIGINT, customer_id BIGINT, quantity INT, "
         "amount DOUBLE, line_no BIGINT")


def test_sales_stream_refuses_repeats_across_batches(spark, scratch):
    src, out = f"{scratch}/sales", f"{scratch}/load"
    _arrive(spark, [(1, "2024-01-01", 1, 1, 1, 1.0, 1), (2, "bad", 1, 1, 1, 1.0, 2),
                    (1, "2024-01-02", 1, 1, 1, 9.0, 3)], SALES, src)
    live_sales.load_sales_stream(spark, src, out)
    _arrive(spark, [(1, "2024-01-03", 1, 1, 1, 5.0, 4), (2, "2024-01-04", 1, 1, 1, 2.0, 5),
                    (3, "2024-01-05", None, 1, 1, 2.0, 6)], SALES, src)
    live_sales.load_sales_stream(spark, src, out)
    live_sales.load_sales_stream(spark, src, out)
    facts = {r.sale_id: float(r.amount) for r in sales.stored_facts(spark, out).collect()}
    assert facts == {1: 1.0, 2: 2.0}
    rejects = {r.line_no: r.reject_reason for r in sales.stored_rejects(spark, out).collect()}
    assert rejects == {2: "bad_date", 3: "duplicate", 4: "duplicate", 6: "missing_field"}


FIXES = "fix_id BIGINT, student_id BIGINT, date_attended DATE, status STRING, entered_at TIMESTAMP_NTZ"


def test_attendance_stream_keeps_highest_fix_and_one_insert(spark, scratch):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    start = spark.createDataFrame([(10, 5, d1, "absent"), (11, 5, d1, "late")],
                                  "attendance_id BIGINT, student_id BIGINT, date_attended DATE, status STRING")
    src, out = f"{scratch}/fixes", f"{scratch}/state"
    _arrive(spark, [(7, 5, d1, "present", T0), (3, 6, d2, "late", T0), (4, 6, d2, "Present", T0)], FIXES, src)
    live_attendance.apply_fixes_stream(spark, src, out)
    _arrive(spark, [(2, 5, d1, "absent", T0.replace(day=2)),      # lower id arriving later: ignored
                    (9, 6, d2, "absent", T0.replace(day=2))], FIXES, src)
    live_attendance.apply_fixes_stream(spark, src, out)
    rows = sorted(tuple(r) for r in live_attendance.current_attendance(spark, start, out).collect())
    assert rows == [(10, 5, d1, "present"), (11, 5, d1, "present"), (14, 6, d2, "absent")]
    assert [r.fix_id for r in live_attendance.refused_fixes(spark, out).collect()] == [4]
