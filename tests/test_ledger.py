"""Ledger: opening, single postings, replay, statements and status counts."""

from __future__ import annotations

import math

import pytest

from tableworks.plans import ledger
from tests.oracle import assert_same_rows

CASES = [
    (ledger.open_accounts_job, ledger.OPEN_ACCOUNTS_SQL),
    (ledger.apply_interest_job, ledger.APPLY_INTEREST_SQL),
    (ledger.ledger_replay, ledger.LEDGER_REPLAY_SQL),
    (ledger.account_statements, ledger.ACCOUNT_STATEMENTS_SQL),
    (ledger.ledger_status_counts, ledger.LEDGER_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


def _scenario(spark):
    accounts = spark.createDataFrame(
        [("R1", "Reg", "regular", 5000.0, None), ("S1", "Sav", "savings", 10000.0, 5.0),
         ("R2", "Idle", "regular", 3000.0, 7.0), ("S2", "IdleSav", "savings", 8000.0, 4.0),
         ("N1", "Neg", "savings", -10.0, -2.0), ("N2", "Null", "savings", 100.0, None)],
        "account_number STRING, owner_name STRING, kind STRING, balance DOUBLE, interest_rate DOUBLE")
    ops = spark.createDataFrame(
        [("R1", 1, "deposit", 1500.0), ("R1", 2, "withdraw", 2000.0), ("R1", 3, "withdraw", 6000.0),
         ("R1", 4, "withdraw", 4500.0), ("R1", 5, "deposit", float("nan")), ("R1", 6, "deposit", 0.0),
         ("R1", 7, "interest", None), ("R1", 8, "set_rate", 3.0),
         ("S1", 1, "deposit", 3000.0), ("S1", 2, "withdraw", 1500.0), ("S1", 3, "interest", None),
         ("S1", 3, "interest", None),   # an exact repeat counts once
         ("S1", 4, "interest", None), ("S1", 5, "set_rate", 7.5), ("S1", 6, "interest", None),
         ("S1", 7, "set_rate", -1.0), ("X9", 1, "deposit", 5.0)],
        "account_number STRING, seq BIGINT, op STRING, value DOUBLE")
    return ledger.open_accounts(accounts), ops


def test_reference_scenario(spark):
    opened, ops = _scenario(spark)
    folded = ledger.replay(opened, ops, partitions=3)
    j = {(r.account_number, r.seq): (r.status, r.balance, r.interest_rate)
         for r in ledger.journal(folded).collect()}
    assert len(j) == 16
    assert [j[("R1", k)][0] for k in range(1, 9)] == [
        "ok", "ok", "insufficient_funds", "ok", "non_positive", "non_positive", "not_savings", "not_savings"]
    assert j[("R1", 4)][1] == 0.0 and j[("R1", 8)][2] is None
    assert j[("S1", 3)][1] == pytest.approx(12075.0, abs=1e-9)
    assert j[("S1", 4)][1] == pytest.approx(12678.75, abs=1e-9)
    assert j[("S1", 6)][1] == pytest.approx(13629.65625, abs=1e-9)
    assert j[("S1", 7)] == ("negative_rate", j[("S1", 6)][1], 7.5)
    assert j[("X9", 1)] == ("unknown_account", None, None)
    closing = {r.account_number: (r.balance, r.interest_rate) for r in ledger.statements(folded).collect()}
    assert closing["R2"] == (3000.0, None) and closing["S2"] == (8000.0, 4.0)
    assert closing["N1"] == (0.0, 0.0) and closing["N2"] == (100.0, 0.0)
    assert "X9" not in closing


def test_replay_ignores_partition_count(spark):
    opened, ops = _scenario(spark)
    one = sorted(map(tuple, ledger.journal(ledger.replay(opened, ops, partitions=1)).collect()), key=repr)
    many = sorted(map(tuple, ledger.journal(ledger.replay(opened, ops, partitions=7)).collect()), key=repr)
    assert one == many


def test_single_postings(spark):
    opened, _ = _scenario(spark)
    batch = spark.createDataFrame([("R1", 5000.0), ("S1", float("nan")), ("N1", 1.0), ("X9", 1.0)],
                                  "account_number STRING, value DOUBLE")
    w = {r.account_number: (r.balance, r.status) for r in ledger.post_withdrawals(opened, batch).collect()}
    assert w["R1"] == (0.0, "ok") and w["S1"] == (10000.0, "non_positive")
    assert w["N1"] == (0.0, "insufficient_funds") and w["R2"] == (3000.0, None) and "X9" not in w
    d = {r.account_number: (r.balance, r.status) for r in ledger.post_deposits(opened, batch).collect()}
    assert d["R1"] == (10000.0, "ok") and d["S1"] == (10000.0, "non_positive")
    rates = spark.createDataFrame([("R1", 2.0), ("S1", -1.0), ("S2", 6.5)], "account_number STRING, value DOUBLE")
    s = {r.account_number: (r.interest_rate, r.status) for r in ledger.set_interest_rates(opened, rates).collect()}
    assert s["R1"] == (None, "not_savings") and s["S1"] == (5.0, "negative_rate") and s["S2"] == (6.5, "ok")
    i = {r.account_number: (r.interest, r.balance) for r in ledger.apply_interest(opened).collect()}
    assert i["S1"] == (500.0, 10500.0) and i["R1"] == (None, 5000.0)
    assert not math.isnan(i["S2"][1])
