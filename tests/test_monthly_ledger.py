"""Monthly posting against a plain replay of everything entered so far."""

from __future__ import annotations

import duckdb
import pytest

from tableworks.operators.account_fold import apply_operation
from tableworks.plans import ledger, monthly_ledger
from tableworks.sources.tables import read_table


def _replayed(accounts: dict, operations: dict) -> dict:
    """(status, balance) per account and seq, for operations given as {(account, seq): (op, value)}."""
    states, found = dict(accounts), {}
    for (number, seq), (op, value) in sorted(operations.items()):
        if number in states:
            savings, balance, rate = states[number]
            status, balance, rate = apply_operation(savings, balance, rate, op, float("nan") if value is None else value)
            states[number] = savings, balance, rate
            found[number, seq] = status, balance
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_months_equal_a_replay_so_far(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    opened = ledger.open_accounts(read_table(spark, folder, "accounts"))
    operations = read_table(spark, folder, "operations")
    monthly_ledger.post_all_months(opened, operations, scratch)

    accounts = {r.account_number: (r.kind == "savings", r.balance, r.interest_rate) for r in opened.collect()}
    rows = duckdb.execute("SELECT account_number, seq, op, value, date_trunc('month', min(entered_at))::DATE FROM "
                          f"'{folder}/operations.parquet' GROUP BY ALL ORDER BY 5").fetchall()
    expected, before, so_far = [], {}, {}
    for month in sorted({row[4] for row in rows}):
        new = {(number, seq): (op, value) for number, seq, op, value, entered in rows if entered == month}
        first = {}
        for number, seq in new:
            first[number] = min(seq, first.get(number, seq))
        so_far |= new
        after = _replayed(accounts, so_far)
        expected += [(month, number, seq, old[0], after[number, seq][0], old[1], after[number, seq][1])
                     for (number, seq), old in before.items() if number in first and first[number] < seq]
        before = after
    found = [tuple(row) for row in monthly_ledger.restated_entries(spark, scratch).collect()]
    assert expected and sorted(map(repr, found)) == sorted(map(repr, expected))

    def listed(journal):
        return sorted(map(repr, map(tuple, journal.select("account_number", "seq", "op", "status", "balance", "interest_rate").collect())))

    journal = listed(monthly_ledger.current_journal(spark, scratch))
    folded = ledger.replay(opened, operations)
    assert journal == listed(ledger.journal(folded))
    states = monthly_ledger.account_states(spark, scratch, max(row[4] for row in rows))
    assert sorted(map(repr, states.collect())) == sorted(map(repr, ledger.statements(folded).collect()))
    monthly_ledger.post_all_months(opened, operations, scratch)
    assert listed(monthly_ledger.current_journal(spark, scratch)) == journal


def test_few_late_accounts_leave_the_history_in_place(spark, scratch, monkeypatch):
    accounts = spark.range(500).selectExpr("cast(id AS string) account_number", "'Made-up owner' owner_name", "'regular' kind",
                                           "100D balance", "CAST(NULL AS double) interest_rate")
    january = spark.range(5000).selectExpr("cast(id % 500 AS string) account_number", "id + 10 seq", "'deposit' op", "1D value",
                                           "timestamp_ntz'2024-01-05 00:00:00' entered_at")
    february = january.where("seq = 10").selectExpr("account_number", "5L seq", "op", "value", "timestamp_ntz'2024-02-05 00:00:00' entered_at")
    plans, fold = [], ledger.fold

    def seen(opened, operations, order):
        plans.append(operations._jdf.queryExecution().executedPlan().toString())
        return fold(opened, operations, order)

    monkeypatch.setattr(ledger, "fold", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # below the size of the history
    try:
        monthly_ledger.post_all_months(accounts, january.unionByName(february), scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2 and "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]
    assert monthly_ledger.restated_entries(spark, scratch).count() == 10
