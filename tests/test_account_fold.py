"""The account fold against applying every operation by itself."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tableworks.operators.account_fold import apply_operation, fold_accounts, running_balances

_ROWS = pa.schema([("account_number", pa.string()), ("posted", pa.bool_()), ("seq", pa.int64()), ("op", pa.string()),
                   ("value", pa.float64()), ("balance", pa.float64()), ("interest_rate", pa.float64()),
                   ("owner_name", pa.string()), ("kind", pa.string()), ("max_seq", pa.int64()), ("last_seq", pa.int64())])


def _history(rng: random.Random, number: str, kind: str | None, size: int, mean: float) -> list[dict]:
    """Made-up operations: some late, some repeated, some without a usable amount."""
    rows = [] if kind is None else [
        {"account_number": number, "posted": False, "balance": 900.0, "interest_rate": 1.5, "kind": kind}]
    seq = 0
    for _ in range(size):
        seq += rng.choice([1, 1, 1, 1, 1, 2, 0, -3])
        op = rng.choices(["deposit", "withdraw", "interest", "set_rate", "close", None], (40, 40, 1, 1, 1, 1))[0]
        value = rng.choices([rng.expovariate(1 / mean), None, math.nan, 0.0, -4.0], (90, 1, 1, 1, 1))[0]
        rows.append({"account_number": number, "posted": True, "seq": seq, "op": op, "value": value})
    return rows


def _one_by_one(rows: list[dict]) -> tuple[list[tuple], list[tuple]]:
    outcomes, states, highest, last = [], {}, {}, {}
    for row in rows:
        number, seq = row["account_number"], row.get("seq")
        if not row["posted"]:
            savings = row["kind"] == "savings"
            states[number] = savings, row["balance"], row["interest_rate"] if savings else None
            continue
        repeated, late = last.get(number) == seq, seq <= highest.get(number, seq - 1)
        last[number], highest[number] = seq, max(seq, highest.get(number, seq))
        if repeated:
            continue
        savings, balance, rate = states.get(number, (None, None, None))
        status = "unknown_account" if savings is None else "late"
        if savings is not None and not late:
            value = math.nan if row["value"] is None else row["value"]
            status, balance, rate = apply_operation(savings, balance, rate, row["op"], value)
            states[number] = savings, balance, rate
        outcomes.append((number, seq, row["op"], status, balance, rate))
    return outcomes, [(number, *state[1:], highest.get(number), last.get(number)) for number, state in states.items()]


@pytest.mark.parametrize("size", [37, 1000, 100_000])
@pytest.mark.parametrize("mean", [1.0, 400.0, 50_000.0])
def test_same_doubles_whatever_the_batches(size, mean):
    rng = random.Random(size)
    rows = [row for number, kind, n in [("a", "regular", 5000), ("b", "savings", 700), ("c", None, 400), ("d", "regular", 0),
                                        ("e", "regular", 3), ("f", "savings", 1), ("g", "regular", 2600)]
            for row in _history(rng, number, kind, n, mean)]
    table = pa.Table.from_pylist(rows, _ROWS)
    found = [row for batch in fold_accounts(iter(table.to_batches(size))) for row in batch.to_pylist()]
    outcomes, closing = _one_by_one(rows)
    names = ("account_number", "seq", "op", "status", "balance", "interest_rate")
    assert [tuple(row[n] for n in names) for row in found if row["record"] == "op"] == outcomes
    names = ("account_number", "balance", "interest_rate", "max_seq", "last_seq")
    assert [tuple(row[n] for n in names) for row in found if row["record"] == "close"] == closing
    assert [row["account_number"] for row in found if row["record"] == "stray"] == ["c"]


def test_infinite_amounts():
    amounts = np.array([5.0, math.inf, -7.0, -math.inf, 4.0, -1.0] * 100)
    balance, expected = 1.0, []
    for amount in amounts.tolist():
        if amount > 0 or -amount <= balance:
            balance += amount
        expected.append(balance)
    with np.errstate(all="ignore"):
        assert np.array_equal(running_balances(1.0, amounts), expected, equal_nan=True)
