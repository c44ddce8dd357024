"""Apply operations to accounts in order, each to the state that the one before it left.

Whether a withdrawal succeeds depends on all earlier outcomes, so a history can't be split between
tasks. It streams through one, batch by batch, and only the account's state is kept. The balance of a
regular account only moves by deposits and withdrawals. So a long run of these is a running sum, computed at once
and begun anew at each refused withdrawal. Sums run in the order of the operations, which gives the same doubles as
adding them one by one. Interest multiplies the balance, so savings accounts go step by step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What an operation can be; everything else counts as the last.
OPERATIONS = ("deposit", "withdraw", "interest", "set_rate", "other")
STATUSES = ("ok", "non_positive", "insufficient_funds", "not_savings", "negative_rate", "unknown_operation",
            "unknown_account", "late")
_CODES = {name: code for code, name in enumerate(STATUSES)}
#: Operations from which on a regular account's running sums pay off.
_LONG = 256

#: One row per operation ("op"), and a closing one per account: "close", or "stray" if it was never opened.
FOLDED = pa.schema([
    ("record", pa.string()), ("account_number", pa.string()), ("seq", pa.int64()), ("op", pa.string()),
    ("status", pa.string()), ("balance", pa.float64()), ("interest_rate", pa.float64()), ("owner_name", pa.string()),
    ("kind", pa.string()), ("max_seq", pa.int64()), ("last_seq", pa.int64())])
FOLDED_DDL = ("record STRING, account_number STRING, seq BIGINT, op STRING, status STRING, balance DOUBLE, "
              "interest_rate DOUBLE, owner_name STRING, kind STRING, max_seq BIGINT, last_seq BIGINT")


def apply_operation(savings: bool, balance: float, rate: float | None, op: str, value: float
                    ) -> tuple[str, float, float | None]:
    """One operation on one account's state: (status, balance, rate). NaN fails every comparison."""
    if op == "deposit":
        if value > 0:
            return "ok", balance + value, rate
        return "non_positive", balance, rate
    if op == "withdraw":
        if 0 < value <= balance:
            return "ok", balance - value, rate
        if value > balance:
            return "insufficient_funds", balance, rate
        return "non_positive", balance, rate
    if op == "interest":
        if not savings:
            return "not_savings", balance, rate
        return "ok", balance + balance * (rate / 100), rate
    if op == "set_rate":
        if not savings:
            return "not_savings", balance, rate
        if value >= 0:
            return "ok", balance, value
        return "negative_rate", balance, rate
    return "unknown_operation", balance, rate


def running_balances(balance: float, amounts: np.ndarray) -> np.ndarray:
    """The balance after each amount; withdrawals are negative and leave it as it is if they exceed it."""
    after, at, window = np.empty(len(amounts)), 0, _LONG
    while at < len(amounts):
        ahead = amounts[at:at + window]
        sums = np.cumsum(np.concatenate(([balance], ahead)))
        refused = (ahead < 0) & ~(-ahead <= sums[:-1])
        taken = int(refused.argmax()) if refused.any() else len(ahead)
        after[at:at + taken] = sums[1:taken + 1]
        balance, at = float(sums[taken]), at + taken
        if taken == len(ahead):
            window *= 2
            continue
        window = _LONG
        for amount in amounts[at:at + _LONG].tolist():  # more refusals often follow; single steps are cheaper then
            if amount > 0 or -amount <= balance:
                balance += amount
            after[at] = balance
            at += 1
    return after


@dataclass
class Account:
    """The state of one account between operations."""

    number: str | None
    known: bool = False
    savings: bool = False
    balance: float | None = None
    rate: float | None = None
    owner: str | None = None
    kind: str | None = None
    max_seq: int | None = None
    last_seq: int | None = None

    def post(self, ops: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply operations, given by their codes; returns status codes, and balance and rate after each."""
        if not self.savings and len(ops) >= _LONG:
            return self._post_regular(ops, values)
        found = []
        for op, value in zip(ops.tolist(), values.tolist(), strict=True):
            status, self.balance, self.rate = apply_operation(self.savings, self.balance, self.rate, OPERATIONS[op], value)
            found.append((_CODES[status], self.balance, self.rate))
        status, balances, rates = zip(*found, strict=True) if found else ((), (), ())
        return np.array(status, np.int8), np.array(balances, float), np.array(rates, float)

    def _post_regular(self, ops: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        moving = ops <= OPERATIONS.index("withdraw")
        status = np.where(moving, _CODES["non_positive"], _CODES["not_savings"]).astype(np.int8)
        status[ops == OPERATIONS.index("other")] = _CODES["unknown_operation"]
        moves = np.flatnonzero(moving & (values > 0))
        amounts = np.where(ops[moves] == OPERATIONS.index("deposit"), values[moves], -values[moves])
        with np.errstate(all="ignore"):  # amounts may be infinite
            balances = np.concatenate(([self.balance], running_balances(self.balance, amounts)))
        before = balances[:-1]
        status[moves[(amounts > 0) | (-amounts <= before)]] = _CODES["ok"]
        status[moves[-amounts > before]] = _CODES["insufficient_funds"]
        balances = balances[np.searchsorted(moves, np.arange(len(ops)), "right")]
        self.balance = float(balances[-1])
        return status, balances, np.full(len(ops), np.nan)

    def closing(self) -> tuple:
        return ("close" if self.known else "stray", self.number, None, None, None, self.balance, self.rate, self.owner,
                self.kind, self.max_seq, self.last_seq)


def _account_starts(numbers: pa.Array) -> np.ndarray:
    codes = numbers.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))


def _floats(values: pa.Array) -> np.ndarray:
    return values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)


class _Outcomes:
    """What became of the rows of one batch."""

    def __init__(self, batch: pa.RecordBatch):
        self._batch = batch
        self.seq = batch["seq"].fill_null(0).to_numpy(zero_copy_only=False)
        self.ops = pc.index_in(batch["op"], pa.array(OPERATIONS[:-1])).fill_null(len(OPERATIONS) - 1).to_numpy(zero_copy_only=False)
        self.values = _floats(batch["value"])
        size = batch.num_rows
        self._kept, self._status = np.zeros(size, bool), np.zeros(size, np.int8)
        self._balance, self._rate = np.zeros(size), np.zeros(size)
        self._known, self._savings = np.zeros(size, bool), np.zeros(size, bool)

    def post(self, account: Account, start: int, end: int) -> None:
        """Apply the rows of a range that neither repeat the one before nor come after a higher ``seq``."""
        if start == end:
            return
        seq = self.seq[start:end]
        previous = np.concatenate(([seq[0] - 1 if account.last_seq is None else account.last_seq], seq[:-1]))
        highest = np.maximum.accumulate(np.concatenate(([seq[0] - 1 if account.max_seq is None else account.max_seq], seq)))
        kept = seq != previous
        self._kept[start:end] = kept
        account.last_seq, account.max_seq = int(seq[-1]), int(highest[-1])
        if not account.known:
            self._status[start:end] = _CODES["unknown_account"]
            return
        in_time = seq > highest[:-1]
        posted = start + np.flatnonzero(kept & in_time)
        opening = account.balance, np.nan if account.rate is None else account.rate
        status, balances, rates = account.post(self.ops[posted], self.values[posted])
        self._status[start:end] = _CODES["late"]
        self._status[posted] = status
        place = np.searchsorted(posted, np.arange(start, end), "right")
        self._balance[start:end] = np.concatenate(([opening[0]], balances))[place]
        self._rate[start:end] = np.concatenate(([opening[1]], rates))[place]
        self._known[start:end], self._savings[start:end] = True, account.savings

    def rows(self) -> pa.RecordBatch:
        at = np.flatnonzero(self._kept)
        taken = self._batch.take(pa.array(at))
        none = pa.nulls(len(at))
        columns = {"record": pa.array(["op"]).take(pa.array(np.zeros(len(at), np.int8))),
                   "status": pa.array(STATUSES).take(pa.array(self._status[at])),
                   "balance": pa.array(self._balance[at], mask=~self._known[at]),
                   "interest_rate": pa.array(self._rate[at], mask=~self._savings[at])}
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else taken[f.name] if f.name in ("account_number", "seq", "op")
             else none.cast(f.type) for f in FOLDED], schema=FOLDED)


def _closings(accounts: list[Account]) -> pa.RecordBatch:
    columns = zip(*(account.closing() for account in accounts), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOLDED, strict=True)], schema=FOLDED)


def _opened(row: dict) -> Account:
    """An account by its opening row; one without a kind was never opened, but has received operations."""
    savings = row["kind"] == "savings"
    return Account(row["account_number"], row["kind"] is not None, savings, row["balance"],
                   row["interest_rate"] if savings else None, row["owner_name"], row["kind"], row["max_seq"], row["last_seq"])


def fold_accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold rows that are sorted by account; in each, the opening row comes first, with ``posted`` false.

    An opening row has the account's balance, interest_rate, owner_name, kind, and the highest and the last
    seq received so far, if any. An operation at or below the highest is late and changes nothing; one with the seq of
    the row before it repeats that row and is dropped.
    """
    account = None
    for batch in batches:
        if not batch.num_rows:
            continue
        outcomes, closed = _Outcomes(batch), []
        posted = batch["posted"].to_numpy(zero_copy_only=False)
        openings = iter(batch.filter(pc.invert(batch["posted"])).to_pylist())
        starts = _account_starts(batch["account_number"])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
            number = batch["account_number"][start].as_py()
            if account is None or account.number != number:
                if account:
                    closed.append(account)
                account = Account(number)
            while start < end and not posted[start]:
                account = _opened(next(openings))
                start += 1
            outcomes.post(account, start, end)
        yield outcomes.rows()
        if closed:
            yield _closings(closed)
    if account:
        yield _closings([account])
