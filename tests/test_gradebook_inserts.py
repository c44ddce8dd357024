"""Batches of new gradebook rows: whole or not at all, in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tableworks.plans import gradebook as gb
from tableworks.plans.gradebook_inserts import first_come, store_batches
from tableworks.sources.tables import SCHEMAS

NOW, DAY = dt.datetime(2025, 9, 1), dt.date(2025, 9, 1)
STORED = {"students": [(7, "Ann", "G1")], "subjects": [(3, "Math")], "grades": [(9, 7, 3, 5, NOW)],
          "attendance": [], "notes": [(2, 7, "old", NOW, ["old"])]}
GOOD = {"students": ("Bob", "G1"), "subjects": ("Art", ), "grades": (7, 3, 4), "attendance": (7, DAY, "late"), "notes": (None, "new text")}
BAD = {"students": [(None, "G1"), ("B" * 101, "G1"), ("Bob", "G" * 21)], "subjects": [("Math",), (None,), ("Art",)],
       "grades": [(8, 3, 4), (7, 4, 4), (7, 3, 6), (7, 3, None)], "attendance": [(7, None, "late"), (7, DAY, "Late"), (1, DAY, "late")],
       "notes": [(7, None), (8, "x")]}


@pytest.mark.parametrize("name", gb.TABLES)
def test_one_bad_row_refuses_its_batch_alone(spark, scratch, name):
    for table, rows in STORED.items():
        schema = SCHEMAS[table] + (", search_vector ARRAY<STRING>" if table == "notes" else "")
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{table}")
    fields = [f for f in SCHEMAS[name].split(", ")[1:] if "created_at" not in f]
    good = GOOD[name]
    fresh = [(f"{good[0]} 2",), (f"{good[0]} 3",)] if name == "subjects" else [good, good]
    rows = [(0, 0, *good)] + [(at, 10 * at + place, *row) for at, bad in enumerate(BAD[name], 1) for place, row in enumerate([fresh[0], bad])]
    rows += [(99, 991, *fresh[1]), (99, 990, *fresh[0])]
    inserts = {name: spark.createDataFrame(rows, ", ".join(["batch BIGINT", "item BIGINT", *fields]))}
    found = {r.batch: (r.table_name, r.row_count, r.status, r.first_id) for r in store_batches(scratch, inserts, NOW).collect()}
    top = max((row[0] for row in STORED[name]), default=0)
    assert found == {0: (name, 1, "inserted", top + 1), 99: (name, 2, "inserted", top + 2)} | {
        at: (name, 2, "refused", None) for at in range(1, len(BAD[name]) + 1)}
    now = sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}").collect()))
    assert now[:len(STORED[name])] == STORED[name]
    more = {"grades": (NOW,), "notes": (NOW, ["new", "text"])}.get(name, ())
    assert now[len(STORED[name]):] == [(top + 1 + at, *row, *more) for at, row in enumerate([good, *fresh])]


def test_values_go_to_the_first_batch_that_is_not_refused(spark):
    rng = random.Random(2)
    claims = {batch: {rng.randint(0, 60) for _ in range(rng.randint(1, 4))} for batch in range(60)}
    taken, expected = set(), []
    for batch, values in claims.items():
        if not values & taken:
            expected.append(batch)
            taken |= values
    rows = [(batch, value) for batch, values in claims.items() for value in values]
    assert sorted(r.batch for r in first_come(spark.createDataFrame(rows, "batch long, value long")).collect()) == expected
