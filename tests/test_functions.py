"""Column functions checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tableworks.functions.dates import leading_ymd_date
from tableworks.functions.numbers import plain_number_text, rounded_mean
from tableworks.operators.numbering import dense_positions, next_ids


def _python_number_text(x: float) -> str:
    if x == int(x) and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


def test_number_text_is_shortest_round_trip(spark):
    rng = random.Random(7)
    values = [700.0, 15.6, 0.1, 856.09, 1e-3, 123456.789, 2416.0, 0.0, 99999999.99, 1.5e-4]
    values += [round(rng.uniform(0, 10_000), rng.randint(0, 4)) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [(r.x, r.t) for r in df.select("x", plain_number_text(F.col("x")).alias("t")).collect()]
    for x, text in got:
        assert float(text) == x, (x, text)
        if "e" not in repr(x):
            assert text == _python_number_text(x), (x, text)


_YMD = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def _python_leading_date(text):
    if text is None:
        return None
    m = _YMD.match(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_leading_dates_match_python_rule(spark):
    rng = random.Random(11)
    texts = [None, "", " 2024-01-05", "2024-02-30", "2024-13-01", "2024-3-5", "2024-03-05 10:15",
             "05.03.2024", "2024-02-29", "2023-02-29", "2024-1-31x", "20240105", "2024-001-05"]
    for _ in range(400):
        y, m, d = rng.randint(1900, 2100), rng.randint(0, 14), rng.randint(0, 33)
        mm = str(m) if rng.random() < 0.5 else f"{m:02d}"
        dd = str(d) if rng.random() < 0.5 else f"{d:02d}"
        texts.append(f"{y}-{mm}-{dd}" + rng.choice(["", " 12:00", "T1", "abc"]))
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r.t: r.d for r in df.select("t", leading_ymd_date("t").alias("d")).collect()}
    for t in texts:
        assert got[t] == _python_leading_date(t), t


def test_rounded_mean_halves_away_from_zero(spark):
    rows = [(5, 2), (-5, 2), (1, 3), (2, 3), (805, 201), (-805, 201), (1, 8), (-1, 8), (0, 0)]
    df = spark.createDataFrame(rows, "s BIGINT, c BIGINT")
    got = [r.m for r in df.select(rounded_mean(F.col("s"), F.col("c")).alias("m")).collect()]
    assert [str(x) if x is not None else None for x in got] == [
        "2.50", "-2.50", "0.33", "0.67", "4.00", "-4.00", "0.13", "-0.13", None]


def test_dense_positions_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    one = dense_positions(df, ["g", "k"], partitions=1)
    many = dense_positions(df.repartition(9), ["g", "k"], partitions=7)
    a = sorted((r.g, r.k, r.pos) for r in one.collect())
    assert a == sorted((r.g, r.k, r.pos) for r in many.collect())
    assert sorted(p for _, _, p in a) == list(range(5000))


def test_next_ids_start_after_largest(spark):
    existing = spark.createDataFrame([(3,), (10,)], "id BIGINT")
    new = spark.createDataFrame([("b",), ("a",)], "name STRING")
    got = sorted((r.name, r.id) for r in next_ids(new, existing, "id", ["name"]).collect())
    assert got == [("a", 11), ("b", 12)]
    empty = spark.createDataFrame([], "id BIGINT")
    assert sorted(r.id for r in next_ids(new, empty, "id", ["name"]).collect()) == [1, 2]
