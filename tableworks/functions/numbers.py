"""Exact numeric helpers and number text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned decimal number as typed: digits, optionally a point and more digits (700, 15.6).
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
# Unsigned whole number: digits only.
UNSIGNED_DIGITS = r"\A[0-9]+\z"


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``round(total / count, places)`` computed exactly, halves away from zero.

    ``total`` and ``count`` are integers (a sum and a count of whole values),
    so the result is formed with integer division and never goes through a
    double or an intermediate decimal rounding. NULL when ``count`` is 0.
    """
    scale = 10 ** places
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    halves = F.when(c > 0, c * 2)
    q = F.call_function("div", F.abs(t) * (2 * scale) + c, halves).cast("decimal(38,0)")
    signed = F.when(t < 0, -q).otherwise(q)
    return F.when(c > 0, (signed / F.lit(scale)).cast(f"decimal({8 + places},{places})"))


def plain_number_text(x: Column) -> Column:
    """Shortest decimal text of a double that reads back to the same value, no ``.0``.

    Whole values print as integers (``700``); others use the shortest
    round-trip digits (``15.6``). Where the default text has an exponent, its
    decimal point is moved instead, so no digit is lost.
    """
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    text = x.cast("string")
    form = r"\A(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"
    sign, first, rest = (F.regexp_extract(text, form, at) for at in (1, 2, 3))
    power = F.regexp_extract(text, form, 4).try_cast("int")
    digits = F.concat(first, F.when(rest == "0", F.lit("")).otherwise(rest))
    expanded = F.concat(sign, F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits))
                        .when(F.length(digits) <= power + 1, F.rpad(digits, power + 1, "0"))
                        .otherwise(F.concat(F.substring(digits, F.lit(1), power + 1), F.lit("."),
                                            F.substring(digits, power + 2, F.length(digits)))))
    return (F.when(whole, x.cast("bigint").cast("string"))
            .when(text.contains("E"), expanded)
            .otherwise(text))
