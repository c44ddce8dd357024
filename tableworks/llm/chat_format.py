"""Format conversations as training text that can be read back exactly.

A turn is written as ``<turn ROLE>TEXT</turn>``. Every turn is first written as it is and
parsed back. If a role or text comes back changed, because it contains the marks
themselves or looks escaped, it is escaped and written again, until the parser returns the source.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _ROLE_END, _CLOSE = "<turn ", ">", "</turn>"
_ESCAPED_CLOSE = "<\\/turn>"


def _replaced(value: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        value = F.replace(value, F.lit(old), F.lit(new))
    return value


def escape_text(text: Column) -> Column:
    """Backslashes doubled, and one put inside every closing mark."""
    return _replaced(text, ("\\", "\\\\"), (_CLOSE, _ESCAPED_CLOSE))


def unescape_text(text: Column) -> Column:
    return _replaced(text, (_ESCAPED_CLOSE, _CLOSE), ("\\\\", "\\"))


def _escape_role(role: Column) -> Column:
    return _replaced(role, ("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def _unescape_role(role: Column) -> Column:
    return _replaced(role, ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), role, F.lit(_ROLE_END), text, F.lit(_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.split(formatted, f"\\Q{_CLOSE}\\E", -1)
    turns = F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        end = F.instr(part, _ROLE_END)
        return F.struct(
            _unescape_role(F.substring(part, len(_OPEN) + 1, end - len(_OPEN) - 1)).alias("role"),
            unescape_text(F.substring(part, end + 1, F.length(part))).alias("text"))

    return F.transform(turns, turn)


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans, the places that training scores.

    ``messages`` has conv_id, turn, role and text. Turns are written in order; those of equal
    or no number are ordered by role and text, the latter first of all. A null role or text counts as
    empty; rows without a conv_id are one conversation; repeated rows are written each; other
    columns are left out. A span is (start, length) in characters from 0 and covers the text of
    one turn of ``loss_role``, as it is escaped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def reads_back(written: Column) -> Column:
        return parse_turns(written) == F.array(F.struct(F.col("role"), F.col("text")))

    safe = messages.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _written(F.col("role"), F.col("text"))
    escaped = _written(_escape_role(F.col("role")), escape_text(F.col("text")))
    written = safe.withColumn("written", F.when(reads_back(plain), plain).when(reads_back(escaped), escaped)
                              .otherwise(F.raise_error(F.lit("a turn doesn't survive its own format"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.instr("written", _ROLE_END)
    placed = written.select(
        "conv_id", F.row_number().over(order).alias("place"), "written", (F.col("role") == loss_role).alias("scored"),
        (F.sum(F.length("written")).over(order.rowsBetween(Window.unboundedPreceding, 0))
         - F.length("written") + head).alias("start"),
        (F.length("written") - head - len(_CLOSE)).cast("long").alias("length"))
    turns = F.sort_array(F.collect_list(F.struct("place", "written", "scored", "start", "length")))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["scored"]), lambda t: F.struct(t["start"], t["length"])
                    ).alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that training scores, read from the formatted conversation and unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape_text(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of conversations, computed from the formatted text alone, to compare with their source."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("scored", loss_text(F.col("formatted"), F.col("loss_spans")))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                F.length("scored").cast("long").alias("loss_chars"), F.sha2("scored", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars")))
