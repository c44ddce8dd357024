"""Device catalog text files: ``kind;brand;model;price;params;apps`` lines.

Parsing and formatting are native column expressions over a DataFrame of
``(line_no, line)``; nothing is parsed on the driver. Reading a text file
back in line order uses each line's file, split offset and in-split read
order, then dense numbering (no single-partition sort).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.numbers import UNSIGNED_DECIMAL, UNSIGNED_DIGITS, plain_number_text
from tableworks.operators.numbering import dense_positions

KINDS = ("Smartphone", "Laptop")
LAYOUTS = ("params_first", "apps_first")
DEVICE_COLUMNS = ["pos", "kind", "brand", "model", "price", "apps", "os", "memory", "screen_size",
                  "battery"]
# Devices are counted by blocks of 2 to the power of this many lines.
_BLOCK_BITS = 12
# Characters a saved field may not hold: they would split or end the line.
FORBIDDEN = r"[;|\r\n]"


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def app_list(text: Column) -> Column:
    """Split a ``|``-joined app field.

    An empty or missing field is an empty list; one trailing empty item is
    dropped; other empty items, order and repeats stay.
    """
    items = F.split(text, r"\|", -1)
    last = F.get(items, F.size(items) - 1)
    return (F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
            .when(last == "", F.slice(items, 1, F.size(items) - 1))
            .otherwise(items))


def app_text(apps: Column) -> Column:
    """Inverse of :func:`app_list`: a list ending in an empty item gets one more ``|``."""
    last = F.get(apps, F.size(apps) - 1)
    return F.concat(F.array_join(apps, "|"), F.when(last == "", F.lit("|")).otherwise(F.lit("")))


def parse_device_lines(lines: DataFrame, layout: str = "params_first") -> DataFrame:
    """Typed devices of the catalog lines, with ``reject_reason`` for bad numbers.

    Lines of other kinds, blank lines included, are dropped. Every kept line
    has ``line_no`` and either device fields or a ``reject_reason``.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    f = F.split(F.col("line"), ";", 6)
    params, apps = (F.get(f, 4), F.get(f, 5)) if layout == "params_first" else (F.get(f, 5), F.get(f, 4))
    p = F.split(params, "-", 2)
    left, right = F.get(p, 0), F.get(p, 1)
    phone = F.col("kind") == "Smartphone"
    df = lines.select(
        "line_no", "line", F.get(f, 0).alias("kind"), F.get(f, 1).alias("brand"),
        F.get(f, 2).alias("model"), F.get(f, 3).alias("_tw_price"),
        left.alias("_tw_left"), right.alias("_tw_right"), apps.alias("_tw_apps"),
    ).where(F.col("kind").isin(list(KINDS)))
    price_ok = _matches(F.col("_tw_price"), UNSIGNED_DECIMAL)
    left_ok = _matches(F.col("_tw_left"), UNSIGNED_DECIMAL)
    right_ok = _matches(F.col("_tw_right"), UNSIGNED_DIGITS) & F.col("_tw_right").try_cast("int").isNotNull()
    reason = (F.when(~price_ok, F.lit("bad_price"))
              .when(phone & ~right_ok, F.lit("bad_memory"))
              .when(~phone & ~left_ok, F.lit("bad_screen_size"))
              .when(~phone & ~right_ok, F.lit("bad_battery")))
    return df.select(
        "line_no", "line", "kind", "brand", "model",
        F.col("_tw_price").try_cast("double").alias("price"),
        app_list(F.col("_tw_apps")).alias("apps"),
        F.when(phone, F.col("_tw_left")).alias("os"),
        F.when(phone, F.col("_tw_right").try_cast("int")).alias("memory"),
        F.when(~phone, F.col("_tw_left").try_cast("double")).alias("screen_size"),
        F.when(~phone, F.col("_tw_right").try_cast("int")).alias("battery"),
        reason.alias("reject_reason"))


def load_catalog(lines: DataFrame, layout: str = "params_first") -> tuple[DataFrame, DataFrame]:
    """(catalog, rejects): accepted devices numbered 0.. in line order, and rejected lines."""
    parsed = parse_device_lines(lines, layout)
    accepted = parsed.where(F.col("reject_reason").isNull())
    catalog = dense_positions(accepted.select("line_no", *DEVICE_COLUMNS[1:]), ["line_no"]).select(*DEVICE_COLUMNS)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("line_no", "line", "reject_reason")
    return catalog, rejects


def devices_by_line(lines: DataFrame, layout: str = "params_first") -> DataFrame:
    """Accepted devices with their line number as ``pos``: in list order, but with gaps.

    Enough to count devices or to find one, and needs no sort.
    """
    accepted = parse_device_lines(lines, layout).where(F.col("reject_reason").isNull())
    return accepted.withColumn("pos", F.col("line_no")).select(*DEVICE_COLUMNS)


def with_list_positions(chosen: DataFrame, devices: DataFrame) -> DataFrame:
    """Turn the line numbers in ``pos`` of some ``devices`` into list positions, without sorting the list.

    A position is the number of devices in earlier blocks of lines and of those before it in its own
    block. Only line numbers are shuffled; the running total has one row per 4096 lines.
    """
    blocks = devices.groupBy(F.shiftright("pos", _BLOCK_BITS).alias("_tw_block")).agg(
        F.sort_array(F.collect_list("pos")).alias("_tw_lines"))
    earlier = Window.orderBy("_tw_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_tw_block", F.size("_tw_lines").alias("_tw_n")).select(
        "_tw_block", F.coalesce(F.sum("_tw_n").over(earlier), F.lit(0)).alias("_tw_before"))
    placed = chosen.withColumn("_tw_block", F.shiftright("pos", _BLOCK_BITS)).join(blocks, "_tw_block").join(before, "_tw_block")
    return placed.withColumn("pos", F.col("_tw_before") + F.array_position("_tw_lines", F.col("pos")) - 1).select(*chosen.columns)


def parse_base_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Untagged ``brand;model;price;apps`` lines: (devices numbered in line order, rejects)."""
    f = F.split(F.col("line"), ";", 4)
    df = lines.select("line_no", "line", F.get(f, 0).alias("brand"), F.get(f, 1).alias("model"),
                      F.get(f, 2).alias("_tw_price"), app_list(F.get(f, 3)).alias("apps"))
    ok = _matches(F.col("_tw_price"), UNSIGNED_DECIMAL)
    devices = dense_positions(df.where(ok), ["line_no"]).select(
        "pos", "brand", "model", F.col("_tw_price").cast("double").alias("price"), "apps")
    rejects = df.where(~ok).select("line_no", "line", F.lit("bad_price").alias("reject_reason"))
    return devices, rejects


def format_device_lines(devices: DataFrame, layout: str = "params_first") -> tuple[DataFrame, DataFrame]:
    """(lines, refused): one ``(pos, line)`` per device, and devices that cannot be written.

    A device is refused when a text field or an app holds ``;``, ``|`` or a
    line break. Numbers are written as the shortest text that reads back to
    the same value.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    phone = F.col("kind") == "Smartphone"
    params = F.when(phone, F.concat_ws("-", F.coalesce("os", F.lit("")), F.col("memory").cast("string"))
                    ).otherwise(F.concat_ws("-", plain_number_text(F.col("screen_size")),
                                            F.col("battery").cast("string")))
    apps = app_text(F.col("apps"))
    fields = [F.col("kind"), F.col("brand"), F.col("model"), plain_number_text(F.col("price"))]
    fields += [params, apps] if layout == "params_first" else [apps, params]
    bad = F.lit(False)
    for c in ("kind", "brand", "model", "os"):
        bad = bad | _matches(F.col(c), FORBIDDEN)
    bad = bad | F.coalesce(F.exists("apps", lambda a: a.rlike(FORBIDDEN)), F.lit(False))
    flagged = devices.withColumn("_tw_bad", bad)
    lines = flagged.where(~F.col("_tw_bad")).select(
        "pos", F.concat_ws(";", *[F.coalesce(x, F.lit("")) for x in fields]).alias("line"))
    return lines, flagged.where(F.col("_tw_bad")).drop("_tw_bad")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text file, in ``pos`` order across its part files."""
    lines.orderBy("pos").select("line").write.mode("errorifexists").text(path)


def replace_lines(lines: DataFrame, path: str) -> None:
    """Save lines like :func:`write_lines`, in the place of an earlier save if there is one.

    The new text is written aside and takes its name once it is finished, so a save that breaks off leaves
    the old one readable. The old one isn't deleted: it moves to a name ending in ``.replaced-`` and a code.
    """
    spark, code = lines.sparkSession, uuid.uuid4().hex
    write_lines(lines, f"{path}.writing-{code}")
    name = spark._jvm.org.apache.hadoop.fs.Path
    files = name(path).getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [(path, f"{path}.replaced-{code}")] if files.exists(name(path)) else []
    for old, new in [*moves, (f"{path}.writing-{code}", path)]:
        if not files.rename(name(old), name(new)):
            raise OSError(f"could not rename {old} to {new}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a text file or folder, numbered 1.. in file order."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_tw_file"),
        F.col("_metadata.file_block_start").alias("_tw_block"),
        F.monotonically_increasing_id().alias("_tw_seq"),
        F.col("value").alias("line"))
    return dense_positions(raw, ["_tw_file", "_tw_block", "_tw_seq"], name="line_no", start=1).select(
        "line_no", "line")
