"""Device catalog: parsing, saving, round trip, filters, sorts and list edits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableworks.plans import catalog as cat
from tableworks.session import run_folder
from tableworks.sources import device_text
from tests.oracle import assert_same_rows

CASES = [
    (cat.device_catalog_load, cat.DEVICE_CATALOG_LOAD_SQL),
    (cat.device_catalog_save, cat.DEVICE_CATALOG_SAVE_SQL),
    (cat.append_catalog_job, cat.APPEND_CATALOG_SQL),
    (cat.devices_above_price_job, cat.DEVICES_ABOVE_PRICE_SQL),
    (cat.devices_of_kind_job, cat.DEVICES_OF_KIND_SQL),
    (cat.phones_by_os_job, cat.PHONES_BY_OS_SQL),
    (cat.devices_with_app_job, cat.DEVICES_WITH_APP_SQL),
    (cat.count_large_laptops_job, cat.COUNT_LARGE_LAPTOPS_SQL),
    (cat.max_memory_phone_job, cat.MAX_MEMORY_PHONE_SQL),
    (cat.cheapest_max_memory_phone_job, cat.CHEAPEST_MAX_MEMORY_PHONE_SQL),
    (cat.sort_devices_by_price, cat.SORT_DEVICES_BY_PRICE_SQL),
    (cat.sort_devices_by_brand_price, cat.SORT_DEVICES_BY_BRAND_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), folder, sql)


SAMPLE = [
    "Smartphone;Nova;N1;700;Android-256;Mail|Maps",
    "Laptop;Acme;Pro;1500;15.6-70;Editor|",
    "Smartphone;Acme;Mini;500;iOS-256;",
    "Tablet;Acme;Tab;300;Android-64;Mail",
    "Laptop;Nova;Air;700;15-50;Mail||Chat",
    "",
    "Smartphone;Bad;X;799x;Os-64;",
    "Smartphone;Hy;Phone;10;Harmony-X-128;a",
    "Laptop;Odd;Apps;1;13.3-40;x||",
    "Laptop;Odd;Only;2;13.3-40;|",
]


def _sample(spark):
    lines = spark.createDataFrame(list(enumerate(SAMPLE, start=1)), "line_no BIGINT, line STRING")
    return device_text.load_catalog(lines)


def test_sample_catalog(spark):
    catalog, rejects = _sample(spark)
    rows = catalog.orderBy("pos").collect()
    assert [(r.pos, r.model, r.apps) for r in rows] == [
        (0, "N1", ["Mail", "Maps"]), (1, "Pro", ["Editor"]), (2, "Mini", []),
        (3, "Air", ["Mail", "", "Chat"]), (4, "Apps", ["x", ""]), (5, "Only", [""])]
    assert {r.line_no: r.reject_reason for r in rejects.collect()} == {7: "bad_price", 8: "bad_memory"}
    assert [r.model for r in cat.devices_above_price(catalog, 700).collect()] == ["Pro"]
    assert [r.model for r in cat.sort_by_price(catalog).orderBy("pos").collect()] == [
        "Apps", "Only", "Mini", "N1", "Air", "Pro"]
    assert [r.model for r in cat.sort_by_brand_price(catalog).orderBy("pos").collect()] == [
        "Pro", "Mini", "N1", "Air", "Only", "Apps"]
    assert cat.count_large_laptops(catalog).first().large_laptops == 1
    assert cat.max_memory_phone(catalog).first().model == "N1"
    assert cat.cheapest_max_memory_phone(catalog).first().model == "Mini"


def test_list_edits(spark):
    catalog, _ = _sample(spark)
    left = cat.delete_devices(catalog, spark.createDataFrame([(1,), (99,)], "pos BIGINT"))
    assert [(r.pos, r.old_pos, r.model) for r in left.orderBy("pos").collect()][:3] == [
        (0, 0, "N1"), (1, 2, "Mini"), (2, 3, "Air")]
    edits = spark.createDataFrame([(0, 1.0, "M0", "Mail"), (42, 2.0, "M42", "X")],
                                  "pos BIGINT, price DOUBLE, model STRING, app STRING")
    edited = {r.pos: r for r in cat.edit_devices(catalog, edits).collect()}
    assert (edited[0].model, edited[0].price, edited[0].apps) == ("M0", 1.0, ["Mail", "Maps", "Mail"])
    assert edited[1].model == "Pro" and len(edited) == 6
    adds = catalog.where("kind = 'Laptop'").withColumnRenamed("pos", "add_order").withColumn(
        "battery", cat.F.when(cat.F.col("add_order") % 2 == 1, None).otherwise(cat.F.col("battery")))
    grown, refused = cat.add_devices(catalog, adds)
    assert grown.count() == 6 + 1 and refused.count() == 3
    assert grown.where("pos = 6").first().model == "Apps"


@pytest.mark.parametrize("layout", ["params_first", "apps_first"])
def test_save_then_load_round_trips(spark, layout):
    catalog, _ = _sample(spark)
    lines, refused = device_text.format_device_lines(catalog, layout)
    assert refused.count() == 0
    path = f"{run_folder(spark, 'roundtrip_test')}/devices.txt"
    device_text.write_lines(lines.repartition(3), path)
    again, _ = device_text.load_catalog(device_text.read_lines(spark, path), layout)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, catalog.collect()))


def test_saved_text(spark):
    catalog, _ = _sample(spark)
    lines = {r.pos: r.line for r in device_text.format_device_lines(catalog)[0].collect()}
    assert lines[0] == "Smartphone;Nova;N1;700;Android-256;Mail|Maps"
    assert lines[1] == "Laptop;Acme;Pro;1500;15.6-70;Editor"
    assert lines[2] == "Smartphone;Acme;Mini;500;iOS-256;"
    apps_first = {r.pos: r.line for r in device_text.format_device_lines(catalog, "apps_first")[0].collect()}
    assert apps_first[0] == "Smartphone;Nova;N1;700;Mail|Maps;Android-256"


def test_refuses_delimiters(spark):
    catalog, _ = _sample(spark)
    bad = catalog.withColumn("model", cat.F.when(cat.F.col("pos") == 0, "a;b").otherwise(cat.F.col("model")))
    lines, refused = device_text.format_device_lines(bad)
    assert [r.pos for r in refused.collect()] == [0] and lines.count() == 5


def test_roundtrip_job(spark, medium):
    again = cat.device_catalog_roundtrip(spark, medium)
    assert again.count() == cat.catalog_of(spark, medium).count()


def test_report_sections(spark, medium):
    got = {r.section for r in cat.device_catalog_report(spark, medium).select("section").distinct().collect()}
    assert got == {"max_memory_phone", "large_laptops", "sorted_by_price", "above_price",
                   "cheapest_max_memory_phone", "sorted_by_brand_price"}


def test_a_second_save_replaces_the_first(spark, small, scratch):
    target = f"{scratch}/devices.txt"
    saved = cat.device_catalog_save(spark, small, target=target)
    cat.device_catalog_save(spark, small, "apps_first", target)
    now = [r.line for r in device_text.read_lines(spark, target).orderBy("line_no").collect()]
    assert len(now) == saved.count() and now != [r.line for r in saved.orderBy("pos").collect()]
    broken = saved.withColumn("line", F.when(F.col("pos") == 7, F.raise_error(F.lit("lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost"):
        device_text.replace_lines(broken, target)
    assert [r.line for r in device_text.read_lines(spark, target).orderBy("line_no").collect()] == now
