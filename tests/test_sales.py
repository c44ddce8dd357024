"""Sales warehouse: dimension loads, fact load with rejects, category report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from tableworks.plans import sales
from tableworks.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same_rows

CASES = [
    (sales.product_dimension_load, sales.PRODUCT_DIMENSION_SQL),
    (sales.customer_dimension_load, sales.CUSTOMER_DIMENSION_SQL),
    (sales.sales_fact_load, sales.SALES_FACTS_SQL),
    (sales.sale_rejects, sales.SALE_REJECTS_SQL),
    (sales.clean_sale_dates_job, sales.CLEAN_SALE_DATES_SQL),
    (sales.extract_counts_job, sales.EXTRACT_COUNTS_SQL),
    (sales.sale_orphans_job, sales.SALE_ORPHANS_SQL),
    (sales.sales_by_category, sales.CATEGORY_REPORT_SQL),
    (sales.sales_by_region, sales.REGION_CATEGORY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, job, sql):
    assert assert_same_rows(job(spark, medium), medium, sql) > 0


def test_etl_run_orders_report(spark, medium):
    got = sales.sales_etl_run(spark, medium)
    assert_same_rows(got, medium, sales.CATEGORY_REPORT_SQL, ordered=True)


def test_region_report_order(spark, medium):
    assert_same_rows(sales.sales_by_region(spark, medium), medium, sales.REGION_CATEGORY_REPORT_SQL,
                     ordered=True)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(sales.sales_by_region(spark, odd), odd, sales.REGION_CATEGORY_REPORT_SQL)
    assert_same_rows(sales.sales_by_category(spark, odd), odd, sales.CATEGORY_REPORT_SQL)
    assert_same_rows(sales.sale_rejects(spark, odd), odd, sales.SALE_REJECTS_SQL)


def test_small_fixture(spark):
    products = spark.createDataFrame(
        [(1, "Kettle", "Home", 25.5, 1), (2, "Cable", "Tech", 4.0, 2),
         (2, "Duplicate", "Home", 9.99, 3), (3, "Atlas", "Books", 30.0, 4)],
        "product_id BIGINT, name STRING, category STRING, price DOUBLE, line_no BIGINT")
    rows = [
        (1, "2024-01-05", 1, 1, 2, 51.0, 1), (2, "2024-01-06", 2, 2, 5, 20.0, 2),
        (3, "06.01.2024", 1, 2, 1, 25.5, 3), (4, "2024-01-07", 2, 1, 10, 40.0, 4),
        (5, "2024-01-08", 99, 1, 1, 7.0, 5),
        # odd rows: a repeated id, a missing amount, an impossible date, text after the date
        (4, "2024-01-09", 2, 1, 1, 1.0, 6), (6, "2024-01-09", 2, 1, 1, None, 7),
        (7, "2024-02-30", 2, 1, 1, 3.0, 8), (8, "2024-1-9 10:15", 2, 1, 1, 3.0, 9),
        (9, " 2024-01-09", 2, 1, 1, 3.0, 10),
    ]
    sale_rows = spark.createDataFrame(
        rows, "sale_id BIGINT, sale_date STRING, product_id BIGINT, customer_id BIGINT, "
              "quantity INT, amount DOUBLE, line_no BIGINT")
    labeled = sales.label_sales(sale_rows)
    reasons = {r.line_no: r.reject_reason for r in labeled.collect()}
    assert reasons == {1: None, 2: None, 3: "bad_date", 4: None, 5: None, 6: "duplicate",
                       7: "missing_field", 8: "bad_date", 9: None, 10: "bad_date"}
    facts = sales.facts_from_labeled(labeled)
    assert {r.sale_id: r.sale_date for r in facts.collect()}[8] == dt.date(2024, 1, 9)
    report = sales.category_report(facts, sales.product_dimension(products)).collect()
    assert [(r.category, r.total_sales, r.cnt) for r in report] == [
        ("Tech", Decimal("63.000000"), 3), ("Home", Decimal("51.000000"), 1)]


def test_rerun_leaves_warehouse_unchanged(spark, small, scratch):
    p, c, s = (read_table(spark, small, n) for n in ("product_csv", "customer_csv", "sale_csv"))

    def load(sale_rows):
        tables = sales.load_warehouse(p, c, sale_rows, scratch)
        files = {path: path.stat().st_mtime_ns for path in Path(scratch).rglob("*")}
        return {name: sorted(map(tuple, table.collect()), key=repr) for name, table in tables.items()}, files

    first = load(s)
    assert len(first[0]["sale_rejects"]) + len(first[0]["sales_fact"]) == s.count()
    assert load(s.repartition(3)) == first  # the quarantine stays as it is too
    assert sales.stored_rejects(spark, scratch).count() == len(first[0]["sale_rejects"])


def test_load_into_existing_warehouse_adds_only_new_rows(spark, scratch):
    products = "product_id BIGINT, name STRING, category STRING, price DOUBLE, line_no BIGINT"
    customers = "customer_id BIGINT, name STRING, region STRING, line_no BIGINT"

    def load(product_rows, customer_rows, sale_rows):
        tables = sales.load_warehouse(
            spark.createDataFrame(product_rows, products), spark.createDataFrame(customer_rows, customers),
            spark.createDataFrame(sale_rows, SCHEMAS["sale_csv"]), scratch)
        return {name: table.collect() for name, table in tables.items()}

    def sale(sale_id, amount, line_no):
        return {"sale_id": sale_id, "sale_date": "2024-01-05", "product_id": 1, "customer_id": 1, "quantity": 1,
                "amount": amount, "line_no": line_no}

    load([(1, "Kettle", "Home", 25.5, 1), (None, "No id", "Home", 1.0, 2)], [(1, "Ann", "North", 1)],
         [sale(1, 5.0, 1), sale(None, 6.0, 2)])
    now = load([(1, "Renamed", "Tech", 1.0, 1), (2, "Cable", "Tech", 4.0, 2), (None, "No id", "Home", 1.0, 3)],
               [(1, "Ann", "South", 1)], [sale(1, 9.0, 1), sale(2, 7.0, 2), sale(None, 6.0, 3)])
    assert {r.product_id: r.name for r in now["products_dim"]} == {1: "Kettle", 2: "Cable", None: "No id"}
    assert len(now["products_dim"]) == 3
    assert [r.region for r in now["customers_dim"]] == ["North"]
    assert sorted((r.sale_id or 0, float(r.amount)) for r in now["sales_fact"]) == [(0, 6.0), (1, 5.0), (2, 7.0)]
    assert sorted(r.line_no for r in now["sale_rejects"]) == [1, 3]


def test_stored_portion_is_not_stored_again(spark, small, scratch):
    rows = read_table(spark, small, "sale_csv")
    for _ in range(2):
        sales.append_sales(rows, scratch, "monday")
    assert sales.stored_facts(spark, scratch).count() + sales.stored_rejects(spark, scratch).count() == rows.count()


def test_sales_know_their_delivery(spark, scratch):
    product, customer = "product_id BIGINT, name STRING, category STRING, price DOUBLE, line_no BIGINT", SCHEMAS["customer_csv"]

    def load(product_rows, sale_rows):
        sales.load_warehouse(spark.createDataFrame(product_rows, product), spark.createDataFrame([(1, "Ann", "North", 1)], customer),
                             spark.createDataFrame(sale_rows, SCHEMAS["sale_csv"]), scratch)

    load([(1, "Kettle", "Home", 2.0, 5)], [(1, "2024-01-05", 1, 1, 1, 5.0, 7), (2, "2024-01-05", 2, 9, 1, 5.0, 8)])
    second = [(1, "Other", "Tech", 2.0, 1), (2, "Cable", "Tech", 2.0, 2)], [(1, "2024-01-09", 1, 1, 1, 6.0, 1), (3, "2024-01-06", 1, 1, 1, 5.0, 2)]
    load(*second)
    load(*second)
    rows = sales.delivered_sales(spark, scratch).collect()
    assert sorted((r.sale_id, r.delivery, r.sale_date.day, r.category, r.region) for r in rows) == [
        (1, 1, 5, "Home", "North"), (2, 1, 5, "Tech", None), (3, 2, 6, "Home", "North")]
    assert [tuple(r) for r in sales.stored_rejects(spark, scratch).collect()] == [(1, 1, "duplicate")]
