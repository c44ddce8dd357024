"""Contradicting deliveries, products bought together and standard spellings."""

from __future__ import annotations

import pytest

from tableworks.plans import baskets, conflicts, spellings
from tableworks.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same_rows

CASES = [(conflicts.delivery_conflicts_job, conflicts.DELIVERY_CONFLICTS_SQL),
         (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
         (spellings.standard_spellings, spellings.STANDARD_SPELLINGS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    assert assert_same_rows(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql) > 0


def test_pairs_are_counted_in_small_tasks(spark, monkeypatch):
    """Counts don't depend on how customers and pairs are split, and no task counts most pairs."""
    rows = [(customer, product) for customer in range(40) for product in range(60) if (customer * product) % 7 < 4 or not customer]
    facts = spark.createDataFrame(rows, "customer_id bigint, product_id bigint")
    whole = sorted(map(tuple, baskets.bought_together(facts).collect()))
    monkeypatch.setattr(baskets, "_PAIRS", 2000)
    monkeypatch.setattr(baskets, "_PRODUCTS", 7)
    best = baskets.bought_together(facts)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, best.collect())) == whole
    common = {product: sum((customer, product) in rows and (customer, 0) in rows for customer in range(40)) for product in range(1, 60)}
    expected = sorted(common, key=lambda product: (-common[product], product))[:5]
    assert [row[2] for row in whole if row[0] == 0] == expected
    pairs = baskets.product_pairs(facts)
    assert pairs.count() == sum(
        n * (n - 1) // 2 for n in (sum(c == customer for c, _ in rows) for customer in range(40)))
    assert "REPARTITION_BY_NUM" in plan


def test_conflicts_compare_values_as_they_are_stored(spark):
    products = spark.createDataFrame([(1, "Kettle", None, 2.0, 1), (1, "Kettle", None, 2.0000000001, 2), (1, "kettle", "Home", 2.0, 3)],
                                     SCHEMAS["product_csv"])
    customers = spark.createDataFrame([(1, "Ann", "North", 4), (1, "Ann", "South", 2)], SCHEMAS["customer_csv"])
    sale_rows = spark.createDataFrame(
        [(7, "bad", 1, 1, 1, 5.0, 1), (7, "2024-3-5", 1, 1, 1, 5.0, 2), (7, "2024-03-05 10:00", 1, 1, 1, 5.0, 3),
         (7, "2024-03-06", 1, 1, 2, 5.0, 4), (7, "2024-03-06", None, 1, 2, 5.0, 5)], SCHEMAS["sale_csv"])
    found = conflicts.delivery_conflicts(products, customers, sale_rows).collect()
    assert sorted(tuple(row) for row in found) == [
        ("customers", 4, 1, 2, ["region"]), ("products", 3, 1, 1, ["name", "category"]), ("sales", 4, 7, 2, ["sale_date", "quantity"])]


def test_standard_spellings_need_no_second_run(spark, small, scratch):
    replaced = spellings.standard_spellings(spark, small, f"{scratch}/first")
    assert replaced.count() > 0
    assert spellings.standard_spellings(spark, f"{scratch}/first", f"{scratch}/second").isEmpty()
    for name, column in spellings.NAMES.items():
        before, after = (read_table(spark, folder, name) for folder in (small, f"{scratch}/first"))
        assert sorted(map(repr, before.drop(column).collect())) == sorted(map(repr, after.drop(column).collect()))


def test_spellings_ignore_case_and_white_space_only(spark):
    rows = [(value,) for value in ("Home", "Home", "home ", "HO ME", "ho  me", "ho  me", "Ho-me", " Tech", None)]
    found = spellings.replaced_spellings(spark.createDataFrame(rows, "category string"), "category").collect()
    assert sorted(tuple(row) for row in found) == [("HO ME", "ho  me", 1), ("home ", "Home", 1)]
