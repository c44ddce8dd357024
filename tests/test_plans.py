"""Plan shapes the jobs rely on at scale: pruned scans, early aggregation, map-side limits."""

from __future__ import annotations

from tableworks.plans import catalog, ledger, sales, search
from tableworks.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_report_prunes_and_aggregates_before_join(spark, small):
    facts = sales.sales_facts(read_table(spark, small, "sale_csv"))
    plan = _plan(sales.category_report(facts, sales.product_dimension(read_table(spark, small, "product_csv"))))
    schemas = [line.split("ReadSchema")[1] for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("customer_id" not in s for s in schemas), "unused columns are not read"
    join_at = plan.find("HashJoin")
    assert join_at > 0 and "HashAggregate" in plan[join_at:], "sales are aggregated below the join"


def test_large_sales_stream_past_the_keys_unsorted(spark, small):
    products, customers, rows = (read_table(spark, small, name) for name in ("product_csv", "customer_csv", "sale_csv"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every side was large
    try:
        plan = _plan(sales.sale_orphans(
            sales.sales_facts(rows), sales.product_dimension(products), sales.customer_dimension(customers)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("ShuffledHashJoin") == 3 and "SortMergeJoin" not in plan


def test_first_row_per_key_limits_before_the_shuffle(spark, small):
    plan = _plan(sales.product_dimension(read_table(spark, small, "product_csv")))
    exchange = plan.rfind("Exchange")
    assert "WindowGroupLimit" in plan[exchange:], "a partial per-key limit runs before the shuffle"


def test_ledger_replay_shuffles_once(spark, small):
    opened = ledger.open_accounts(read_table(spark, small, "accounts"))
    plan = _plan(ledger.replay(opened, read_table(spark, small, "operations")))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_word_search_filters_text_before_stemming(spark, small):
    notes = search.with_search_vectors(read_table(spark, small, "notes"))
    plan = _plan(search.search_notes(notes, read_table(spark, small, "students"), ["информатик"]))
    python_at = plan.find("ArrowEvalPython")
    assert python_at > 0 and "Contains" in plan[python_at:], "the text pre-filter sits below the UDF"


def test_counting_laptops_sorts_nothing(spark, small):
    plan = _plan(catalog.count_large_laptops_job(spark, small))
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan and "Sort" not in plan


def test_device_filters_sort_no_list(spark, small):
    """Only line numbers are dealt by block; the list itself is neither sorted nor checkpointed."""
    for job in (catalog.devices_of_kind_job, catalog.phones_by_os_job, catalog.devices_with_app_job):
        plan = _plan(job(spark, small))
        assert "rangepartitioning" not in plan and "ExistingRDD" not in plan
