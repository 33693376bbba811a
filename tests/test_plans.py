"""Physical plans: filters reach the scan, small dimensions are broadcast, no Python in the hot path."""

import pytest

from salescope.operators import reports as R
from salescope.operators import star
from salescope.plans import build, reports, revisions
from salescope.sources.warehouse import load_warehouse


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_key_filters_reach_the_parquet_scan(spark, data_dir, capsys):
    plan = _plan(build.clean_products(spark, f"{data_dir}/sf0.01"), capsys)
    assert "PushedFilters: [IsNotNull(ProductSubcategoryKey), Not(EqualTo(ProductSubcategoryKey,0))]" in plan


def test_report_scans_only_needed_columns(spark, data_dir, capsys):
    plan = _plan(reports.sales_by_region(spark, f"{data_dir}/sf0.01"), capsys)
    fact_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "SalesAmount" in line]
    assert fact_scan and all("UnitPrice" not in line for line in fact_scan)


def test_dimensions_are_broadcast_and_no_python_runs(spark, data_dir, capsys):
    w = load_warehouse(spark, f"{data_dir}/sf0.01")
    plan = _plan(R.sales_by_product_region(star.wide_sales(w)), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_large_customer_tables_use_a_salted_shuffle_join(spark, data_dir, capsys):
    # Spark would still broadcast this small table by its own size estimate.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        w = load_warehouse(spark, f"{data_dir}/sf0.01")
        wide = star.wide_sales(w, star.WidePlan(customer_broadcast_rows=10, rows_per_task=50))
        plan = _plan(wide, capsys)
        assert "SortMergeJoin" in plan and "_salt" in plan
        assert wide.count() == w.sales.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("query", [reports.customer_retention_by_cohort, revisions.sales_restatement_by_month])
def test_windows_over_the_fact_table_are_partitioned(spark, data_dir, capsys, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.01"), capsys)
    assert "Window" in plan and "SinglePartition" not in plan


def test_only_dimensions_that_supply_columns_are_joined(spark, data_dir, capsys):
    w = load_warehouse(spark, f"{data_dir}/sf0.01")
    columns = ["EnglishProductCategoryName", "CalendarYear", "OrderQuantity", "SalesAmount"]
    large = star.WidePlan(customer_broadcast_rows=10, rows_per_task=50)
    lines = star.wide_sales(w, large, columns=columns)
    plan = _plan(R.sales_by_category_year(lines), capsys)
    assert "customer_dim" not in plan
    fact = [line for line in plan.splitlines() if "ReadSchema" in line and "SalesAmount" in line]
    assert fact and all(line.count(":", line.index("struct")) == 4 for line in fact)
    whole = R.sales_by_category_year(star.wide_sales(w, large))
    assert sorted(map(str, whole.collect())) == sorted(map(str, R.sales_by_category_year(lines).collect()))


def test_cleaned_tables_can_be_previewed(spark, data_dir):
    shown = build.table_preview(spark, f"{data_dir}/sf0.01", "product_dim", n=3, cleaned=True)
    assert shown.count() == 3 and shown.columns == build.clean_products(spark, f"{data_dir}/sf0.01").columns
