"""Queries without an exact SQL statement, against brute force and batch equivalents."""

import pandas as pd
from pyspark.sql import functions as F
from salescope.plans import build, reports, revisions


def test_approx_customers_within_tolerance(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r.Region: r for r in reports.approx_customers_per_region(spark, base).collect()}
    exact = {r.Region: r for r in reports.sales_by_region(spark, base).collect()}
    assert set(approx) == set(exact)
    for region, e in exact.items():
        a = approx[region]
        assert a.exact_lines == e.lines
        bound = 0.05 * e.customers if e.customers >= 1000 else 50
        assert abs(a.approx_customers - e.customers) <= bound


def test_late_lines_match_a_sequential_scan_of_the_table(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = {r.arrival_position: r.days_late for r in revisions.late_arriving_lines(spark, base).collect()}
    dates = pd.read_parquet(f"{base}/internet_sales.parquet", columns=["OrderDate"])["OrderDate"]
    running = dates.cummax().shift(1)
    late = (running.dt.normalize() - dates.dt.normalize()).dt.days
    want = {int(i): int(d) for i, d in late.items() if pd.notna(d) and d >= 1}
    assert got == want


def test_preview_returns_table_rows_unchanged(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = build.table_preview(spark, base).collect()
    assert len(rows) == 5
    table = spark.read.parquet(f"{base}/internet_sales.parquet")
    sample = spark.createDataFrame(rows, table.schema)
    assert sample.exceptAll(table).count() == 0
