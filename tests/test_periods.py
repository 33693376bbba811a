"""Figures of any range of months against exact ones from the sales lines."""

from bisect import bisect_left, bisect_right

import duckdb
import pytest

from salescope.plans import reports


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_figures_stay_within_their_errors(spark, data_dir, tables):
    base = f"{data_dir}/{tables}"
    spent = duckdb.sql(f"""SELECT CAST(date_trunc('month', OrderDate) AS DATE), CustomerKey, CAST(sum(SalesAmount) AS DOUBLE)
                           FROM read_parquet('{base}/internet_sales.parquet') WHERE OrderDate IS NOT NULL GROUP BY 1, 2""").fetchall()
    months = sorted({m for m, *_ in spent})
    people = {m: {c for n, c, _ in spent if n == m} for m in months}
    rows = reports.sales_figures_for_any_period(spark, base).collect()
    assert sorted((r.from_month, r.to_month) for r in rows) == [(a, b) for a in months for b in months if a <= b]
    for r in rows[::7]:
        within = set().union(*[people[m] for m in months if r.from_month <= m <= r.to_month])
        assert abs(r.customers - len(within)) <= max(50, 0.05 * len(within))
        ends = people[r.from_month] | people[r.to_month]
        assert abs(r.customers_in_both - len(people[r.from_month] & people[r.to_month])) <= max(50, 0.05 * len(ends))
        values = sorted(v for m, _, v in spent if r.from_month <= m <= r.to_month)
        low, high = bisect_left(values, r.spend_p70) + 1, bisect_right(values, r.spend_p70)
        assert low <= high and low - 0.01 * len(values) - 1 <= 0.7 * len(values) <= high + 0.01 * len(values) + 1
