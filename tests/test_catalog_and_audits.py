"""The query catalog and the per-table audit summaries."""
from salescope.plans.catalog import QUERIES, describe


def test_every_query_is_described():
    assert all(describe(name) for name in QUERIES)
