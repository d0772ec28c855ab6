"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from salesmart.plans import analytics as jobs
from tests.compare import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_orders(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT if(country IS NULL, 'all', if(state IS NULL, 'country', 'state')), country, state,
            count(*), count(DISTINCT order_id), count(DISTINCT cust_id)
        FROM sales_fact JOIN geo_dim USING (geo_id) GROUP BY ROLLUP (country, state) HAVING count(*) > 0"""
    )
    expected = {row[:4]: row[4:] for row in exact.fetchall()}
    actual = collect_sorted_rows(jobs.approx_distinct_orders(spark, folder))
    assert len(actual) == len(expected)
    for row in actual:
        assert row[4:] == pytest.approx(expected[row[:4]], rel=0.05, abs=3)


def test_profit_quantiles(spark, folder):
    query = """SELECT category, list(profit ORDER BY profit)
        FROM sales_fact JOIN product_dim USING (prod_id) GROUP BY category"""
    profits = dict(connect_duckdb(folder).sql(query).fetchall())
    actual = collect_sorted_rows(jobs.approx_profit_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (category, p, len(profits[category]))
        for category in sorted(profits)
        for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for category, percentile, n, profit in actual:
        min_rank = bisect_left(profits[category], profit) + 1
        max_rank = bisect_right(profits[category], profit)
        tolerance = n / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
        )


def test_heavy_keys(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT name, value, count(*) FROM (UNPIVOT sales_fact ON cust_id, prod_id, geo_id)
        GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM sales_fact) ORDER BY ALL"""
    )
    assert (
        collect_sorted_rows(jobs.approx_heavy_keys(spark, folder)) == exact.fetchall()
    )
