"""Tests that every job with a reference SQL query returns exactly that query's results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import (
    JOBS,
    assert_matches_sql,
    connect_duckdb,
    get_expected_sql,
    large_scale_plans,
    settings,
)

JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if get_expected_sql(name)]
ORDERED_JOBS = {
    "sales_by_shipping_mode",
    "top_cities_by_avg_profit",
    "bottom_cities_by_avg_profit",
    "category_distribution",
}


def check(spark, name, folder):
    assert_matches_sql(
        JOBS[name](spark, folder),
        get_expected_sql(name),
        folder,
        ordered=name in ORDERED_JOBS,
    )


def start_concurrent_checks(request, spark, folder):
    """Run checks for the requesting class's selected tests concurrently, since one check leaves most cores idle."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(check, spark, name, folder) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, sample):
    yield from start_concurrent_checks(request, spark, sample)


@pytest.fixture(scope="class")
def on_awkward(request, spark, awkward):
    with large_scale_plans(spark):
        yield from start_concurrent_checks(request, spark, awkward)


@pytest.fixture(scope="class")
def on_empty(request, spark, empty):
    yield from start_concurrent_checks(request, spark, empty)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
class TestOnTheSample:
    def test_matches(self, on_sample, name):
        on_sample[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
class TestOnAwkwardRowsWithLargeScalePlans:
    def test_matches(self, on_awkward, awkward, name):
        assert (
            connect_duckdb(awkward).sql(get_expected_sql(name)).fetchall()
        ), "the awkward rows should give this job something to do"
        on_awkward[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
class TestOnEmptyTables:
    def test_matches(self, on_empty, name):
        on_empty[name].result()


@pytest.mark.parametrize(
    "name",
    ["export_csv", "stream_feed_quality", "shipping_lead_times", "check_type_limits"],
)
def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, awkward, name):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    ):
        check(spark, name, awkward)


def test_comparison_detects_mismatch_in_last_decimal_place(spark, awkward):
    perturbed_sql = f"SELECT * REPLACE (total_profit + 0.0000000000000001 AS total_profit) FROM ({get_expected_sql('fact_totals')})"
    with pytest.raises(AssertionError, match="is not"):
        assert_matches_sql(JOBS["fact_totals"](spark, awkward), perturbed_sql, awkward)
