"""Tests for the command-line interface."""

import pytest

from salesmart.cli import EXIT_CHECK_FAILED, main
from tests.compare import JOBS, assert_matches_sql, get_expected_sql
from tests.rows import make_fact, line, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_options(spark, small_sample, capsys):
    main(
        [
            "check_value_rules",
            small_sample,
            "--rules",
            '{"has_an_id": "row_id IS NOT NULL"}',
        ]
    )
    assert "|has_an_id|0" in capsys.readouterr().out


def test_job_prints_output_path(spark, small_sample, tmp_path, capsys):
    main(
        [
            "write_clustered",
            small_sample,
            "--output-dir",
            str(tmp_path),
            "--table",
            "geo_dim",
            "--by",
            "country",
        ]
    )
    assert f"geo_dim file:{tmp_path}/geo_dim/" in capsys.readouterr().out


def test_save_writes_full_result(spark, small_sample, tmp_path):
    main(
        [
            "reconcile_orders",
            small_sample,
            "--save",
            str(tmp_path / "orders"),
            "--rows",
            "1",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "orders")),
        get_expected_sql("reconcile_orders"),
        small_sample,
    )

    main(
        [
            "fact_totals",
            small_sample,
            "--save",
            str(tmp_path / "totals"),
            "--save-as",
            "csv",
        ]
    )
    (csv_path,) = (tmp_path / "totals").glob("*.csv")
    assert csv_path.read_text().startswith(
        "source,total_records,total_sales,total_profit,avg_profit\ndw.sales_fact,"
    )


@pytest.mark.parametrize(
    ("rule", "status"), [("row_id IS NOT NULL", 0), ("profit > 0", EXIT_CHECK_FAILED)]
)
def test_fail_if_sets_exit_code(spark, small_sample, rule, status):
    options = ["--rules", f'{{"rule": "{rule}"}}', "--fail-if", "violations > 0"]
    assert main(["check_value_rules", small_sample, *options]) == status


def test_sql_queries_staging_and_warehouse_views_without_creating_files(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        stg_orders=[line(1)],
        sales_fact=[make_fact(1)],
        customer_dim=[(1, "C-1", "Ash")],
    )
    paths_before = sorted(tmp_path.rglob("*"))
    query = "SELECT segment, total_sales FROM dw.customers_summary JOIN stg.orders USING (customer_id)"
    main(["sql", data_dir, "--query", query])
    assert "|Household|100.0000" in capsys.readouterr().out
    main(
        [
            "sql",
            data_dir,
            "--query",
            "SELECT segment, total_orders FROM dw.customers_summary_with_segment",
        ]
    )
    assert "|Household|1" in capsys.readouterr().out
    assert sorted(tmp_path.rglob("*")) == paths_before
