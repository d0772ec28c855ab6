"""Tests for ingesting sources into staging. All records, valid or malformed, are synthetic."""

import gzip
from decimal import Decimal
from itertools import product

import pytest

from salesmart.model import STG_ORDERS, STG_PEOPLE
from salesmart.plans import staging as jobs
from salesmart.sources.landing import read_lines
from salesmart.sources.records import LINEAGE_COLUMNS, parse_csv_records
from salesmart.storage.store import Store
from salesmart.warehouse.cleaning import CLEAN_LINES, REJECTED_LINES, validate_lines
from tests.compare import collect_sorted_rows, settings
from tests.rows import (
    stringify_row,
    to_csv_line,
    make_dataframe,
    line,
    message,
    write_file,
    write_tables,
)


def reference_split_csv_line(text):
    """Parse a CSV line character by character and return its fields, or None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.replace('"', "")
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def test_csv_parsing_matches_reference_parser(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    texts += ['"' + '""x' * 50_000 + '",long', '"unclosed' + "," * 50_000, '"a\nb",\r']
    lines_df = spark.createDataFrame(
        [(i, "file", 2, text) for i, text in enumerate(texts)], LINEAGE_COLUMNS
    )
    records = parse_csv_records(lines_df, STG_PEOPLE).collect()
    assert len(records) == len(texts)
    for record in records:
        fields = reference_split_csv_line(record.line_text) or []
        assert (None if record.broken else [record.person, record.region]) == (
            fields if len(fields) == 2 else None
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in "b", "a":
        (tmp_path / f"{name}.txt").write_text(
            "".join(f"{name}{n}\r\n" if n % 50 else "\n" for n in range(1, 401))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path)).select("line_id", "line_no", "line_text")
        )
    expected = [
        (n, f"{name}{n}" if n % 50 else "") for name in "ab" for n in range(1, 401)
    ]
    assert lines == [(line_id, *rest) for line_id, rest in enumerate(expected, 1)]


def test_csv_staging_quarantines_rejected_lines_with_lineage(spark, tmp_path):
    def make_csv(row_id, **overrides):
        return to_csv_line((stringify_row(line(row_id)) | overrides).values())

    rejected = {
        "superseded": make_csv(1),
        "broken": "",
        "missing": make_csv(2, city=""),
        "unfit": make_csv(3, sales="1e3"),
    }
    (tmp_path / "orders_1.csv").write_text("\n".join(["header", *rejected.values()]))
    (tmp_path / "orders_2.csv").write_text(
        "header\n" + make_csv(1, product_name='9" pan, red', postal_code="")
    )
    jobs.stage_orders(spark, tmp_path, tmp_path / "out")

    store = Store(spark, tmp_path / "out")
    assert [row.asDict() for row in store.read(STG_ORDERS).collect()] == [
        line(1, product_name='9" pan, red', postal_code=None)
    ]
    assert collect_sorted_rows(store.read("stg_orders_quarantine").drop("line_id")) == [
        (f"file:{tmp_path}/orders_1.csv", line_no, text, reason)
        for line_no, (reason, text) in enumerate(rejected.items(), 2)
    ]


def test_parquet_staging_applies_same_validation_as_csv(spark, tmp_path):
    valid_row = line(1, profit=Decimal("1E-16"))
    write_file(
        tmp_path / "orders.parquet",
        STG_ORDERS,
        [valid_row, line(2, region="Far too long"), line(3, city=None)],
    )
    result = jobs.stage_orders(spark, tmp_path).orderBy("line_id").collect()
    assert [row.outcome for row in result] == ["staged", "unfit", "missing"]
    assert result[0].asDict() == {"line_id": 1, "outcome": "staged"} | valid_row


def test_stages_compressed_files_and_rejects_mixed_formats(spark, tmp_path):
    (tmp_path / "people_1.csv").write_text("header\nKim,Coast\nAsh,Coast")
    (tmp_path / "people_2.csv.gz").write_bytes(gzip.compress(b"header\nKim,Hills"))
    assert collect_sorted_rows(jobs.stage_people(spark, tmp_path)) == [
        ("Ash", "Coast"),
        ("Kim", "Hills"),
    ]

    write_file(tmp_path / "people_3.parquet", STG_PEOPLE, [("Lee", "Lakes")])
    with pytest.raises(ValueError, match="both CSV and Parquet"):
        jobs.stage_people(spark, tmp_path)


def test_raises_when_source_files_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="people"):
        jobs.stage_people(spark, tmp_path)


def test_feed_upsert_is_idempotent(spark, tmp_path):
    feed = [
        message(10, 1, day=2, quantity="5"),
        message(11, 1, day=1, quantity="4"),
        *[message(12, 1, day=3, quantity="six")] * 2,
        message(13, 2),
        message(14, 9),
    ]
    folder = write_tables(
        tmp_path, stg_orders=[line(1), line(2), line(3)], order_feed=feed
    )
    first_df = jobs.upsert_staging(spark, folder, tmp_path / "out")
    assert collect_sorted_rows(first_df.select("row_id", "quantity", "outcome")) == [
        (1, 5, "updated"),
        (2, 1, "unchanged"),
        (3, 1, "unchanged"),
        (9, 1, "inserted"),
    ]
    second_df = jobs.upsert_staging(spark, folder, tmp_path / "out")
    assert collect_sorted_rows(second_df) == [
        (*row, "unchanged") for row in collect_sorted_rows(first_df.drop("outcome"))
    ]
    quarantine_df = Store(spark, tmp_path / "out").read("order_feed_quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("feed_id", "quantity", "reason")
    ) == [(12, "six", "unfit")]


def test_late_arriving_message_does_not_overwrite_newer_record(spark, tmp_path):
    def run_upsert(run_name, *feed):
        merged_df = jobs.upsert_staging(
            spark, write_tables(tmp_path / run_name, order_feed=feed), tmp_path / "out"
        )
        return collect_sorted_rows(merged_df.select("row_id", "quantity", "outcome"))

    run_upsert("first", message(1, 1, day=9, quantity="9"), message(2, 2, day=1))
    late_message = message(3, 1, day=2, quantity="2")
    newer_message = message(4, 2, day=2, quantity="2")
    assert run_upsert("second", late_message, newer_message) == [
        (1, 9, "unchanged"),
        (2, 2, "updated"),
    ]


def test_raises_when_both_source_files_and_landed_lines_exist(spark, tmp_path):
    (tmp_path / "people_1.csv").write_text("header\nKim,Coast")
    with pytest.raises(ValueError, match="one source at a time"):
        jobs.stage_people(spark, write_tables(tmp_path))


def test_cleaning_splits_all_lines_into_valid_and_rejected(spark, awkward, tmp_path):
    jobs.clean_orders(spark, awkward, tmp_path)
    valid_df, rejected_df = Store(spark, tmp_path).read_all(CLEAN_LINES, REJECTED_LINES)
    assert collect_sorted_rows(
        valid_df.union(rejected_df.select(valid_df.columns))
    ) == collect_sorted_rows(Store(spark, awkward).read(STG_ORDERS))
    assert {row.reason for row in rejected_df.collect()} == {
        "postal_code_too_long",
        "bad_quantity",
        "duplicate",
    }
    assert validate_lines(valid_df).filter("reason IS NOT NULL").isEmpty()


def test_validate_lines_accepts_custom_rules(spark):
    lines_df = make_dataframe(
        spark, STG_ORDERS, [line(1, quantity=0), line(2, discount=Decimal(15))]
    )
    validated_df = validate_lines(lines_df, {"silly_discount": "discount > 1"})
    assert collect_sorted_rows(validated_df.select("row_id", "reason")) == [
        (1, None),
        (2, "silly_discount"),
    ]
