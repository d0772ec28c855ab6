"""Validate, deduplicate and standardize staged order lines before loading them into the star schema."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.model import GEO_DIM
from salesmart.operators.duplicates import flag_duplicate_candidates, mark_duplicates
from salesmart.operators.joins import join_lookup
from salesmart.operators.profiling import most_frequent
from salesmart.session import run_concurrently
from salesmart.storage.scratch import checkpoint, materialize, scratch_scope
from salesmart.storage.store import Transaction, concurrent_output_writers

CLEAN_LINES = "clean_orders"
REJECTED_LINES = "clean_orders_quarantine"

# Maps each rejection reason to its SQL condition. The first matching rule determines the reason.
REJECTION_RULES = {
    "postal_code_too_long": f"length(rtrim(postal_code)) > {GEO_DIM.field('postal_code').max_length}",
    "bad_quantity": "quantity <= 0",
}

# Sanity checks for staged lines. Violations are reported but do not cause a line to be rejected.
VALUE_RULES = {
    "positive_quantity": "quantity > 0",
    "positive_sales": "sales > 0",
    "discount_fraction": "discount BETWEEN 0 AND 1",
    "ships_after_order": "ship_date >= order_date",
    "postal_code_digits": r"postal_code RLIKE r'\A[0-9]+\z'",
}


def rejection_reason(rejection_rules: Mapping[str, str] = REJECTION_RULES) -> Column:
    """Return a column with the first matching rejection reason, or null for a valid line."""
    reasons = (
        F.when(F.expr(condition), reason)
        for reason, condition in rejection_rules.items()
    )
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def validate_lines(
    lines_df: DataFrame, rejection_rules: Mapping[str, str] = REJECTION_RULES
) -> DataFrame:
    """Add a rejection ``reason`` (null if accepted) and, for duplicates, the original line's id as ``duplicate_of``.

    An otherwise valid line is a ``duplicate`` if a line with a lower ``row_id`` matches it on every other column.
    """
    flagged_df = mark_duplicates(lines_df, "row_id").withColumn(
        "reason", rejection_reason(rejection_rules)
    )
    return flagged_df.withColumns(
        {
            "reason": F.coalesce(
                "reason", F.when(F.isnotnull("duplicate_of"), "duplicate")
            ),
            "duplicate_of": F.when(F.isnull("reason"), F.col("duplicate_of")),
        }
    )


def clean_lines(
    lines_df: DataFrame,
    txn: Transaction,
    rejection_rules: Mapping[str, str] = REJECTION_RULES,
    drawn_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines unchanged, quarantine rejected lines with their reason, and return both.

    Valid lines that cannot have duplicates are written without a shuffle; only the rest are shuffled for validation.
    See :func:`flag_duplicate_candidates` for ``drawn_from``.
    """
    flagged_df = flag_duplicate_candidates(lines_df, "row_id", drawn_from)
    is_unique_and_valid = (
        ~F.col("may_repeat") & rejection_reason(rejection_rules).isNull()
    )
    with concurrent_output_writers(txn.spark):
        _, candidates_df = txn.split(
            flagged_df,
            is_unique_and_valid,
            CLEAN_LINES,
            REJECTED_LINES,
            labels=["may_repeat"],
        )
    with scratch_scope():
        validated_df = materialize(
            validate_lines(candidates_df.select(lines_df.columns), rejection_rules)
        )
        _, rejected_df = run_concurrently(
            txn.spark,
            lambda: txn.append(
                CLEAN_LINES,
                validated_df.where("reason IS NULL").select(lines_df.columns),
            ),
            lambda: txn.replace(
                REJECTED_LINES, validated_df.where("reason IS NOT NULL")
            ),
        )
    return txn.read(CLEAN_LINES), rejected_df


def build_city_name_mapping(lines_df: DataFrame) -> DataFrame:
    """Map each city spelling, with its ``line_count``, to the most frequent equivalent spelling in the same state.

    Spellings are equivalent if they differ only in Unicode composition, letter case, or the number of spaces around
    words. Spark has no Unicode normalizer, so that step runs in pandas, on the distinct spellings only.
    """

    @F.pandas_udf("string")
    def normalize_nfc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    normalized_city = F.regexp_replace(
        F.trim(F.lower(normalize_nfc("city"))), " +", " "
    )
    counts_df = lines_df.groupBy("country", "state", "city").agg(
        F.count("*").alias("line_count")
    )
    spellings_df = checkpoint(counts_df.withColumn("folded", normalized_city))
    join_key = ["country", "state", "folded"]
    standard_names_df = spellings_df.groupBy(*join_key).agg(
        most_frequent("city", "line_count").alias("standard_city")
    )
    return spellings_df.join(standard_names_df, join_key).drop("folded")


def standardize_city_names(lines_df: DataFrame) -> DataFrame:
    """Replace each city name with its standard spelling. The lookup table contains only non-standard spellings."""
    variants_df = materialize(
        build_city_name_mapping(lines_df)
        .where("city != standard_city")
        .drop("line_count")
    )
    joined_df = join_lookup(
        lines_df, variants_df, ["country", "state", "city"], "left", spread_by="row_id"
    )
    return joined_df.withColumn("city", F.coalesce("standard_city", "city")).select(
        lines_df.columns
    )
