"""Detect distribution drift between a staged batch and the stored facts before the batch is loaded.

A source that renames a category or starts sending discounts as percentages violates no constraint, but it does change
the distribution of values. This module measures that change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import zero_if_null, ratio
from salesmart.model import GEO_DIM, PRODUCT_DIM, SALES_FACT, SHIPPING_DIM, Table
from salesmart.operators.joins import join_lookup
from salesmart.operators.profiling import most_frequent
from salesmart.operators.relational import union_all
from salesmart.storage.scratch import materialize
from salesmart.warehouse.star import StarSchema, to_star_columns

# Attributes monitored for drift, keyed by star schema table.
MONITORED_ATTRIBUTES = {
    SALES_FACT: ["quantity", "discount"],
    PRODUCT_DIM: ["category", "sub_category", "segment"],
    GEO_DIM: ["country", "state"],
    SHIPPING_DIM: ["shipping_mode"],
}


def _unpivot_counts(
    counts: DataFrame, attributes: Sequence[str], count_column: str
) -> DataFrame:
    """Unpivot grouped counts into ``attribute`` and ``value`` rows, with the count in ``count_column``."""
    string_columns = [F.col(name).cast("string").alias(name) for name in attributes]
    return counts.withColumnRenamed("count", count_column).unpivot(
        count_column, string_columns, "attribute", "value"
    )


def _count_stored_values(star: StarSchema, table: Table) -> DataFrame:
    """Count stored facts for the table's monitored attributes, aggregating before the dimension join to avoid skew."""
    if table == SALES_FACT:
        counts = star.facts.groupBy(*MONITORED_ATTRIBUTES[table]).count()
    else:
        counts = (
            star.facts.groupBy(table.primary_key)
            .count()
            .join(star[table], table.primary_key)
        )
    return _unpivot_counts(counts, MONITORED_ATTRIBUTES[table], "stored")


def compute_load_drift(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Return ``new_values``, ``lost_values``, ``drift`` and ``most_moved_value`` for each monitored attribute.

    ``drift`` is the total variation distance: the fraction of staged lines that would have to change value for both
    layers to have the same distribution. It is null if either layer is empty.
    """
    attributes = [name for names in MONITORED_ATTRIBUTES.values() for name in names]
    staged_counts = _unpivot_counts(
        to_star_columns(staged).groupBy(*attributes).count(), attributes, "staged"
    )
    combined = union_all(
        [
            staged_counts,
            *(_count_stored_values(star, table) for table in MONITORED_ATTRIBUTES),
        ]
    )
    counts = materialize(
        combined.groupBy("attribute", "value").agg(
            *(zero_if_null(F.sum(layer)).alias(layer) for layer in ("staged", "stored"))
        )
    )
    totals = counts.groupBy("attribute").agg(
        *(
            F.sum(layer).cast("decimal(18,0)").alias(f"all_{layer}")
            for layer in ("staged", "stored")
        )
    )

    # Compare the proportions over a common denominator so that the difference is exact and ties are deterministic.
    scaled_diff = F.abs(
        F.col("staged") * F.col("all_stored") - F.col("stored") * F.col("all_staged")
    )
    return (
        join_lookup(counts, totals, "attribute", "inner", spread_by="value")
        .withColumn("gap", scaled_diff)
        .groupBy("attribute")
        .agg(
            F.count_if(F.col("stored") == 0).alias("new_values"),
            F.count_if(F.col("staged") == 0).alias("lost_values"),
            (
                ratio(F.sum("gap"), F.max(F.col("all_staged") * F.col("all_stored")))
                / 2
            ).alias("drift"),
            F.when(F.max("gap") > 0, most_frequent("value", "gap")).alias(
                "most_moved_value"
            ),
        )
    )
