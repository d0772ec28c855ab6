"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date_id, is_valid_date_id
from salesmart.functions.money import zero_if_null, ratio, sales_total
from salesmart.operators.components import connected_components
from salesmart.operators.joins import join_lookup
from salesmart.operators.quantiles import exact_quantiles
from salesmart.storage.scratch import checkpoint, materialize


def rfm_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each customer with orders on recency, frequency and monetary value, from 1 (worst quintile) to 5.

    A score is 1 plus the number of quintile boundaries the value strictly exceeds, so ties get the same score.
    Comparing against twelve exact boundaries avoids three global rankings of all customers.
    """
    customer_metrics = checkpoint(
        facts.filter(is_valid_date_id("order_date_id"))
        .groupBy("cust_id")
        .agg(
            F.max("order_date_id").alias("last_order"),
            F.count_distinct("order_id").alias("total_orders"),
            sales_total().alias("total_sales"),
        )
        .join(customers, "cust_id", "left_semi")
        .withColumn("last_order", F.unix_date(parse_date_id("last_order")))
    )
    measures = customer_metrics.unpivot(
        "cust_id", ["last_order", "total_orders", "total_sales"], "measure", "value"
    )
    probabilities = {f"fifth_{i}": Fraction(i, 5) for i in range(1, 6)}
    quintiles = exact_quantiles(
        measures, "cust_id", ["measure"], "value", probabilities
    )
    boundaries = {row.measure: row[1:] for row in quintiles.collect()}

    def score(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > boundary).cast("int")
                for boundary in boundaries.get(measure, ())
            ),
            F.lit(1),
        )

    latest_order_day = int(max(boundaries.get("last_order", [0])))
    return customer_metrics.select(
        "cust_id",
        (latest_order_day - F.col("last_order")).alias("recency_days"),
        "total_orders",
        "total_sales",
        score("last_order").alias("r_score"),
        score("total_orders").alias("f_score"),
        score("total_sales").alias("m_score"),
    )


def cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each cohort, defined by first order month.

    Facts are aggregated by month first, so window size does not depend on a customer's number of fact rows.
    """
    monthly_activity = (
        facts.filter(is_valid_date_id("order_date_id"))
        .groupBy("cust_id", F.expr("int(order_date_id DIV 100) AS month"))
        .agg(sales_total().alias("sales"))
        .join(customers, "cust_id", "left_semi")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id")))
    )
    months_since = F.expr(
        "int((month DIV 100 - cohort_month DIV 100) * 12 + month % 100 - cohort_month % 100)"
    )
    cohorts = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"), sales_total().alias("total_sales"))
    with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "total_sales",
    )


def _link_to_first_record(records: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link records that match on ``match_keys`` to their group's lowest ``cust_id``: n edges instead of all pairs."""
    groups = records.groupBy(*match_keys).agg(
        F.min("cust_id").alias("first"), F.count("*").alias("size")
    )
    return join_lookup(
        records, groups.filter("size > 1"), match_keys, "inner", spread_by="cust_id"
    ).select("cust_id", "first")


def resolve_identities(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Cluster duplicate customer records and return each record's master key (lowest ``cust_id``) and cluster size.

    Two records match if they share a ``customer_id``, or share a name (lowercased and trimmed) and have a sale at the
    same location. Matches are transitive. Only facts for customers with duplicate names are considered.
    """
    normalized_names = customers.select(
        "cust_id", F.lower(F.trim("customer_name")).alias("name")
    )
    duplicate_names = (
        normalized_names.groupBy("name").count().filter("count > 1").select("name")
    )
    candidates = materialize(
        join_lookup(
            normalized_names, duplicate_names, "name", "left_semi", spread_by="cust_id"
        )
    )
    candidate_facts = join_lookup(
        facts.filter("geo_id IS NOT NULL"),
        candidates,
        "cust_id",
        "inner",
        spread_by="sales_id",
    )
    locations = materialize(
        candidate_facts.select("cust_id", "name", "geo_id").distinct()
    )
    edges = _link_to_first_record(customers, ["customer_id"]).union(
        _link_to_first_record(locations, ["name", "geo_id"])
    )

    duplicate_to_master = connected_components(edges).toDF("cust_id", "master_cust_id")
    master_id = F.coalesce("master_cust_id", "cust_id").alias("master_cust_id")
    resolved = customers.join(duplicate_to_master, "cust_id", "left").select(
        "cust_id", master_id
    )
    with_counts = join_lookup(
        resolved,
        duplicate_to_master.groupBy("master_cust_id").count(),
        "master_cust_id",
        "left",
        spread_by="cust_id",
    )
    return with_counts.select(
        "cust_id", "master_cust_id", (zero_if_null("count") + 1).alias("group_size")
    )
