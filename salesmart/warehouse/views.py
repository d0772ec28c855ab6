"""Report definitions exposed as SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import GEO_DIM, PRODUCT_DIM, SALES_FACT, Table
from salesmart.operators.joins import is_small, get_salt_count
from salesmart.warehouse.star import join_dimensions

# Columns that uniquely identify a city.
CITY_COLUMNS = ("city", "state", "country")


@dataclass(frozen=True)
class View:
    """A report written in SQL, so that one definition serves both as a DataFrame and as a catalog view.

    In the query, ``{lines}`` is a placeholder for the facts joined to the ``attributes`` of one dimension.
    """

    query: str
    dimension: Table
    attributes: tuple[str, ...]
    comment: str
    how: str = "inner"

    def over(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        repartition_by: str = "",
        **extra_tables: DataFrame,
    ) -> DataFrame:
        """Build the report from DataFrames. ``extra_tables`` supplies any other tables that the query references.

        If all aggregations and joins share a non-skewed key, pass it as ``repartition_by`` so they reuse one shuffle.
        """
        dimension = dimension.select(self.dimension.primary_key, *self.attributes)
        repartition_first = repartition_by and is_small(dimension)
        lines = join_dimensions(
            facts.repartition(repartition_by) if repartition_first else facts,
            dimension,
            how=self.how,
        )
        if repartition_by and not repartition_first:
            lines = lines.repartition(repartition_by)
        return facts.sparkSession.sql(self.query, lines=lines, **extra_tables)

    def sql(self, spark: SparkSession, table_names: Mapping[str, str]) -> str:
        """Render the report's SQL, using ``table_names`` to map each table to its catalog name.

        If the dimension is too large to broadcast, the view detects and salts hot keys at query time.
        """
        facts = table_names[SALES_FACT.name]
        dimension = table_names[self.dimension.name]
        join_key = self.dimension.primary_key
        if not is_small(spark.table(dimension).select(join_key, *self.attributes)):
            # Keys get salt buckets in proportion to their row count, so the number of hot keys stays below the salt count.
            bucket_count_sql = f"ceil(count(*) * {get_salt_count(spark)} / (SELECT count(*) FROM {facts})) AS parts"
            hot_key_join_sql = f"LEFT JOIN (SELECT {join_key}, {bucket_count_sql} FROM {facts} GROUP BY {join_key} HAVING parts > 1) hot USING ({join_key})"
            select_sql = "SELECT /*+ BROADCAST(hot) */ * EXCEPT (parts)"
            facts = f"({select_sql}, pmod(hash(sales_id), nvl(parts, 1)) AS salt FROM {facts} {hot_key_join_sql})"
            dimension = f"({select_sql}, explode(sequence(0, nvl(parts, 1) - 1)) AS salt FROM {dimension} {hot_key_join_sql})"
            join_key = f"{join_key}, salt"
        return self.query.format(
            lines=f"{facts} f {self.how.upper()} JOIN {dimension} d USING ({join_key})",
            **table_names,
        )


_TOTAL_SALES_SQL = "sum(cast(sales AS decimal(38,4)))"
_TOTAL_PROFIT_SQL = "sum(cast(profit AS decimal(38,16)))"
_MEASURES_SQL = (
    f"count(DISTINCT order_id) AS order_count, {_TOTAL_SALES_SQL} AS total_sales, {_TOTAL_PROFIT_SQL} AS total_profit, "
    f"cast({_TOTAL_PROFIT_SQL} / count(*) AS decimal(21,16)) AS avg_profit_per_order"
)

# Pre-aggregate by customer and city to limit skew: a customer with a third of all facts joins only a few thousand rows.
_PURCHASES_SQL = f"""
    SELECT cust_id, city, state, country, count(DISTINCT order_id) AS orders,
           {_TOTAL_SALES_SQL} AS total_sales, {_TOTAL_PROFIT_SQL} AS total_profit
    FROM {{lines}} GROUP BY ALL
"""
_CITY_SUMMARY_COLUMNS_SQL = "city, state, country, coalesce(orders, 0) AS total_orders, total_sales, total_profit"

CUSTOMERS_SUMMARY = View(
    f"""
    SELECT cust_id, customer_id, customer_name, {_CITY_SUMMARY_COLUMNS_SQL}
    FROM {{customer_dim}} LEFT JOIN ({_PURCHASES_SQL}) purchases USING (cust_id)
    """,
    GEO_DIM,
    CITY_COLUMNS,
    "Orders, sales and profit per customer and city, including customers who never bought.",
    how="left",
)

CUSTOMERS_SUMMARY_WITH_SEGMENT = View(
    f"""
    SELECT cust_id, customer_id, customer_name, segment, {_CITY_SUMMARY_COLUMNS_SQL}
    FROM {{customer_segments}} LEFT JOIN ({_PURCHASES_SQL}) purchases USING (cust_id)
    """,
    GEO_DIM,
    CITY_COLUMNS,
    "The customer report with each customer's latest staged segment.",
    how="left",
)

# Catalog definition of ``customer_segments``: the customer dimension enriched with the latest segment from staging.
CUSTOMER_SEGMENTS_SQL = """
    WITH ranked AS (
        SELECT customer_id, segment,
               row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC) AS recency
        FROM {stg_orders}
    )
    SELECT cust_id, customer_id, customer_name, segment
    FROM {customer_dim} LEFT JOIN (SELECT * FROM ranked WHERE recency = 1) latest USING (customer_id)
"""

SALES_BY_CATEGORY = View(
    f"SELECT category, {_MEASURES_SQL} FROM {{lines}} GROUP BY ALL",
    PRODUCT_DIM,
    ("category",),
    "Orders, sales, profit and mean line profit per product category.",
)

SALES_BY_GEOGRAPHY = View(
    f"SELECT country, state, city, {_MEASURES_SQL} FROM {{lines}} GROUP BY ALL",
    GEO_DIM,
    CITY_COLUMNS,
    "Orders, sales, profit and mean line profit per city.",
)
