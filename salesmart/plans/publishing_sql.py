"""DuckDB reference queries for the publishing jobs whose results do not depend on file layout."""

from salesmart.model import CALENDAR_DIM, WAREHOUSE_TABLES
from salesmart.plans.reports_sql import (
    CUSTOMERS_SUMMARY,
    CUSTOMERS_SUMMARY_WITH_SEGMENT,
    SALES_BY_CATEGORY,
    SALES_BY_GEOGRAPHY,
)

PUBLISH_WAREHOUSE = " UNION ALL ".join(
    f"""SELECT '{table.layer}' AS layer, '{table.short_name}' AS table_name, '{field.name}' AS column_name,
        {position} AS position, count(*) AS row_count, count(*) FILTER ("{field.name}" IS NULL) AS null_count,
        $${table.comment}$$ AS table_comment, nullif($${field.comment or ""}$$, '') AS column_comment
    FROM {f'(SELECT 0 AS "{field.name}" LIMIT 0)' if table == CALENDAR_DIM else table}"""
    for table in WAREHOUSE_TABLES
    for position, field in enumerate(table.fields, 1)
)

PUBLISH_VIEWS = " UNION ALL ".join(
    f"""SELECT '{view_name}' AS view_name, count(*) AS row_count, sum({order_count_col})::BIGINT AS total_orders,
        sum(total_sales) AS total_sales, sum(total_profit) AS total_profit FROM ({view_sql})"""
    for view_name, view_sql, order_count_col in (
        ("customers_summary", CUSTOMERS_SUMMARY, "total_orders"),
        ("v_customers_summary", CUSTOMERS_SUMMARY, "total_orders"),
        ("v_sales_by_category", SALES_BY_CATEGORY, "order_count"),
        ("v_sales_by_geography", SALES_BY_GEOGRAPHY, "order_count"),
    )
)

QUERY_WAREHOUSE = f"""
    SELECT segment, count(DISTINCT cust_id) AS customer_count, count(*) AS row_count,
        sum(total_orders)::BIGINT AS total_orders, sum(total_sales) AS total_sales, sum(total_profit) AS total_profit
    FROM ({CUSTOMERS_SUMMARY_WITH_SEGMENT}) GROUP BY segment
"""

EXPORT_CSV = f"""
    SELECT row_number() OVER (
            ORDER BY r.total_sales DESC NULLS FIRST, r.cust_id, r.city NULLS FIRST, r.state, r.country
        ) AS position,
        nullif(COLUMNS(*)::VARCHAR, '') AS '\\0'
    FROM ({CUSTOMERS_SUMMARY}) r
"""
