"""DuckDB SQL equivalents of the audit and reconciliation jobs."""

from salesmart.model import (
    CUSTOMER_DIM,
    DIMENSIONS,
    GEO_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    SHIPPING_DIM,
    STG_ORDERS,
)
from salesmart.plans.reports_sql import CITY_PROFITS, CUSTOMERS_SUMMARY
from salesmart.plans.shared_sql import MONEY_TOTALS, day, deduplicate_valid_lines, mean

_CONTROL_TOTALS = (
    f"count(*) AS total_records, {MONEY_TOTALS}, {mean('profit')} AS avg_profit"
)
_ORPHANS = {
    table: f"sales_fact ANTI JOIN {table} USING ({table.primary_key})"
    for table in DIMENSIONS
}

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.label}' AS table_name, count(*) AS record_count FROM {table}"
    for table in (STG_ORDERS, SALES_FACT, CUSTOMER_DIM, PRODUCT_DIM, GEO_DIM)
)

CATEGORY_DISTRIBUTION = "SELECT category, count(*) AS product_count FROM product_dim GROUP BY ALL ORDER BY 2 DESC, 1"

CATEGORY_SHARE = f"""
    SELECT category, product_count, ((2000 * product_count + n) // (2 * n) * 0.1)::DECIMAL(4,1) AS share_pct
    FROM (SELECT *, (sum(product_count) OVER ())::BIGINT AS n FROM ({CATEGORY_DISTRIBUTION}))
"""

DIMENSION_DUPLICATES = """
    SELECT table_name, array_to_string(parts, '-') AS customer_id, count(*) AS duplicate_count FROM (
        SELECT 'customer_dim' AS table_name, [customer_id] AS parts FROM customer_dim
        UNION ALL SELECT 'product_dim', [product_id] FROM product_dim
        UNION ALL SELECT 'geo_dim', [country, city, state] FROM geo_dim
    ) GROUP BY table_name, parts HAVING duplicate_count > 1
"""

ORPHAN_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS dimension, count(*) AS orphaned_records FROM {orphans}"
    for table, orphans in _ORPHANS.items()
)

STAGING_TOTALS = f"""
    SELECT 'stg.orders' AS source, {_CONTROL_TOTALS}, min(order_date) AS min_date, max(order_date) AS max_date
    FROM stg_orders
"""

FACT_TOTALS = f"SELECT 'dw.sales_fact' AS source, {_CONTROL_TOTALS} FROM sales_fact"

CUSTOMERS_SUMMARY_TOTALS = f"""
    SELECT count(*) AS total_customers, sum(total_orders)::BIGINT AS total_orders_view,
        sum(COLUMNS('total_(sales|profit)')) AS '\\0_view'
    FROM ({CUSTOMERS_SUMMARY})
"""

SHIPPING_REPORT_TOTALS = """
    SELECT count(DISTINCT shipping_mode) AS shipping_methods_count, sum(sales) AS total_sales_all_methods,
        nullif(count(*), 0) AS total_orders_all_methods
    FROM sales_fact JOIN shipping_dim USING (ship_id)
"""

CITY_REPORT_TOTALS = f"""
    SELECT count(DISTINCT city || state || country) AS unique_cities, {mean("avg_profit")} AS overall_avg_profit,
        sum(total_profit) AS overall_total_profit
    FROM ({CITY_PROFITS})
"""

NEGATIVE_PROFIT_COUNT = (
    "SELECT count(*) FILTER (profit < 0) AS negative_profit_count FROM sales_fact"
)

DISCOUNT_RANGE = f"""
    SELECT min(discount) AS min_discount, max(discount) AS max_discount,
        {mean("discount", "DECIMAL(18,16)")} AS avg_discount
    FROM sales_fact
"""

ORDER_DATE_RANGE = """
    SELECT min(order_date) AS earliest_order, max(order_date) AS latest_order,
        date_diff('day', earliest_order, latest_order)::INTEGER AS date_range
    FROM stg_orders
"""


def _metric_sql(agg_expr: str, from_clause: str) -> str:
    return f"(SELECT coalesce({agg_expr}, 0)::DECIMAL(38,16) FROM {from_clause})"


def _staging_fact_diff_sql(agg_expr: str) -> str:
    return (
        f"{_metric_sql(agg_expr, 'stg_orders')} - {_metric_sql(agg_expr, 'sales_fact')}"
    )


_FINDINGS = {
    "row_gap": _staging_fact_diff_sql("count(*)"),
    "sales_gap": _staging_fact_diff_sql("sum(sales)"),
    "profit_gap": _staging_fact_diff_sql("sum(profit)"),
    "duplicate_customers": _metric_sql(
        "count(*)", f"({DIMENSION_DUPLICATES}) WHERE table_name = 'customer_dim'"
    ),
    "duplicate_products": _metric_sql(
        "count(*)", f"({DIMENSION_DUPLICATES}) WHERE table_name = 'product_dim'"
    ),
    "duplicate_cities": _metric_sql(
        "count(*)", f"({DIMENSION_DUPLICATES}) WHERE table_name = 'geo_dim'"
    ),
    "orphan_customers": _metric_sql("count(*)", _ORPHANS[CUSTOMER_DIM]),
    "orphan_products": _metric_sql("count(*)", _ORPHANS[PRODUCT_DIM]),
    "orphan_shipping": _metric_sql("count(*)", _ORPHANS[SHIPPING_DIM]),
    "orphan_geo": _metric_sql("count(*)", _ORPHANS[GEO_DIM]),
    "customer_report_gap": _metric_sql("sum(sales)", _ORPHANS[CUSTOMER_DIM]),
    "shipping_report_gap": _metric_sql("sum(sales)", _ORPHANS[SHIPPING_DIM]),
    "city_report_gap": _metric_sql("sum(profit)", _ORPHANS[GEO_DIM]),
    "negative_profit": _metric_sql("count(*)", "sales_fact WHERE profit < 0"),
}

DATA_QUALITY_AUDIT = "SELECT *, finding = 0 AS clear FROM ({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, {expr} AS finding"
        for name, expr in _FINDINGS.items()
    )
)

RECONCILE_LAYERS = """
    WITH s AS (SELECT {totals} FROM stg_orders), d AS (SELECT {totals} FROM ({loaded}))
    SELECT *, stg_value - dw_value AS difference,
        100 * (stg_value - dw_value)::DOUBLE / nullif(stg_value, 0) AS difference_pct
    FROM ({metrics})
""".format(
    totals=_CONTROL_TOTALS,
    loaded=deduplicate_valid_lines("stg_orders"),
    metrics=" UNION ALL ".join(
        f"""SELECT '{name}' AS metric, (SELECT {name} FROM s)::DECIMAL(38,16) AS stg_value,
            (SELECT {name} FROM d)::DECIMAL(38,16) AS dw_value"""
        for name in ("total_records", "total_sales", "total_profit", "avg_profit")
    ),
)

RECONCILE_REPORTS = "SELECT *, report_value = fact_value AS matches FROM ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{report}' AS report, '{metric}' AS metric,
            {_metric_sql(agg_expr, f"sales_fact SEMI JOIN {table} USING ({table.primary_key})")} AS report_value,
            {_metric_sql(agg_expr, "sales_fact")} AS fact_value"""
        for report, table, metric, agg_expr in (
            ("customers", CUSTOMER_DIM, "total_sales", "sum(sales)"),
            ("customers", CUSTOMER_DIM, "total_profit", "sum(profit)"),
            ("shipping", SHIPPING_DIM, "total_sales", "sum(sales)"),
            ("shipping", SHIPPING_DIM, "total_records", "count(*)"),
            ("cities", GEO_DIM, "total_profit", "sum(profit)"),
        )
    )
)

CHECK_DAILY_VOLUMES = f"""
    WITH days AS (SELECT {day("order_date_id")} AS d, count(*) AS n FROM sales_fact WHERE d IS NOT NULL GROUP BY d),
    span AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM days WHERE n >= 20),
    every_day AS (SELECT d, n, avg((n IS NOT NULL)::INTEGER) OVER (PARTITION BY dayofweek(d)) * 3 >= 1 AS trades
        FROM days FULL JOIN span USING (d)),
    nearest AS (
        SELECT own.d, other.n FROM every_day own JOIN days other ON dayofweek(own.d) = dayofweek(other.d)
        WHERE own.d <> other.d
        QUALIFY row_number() OVER (PARTITION BY own.d, other.d < own.d ORDER BY abs(other.d - own.d)) <= 4
    ),
    compared AS (SELECT d, list(n ORDER BY n) AS near, quantile_disc(n, 0.5) AS usual FROM nearest GROUP BY d)
    SELECT d AS order_date, coalesce(n, 0) AS line_count, coalesce(usual, 0) AS usual_lines,
        CASE WHEN NOT trades OR len(near) < 3 OR usual_lines < 20 THEN 'unjudged'
            WHEN 1.5 * line_count < near[2] THEN 'low' WHEN line_count > 1.5 * near[-2] THEN 'high'
            ELSE 'usual' END AS verdict
    FROM every_day LEFT JOIN compared USING (d)
"""

_VALUES_BY_LAYER = " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, {staged_name or name}::VARCHAR AS value, true AS is_staged FROM stg_orders
    UNION ALL SELECT '{name}', {name}::VARCHAR, false FROM sales_fact {join_clause}"""
    for name, staged_name, join_clause in [
        ("quantity", None, ""),
        ("discount", None, ""),
        ("category", None, "JOIN product_dim USING (prod_id)"),
        ("sub_category", "subcategory", "JOIN product_dim USING (prod_id)"),
        ("segment", None, "JOIN product_dim USING (prod_id)"),
        ("country", None, "JOIN geo_dim USING (geo_id)"),
        ("state", None, "JOIN geo_dim USING (geo_id)"),
        ("shipping_mode", "ship_mode", "JOIN shipping_dim USING (ship_id)"),
    ]
)

CHECK_LOAD_DRIFT = f"""
    WITH counts AS (
        SELECT attribute, value, sum(is_staged::INTEGER) AS staged, count(*) - staged AS stored
        FROM ({_VALUES_BY_LAYER}) GROUP BY attribute, value
    ),
    gaps AS (
        SELECT *, abs(staged * sum(stored) OVER w - stored * sum(staged) OVER w) AS gap,
            sum(stored) OVER w * sum(staged) OVER w AS denominator
        FROM counts WINDOW w AS (PARTITION BY attribute)
    )
    SELECT attribute, count(*) FILTER (stored = 0) AS new_values, count(*) FILTER (staged = 0) AS lost_values,
        sum(gap) / nullif(2 * max(denominator), 0) AS drift,
        first(value ORDER BY gap DESC, value) FILTER (gap > 0) AS most_moved_value
    FROM gaps GROUP BY attribute
"""

CHECK_RETURN_FLAGS = """
    SELECT order_id, count(*) FILTER (returned) AS true_flags, count(*) FILTER (NOT returned) AS false_flags,
        if(order_id IN (SELECT order_id FROM stg_orders UNION SELECT order_id FROM sales_fact),
            'contradicting', 'unknown_order') AS problem
    FROM stg_returns GROUP BY order_id, problem HAVING problem = 'unknown_order' OR count(DISTINCT returned) = 2
"""

RECONCILE_ORDERS = f"""
    WITH s AS (SELECT order_id, count(*) AS n, {MONEY_TOTALS} FROM stg_orders GROUP BY ALL),
    d AS (SELECT order_id, count(*) AS n, {MONEY_TOTALS} FROM sales_fact GROUP BY ALL)
    SELECT order_id, coalesce(s.n, 0) AS stg_lines, coalesce(d.n, 0) AS dw_lines,
        coalesce(s.total_sales, 0) - coalesce(d.total_sales, 0) AS sales_difference,
        coalesce(s.total_profit, 0) - coalesce(d.total_profit, 0) AS profit_difference,
        CASE WHEN d.n IS NULL THEN 'staging_only' WHEN s.n IS NULL THEN 'fact_only'
             WHEN (s.n, s.total_sales, s.total_profit) = (d.n, d.total_sales, d.total_profit) THEN 'match'
             ELSE 'mismatch' END AS outcome
    FROM s FULL JOIN d USING (order_id)
"""
