"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from salesmart.plans.shared_sql import (
    CURRENT_LINES,
    IS_VALID_LINE,
    VALIDATED_MESSAGES,
    MONEY_TOTALS,
    incremental_load_sql,
)

STREAM_STAGE_ORDERS = CURRENT_LINES

# Surrogate keys are assigned per micro-batch; this query assumes the whole feed arrives in a single batch.
STREAM_LOAD_STAR = incremental_load_sql(
    "row_id", f"(FROM ({CURRENT_LINES}) WHERE {IS_VALID_LINE})"
)

STREAM_SALES_BY_SHIPPING_MODE = f"""
    SELECT ship_mode AS shipping_mode, sum(sales) AS total_sales, count(*) AS total_orders
    FROM ({CURRENT_LINES}) GROUP BY ALL
"""

STREAM_DAILY_SALES = f"""
    SELECT order_date, region, count(*) AS line_count, count(DISTINCT order_id) AS order_count, {MONEY_TOTALS}
    FROM ({CURRENT_LINES}) GROUP BY ALL
"""

STREAM_FEED_QUALITY = f"""
    SELECT sent_at::DATE AS sent_date, count(*) AS messages,
        count(*) FILTER (fault = 'missing') AS missing_messages, count(*) FILTER (fault = 'unfit') AS unfit_messages,
        count(*) FILTER (fault IS NULL AND profit < 0) AS negative_profit_count,
        min(discount) FILTER (fault IS NULL) AS min_discount, max(discount) FILTER (fault IS NULL) AS max_discount
    FROM ({VALIDATED_MESSAGES}) GROUP BY ALL
"""

STREAM_RETURNED_LINES = """
    SELECT row_id, order_id, region, sales, profit FROM stg_orders
    WHERE order_id IN (SELECT order_id FROM stg_returns WHERE returned)
"""
