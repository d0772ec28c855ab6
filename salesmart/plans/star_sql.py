"""DuckDB SQL for the expected results of the jobs that build and load the star schema."""

from salesmart.plans.shared_sql import (
    CURRENT_LINES,
    FACT_MEASURES,
    GEO_ORDER,
    IS_VALID_LINE,
    DIMENSION_ATTRIBUTES,
    MONEY_TOTALS,
    PRODUCT_ORDER,
    date_id,
    day,
    deduplicate_valid_lines,
    mean,
    incremental_load_sql,
    join_dimension_keys_sql,
)
from salesmart.plans.staging_sql import STAGE_ORDERS

_MAX_CUSTOMER_KEY = "(SELECT coalesce(max(cust_id), 0) FROM customer_dim)"
_LATEST_PER_CUSTOMER_WINDOW = (
    "PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC"
)
_LATEST_LINES = f"SELECT * FROM stg_orders QUALIFY row_number() OVER ({_LATEST_PER_CUSTOMER_WINDOW}) = 1"

ASSIGN_SURROGATE_KEYS = f"""
    SELECT customer_id,
        coalesce(held, {_MAX_CUSTOMER_KEY} + row_number() OVER (PARTITION BY held IS NULL ORDER BY customer_id))
            AS cust_id,
        held IS NULL AS is_new
    FROM (
        SELECT customer_id, min(cust_id) AS held FROM stg_orders LEFT JOIN customer_dim USING (customer_id) GROUP BY 1
    )
"""

BUILD_SHIPPING_DIM = """
    SELECT row_number() OVER (ORDER BY ship_mode) AS ship_id, ship_mode AS shipping_mode
    FROM stg_orders GROUP BY ship_mode
"""

BUILD_CUSTOMER_DIM = f"""
    SELECT row_number() OVER (ORDER BY customer_id) AS cust_id, customer_id, customer_name, segment
    FROM ({_LATEST_LINES})
"""

BUILD_GEO_DIM = f"""
    SELECT row_number() OVER (ORDER BY {GEO_ORDER}) AS geo_id, *
    FROM (SELECT DISTINCT country, city, state, postal_code FROM stg_orders)
"""

BUILD_PRODUCT_DIM = f"""
    SELECT row_number() OVER (ORDER BY {PRODUCT_ORDER}) AS prod_id, * RENAME (subcategory AS sub_category)
    FROM (SELECT DISTINCT {PRODUCT_ORDER} FROM stg_orders)
"""

BUILD_CALENDAR_DIM = f"""
    WITH span AS (
        SELECT min(least(order_date, ship_date)) AS a, max(greatest(order_date, ship_date)) AS z FROM stg_orders
    ),
    days AS (SELECT unnest(generate_series(a, z, INTERVAL 1 DAY))::DATE AS d FROM span)
    SELECT {date_id("d")} AS dateid, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
        month(d)::INTEGER AS month, week(d)::INTEGER AS week, d AS date, dayname(d) AS week_day,
        dayofyear(make_date(year(d), 12, 31)) = 366 AS leap
    FROM days
"""

BUILD_SALES_FACT = f"""
    SELECT row_number() OVER (ORDER BY row_id) AS sales_id, cust_id, order_date_id, ship_date_id,
        prod_id, ship_id, geo_id, {FACT_MEASURES}
    FROM ({join_dimension_keys_sql("stg_orders")})
"""

UPSERT_CUSTOMER_DIM = f"""
    WITH staged AS (SELECT customer_id, customer_name AS latest FROM ({_LATEST_LINES}))
    SELECT cust_id, customer_id, coalesce(latest, d.customer_name) AS customer_name,
        if(latest <> d.customer_name, 'updated', 'unchanged') AS outcome
    FROM customer_dim d LEFT JOIN staged USING (customer_id)
    UNION ALL
    SELECT {_MAX_CUSTOMER_KEY} + row_number() OVER (ORDER BY customer_id), customer_id, latest, 'inserted'
    FROM staged ANTI JOIN customer_dim USING (customer_id)
"""

CUSTOMER_HISTORY = """
    WITH days AS (FROM stg_orders QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, order_date)),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY customer_id, customer_name, segment ORDER BY order_date) AS run
        FROM days
    ),
    versions AS (SELECT customer_id, customer_name, segment, run, min(order_date) AS valid_from FROM runs GROUP BY ALL)
    SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_name, segment, valid_from,
        lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
    FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
"""


def _full_load_sql(source: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY row_id) AS sales_id, dense_rank() OVER (ORDER BY customer_id) AS cust_id,
            {date_id("order_date")} AS order_date_id, {date_id("ship_date")} AS ship_date_id,
            dense_rank() OVER (ORDER BY {PRODUCT_ORDER}) AS prod_id, dense_rank() OVER (ORDER BY ship_mode) AS ship_id,
            dense_rank() OVER (ORDER BY {GEO_ORDER}) AS geo_id, {FACT_MEASURES},
            first_value(customer_name) OVER ({_LATEST_PER_CUSTOMER_WINDOW}) AS customer_name, {DIMENSION_ATTRIBUTES}
        FROM ({deduplicate_valid_lines(source)})
    """


WAREHOUSE_FULL_LOAD = _full_load_sql("stg_orders")

WAREHOUSE_INCREMENTAL_LOAD = incremental_load_sql(
    "(SELECT coalesce(max(sales_id), 0) FROM sales_fact) + row_number() OVER (ORDER BY row_id) AS sales_id",
    f"({deduplicate_valid_lines('(FROM stg_orders ANTI JOIN sales_fact USING (order_id))')})",
)

RESTATE_CHANGED_ORDERS = f"""
    WITH held AS (
        SELECT DISTINCT order_id FROM stg_orders SEMI JOIN sales_fact USING (order_id) WHERE NOT ({IS_VALID_LINE})
    ),
    staged AS (
        SELECT {date_id("order_date")}, {date_id("ship_date")}, {FACT_MEASURES}, {DIMENSION_ATTRIBUTES}
        FROM ({deduplicate_valid_lines("stg_orders")}) SEMI JOIN sales_fact USING (order_id)
            ANTI JOIN held USING (order_id)
    ),
    stored AS (
        SELECT order_date_id, ship_date_id, {FACT_MEASURES}, shipping_mode, customer_id, country, city, state,
            postal_code, product_id, product_name, category, sub_category, segment
        FROM sales_fact SEMI JOIN staged USING (order_id)
            LEFT JOIN customer_dim USING (cust_id) LEFT JOIN product_dim USING (prod_id)
            LEFT JOIN shipping_dim USING (ship_id) LEFT JOIN geo_dim USING (geo_id)
    ),
    differences AS ((FROM staged EXCEPT ALL FROM stored) UNION ALL (FROM stored EXCEPT ALL FROM staged))
    SELECT order_id, before.lines AS lines_removed, after.lines AS lines_added,
        after.total_sales - before.total_sales AS sales_change,
        after.total_profit - before.total_profit AS profit_change, 'restated' AS outcome
    FROM (SELECT order_id, count(*) AS lines, {MONEY_TOTALS} FROM stored GROUP BY ALL) before
        JOIN (SELECT order_id, count(*) AS lines, {MONEY_TOTALS} FROM staged GROUP BY ALL) after USING (order_id)
        SEMI JOIN differences USING (order_id)
    UNION ALL SELECT order_id, 0, 0, 0, 0, 'held_back' FROM held
"""

WAREHOUSE_END_TO_END = f"""
    WITH staged AS (SELECT * FROM ({STAGE_ORDERS}) WHERE outcome = 'staged')
    SELECT cust_id, customer_id, customer_name, city, state, country, count(DISTINCT order_id) AS total_orders,
        {MONEY_TOTALS}
    FROM ({_full_load_sql("staged")}) GROUP BY ALL
"""

WAREHOUSE_NIGHTLY_RUN = f"""
    WITH sent AS ({CURRENT_LINES}),
    merged AS (FROM sent UNION ALL FROM stg_orders ANTI JOIN sent USING (row_id)),
    held AS (FROM merged SEMI JOIN sales_fact USING (order_id) WHERE NOT ({IS_VALID_LINE})),
    loaded AS (FROM ({deduplicate_valid_lines("merged")}) ANTI JOIN held USING (order_id))
    SELECT country, state, city, count(DISTINCT order_id) AS order_count, {MONEY_TOTALS},
        {mean("profit")} AS avg_profit_per_order
    FROM (
        SELECT country, state, city, order_id, sales, profit FROM loaded
        UNION ALL
        SELECT country, state, city, order_id, sales, profit
        FROM sales_fact JOIN geo_dim USING (geo_id) ANTI JOIN loaded USING (order_id)
    ) GROUP BY country, state, city
"""

_RETURNED = "order_id IN (SELECT order_id FROM stg_returns WHERE returned) AS returned"

BUILD_SALES_MART = f"""
    SELECT sales_id, order_id, {day("order_date_id")} AS order_date, {day("ship_date_id")} AS ship_date,
        strftime(order_date, '%Y%m')::INTEGER AS order_month, shipping_mode, customer_id, customer_name,
        country, city, state, postal_code, product_id, product_name, category, sub_category, segment,
        sales, profit, quantity, discount, {_RETURNED}
    FROM sales_fact LEFT JOIN customer_dim USING (cust_id) LEFT JOIN product_dim USING (prod_id)
        LEFT JOIN shipping_dim USING (ship_id) LEFT JOIN geo_dim USING (geo_id)
"""

BUILD_ORDER_FACT = f"""
    SELECT order_id, arg_min(c.cust_id, sales_id) AS cust_id, min({day("order_date_id")}) AS order_date,
        max({day("ship_date_id")}) AS last_ship_date, count(*) AS line_count,
        count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS total_quantity,
        {MONEY_TOTALS}, {_RETURNED}
    FROM sales_fact LEFT JOIN customer_dim c USING (cust_id) LEFT JOIN product_dim USING (prod_id) GROUP BY order_id
"""
