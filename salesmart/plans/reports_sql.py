"""DuckDB reference queries for the report jobs."""

from salesmart.plans.shared_sql import MONEY_TOTALS, mean

_MEASURES = f"count(DISTINCT order_id) AS order_count, {MONEY_TOTALS}, {mean('profit')} AS avg_profit_per_order"
_FACTS_WITH_GEO = "sales_fact JOIN geo_dim USING (geo_id)"

CUSTOMERS_SUMMARY = f"""
    SELECT customer_dim.*, city, state, country, count(DISTINCT order_id) AS total_orders, {MONEY_TOTALS}
    FROM sales_fact LEFT JOIN geo_dim USING (geo_id) RIGHT JOIN customer_dim USING (cust_id) GROUP BY ALL
"""

CUSTOMERS_SUMMARY_WITH_SEGMENT = f"""
    SELECT cust_id, customer_id, customer_name,
        (SELECT last(segment ORDER BY order_date, row_id) FROM stg_orders s WHERE s.customer_id = r.customer_id)
            AS segment,
        city, state, country, total_orders, total_sales, total_profit
    FROM ({CUSTOMERS_SUMMARY}) r
"""

SALES_BY_CATEGORY = f"SELECT category, {_MEASURES} FROM sales_fact JOIN product_dim USING (prod_id) GROUP BY ALL"

SALES_BY_GEOGRAPHY = (
    f"SELECT country, state, city, {_MEASURES} FROM {_FACTS_WITH_GEO} GROUP BY ALL"
)

SALES_BY_SHIPPING_MODE = """
    SELECT shipping_mode, sum(sales) AS total_sales, count(*) AS total_orders
    FROM sales_fact JOIN shipping_dim USING (ship_id) GROUP BY ALL ORDER BY 2 DESC, 1
"""

CITY_PROFITS = f"""
    SELECT city, state, country, {mean("profit")} AS avg_profit, sum(profit) AS total_profit
    FROM {_FACTS_WITH_GEO} GROUP BY ALL
"""

TOP_CITIES_BY_AVG_PROFIT = (
    f"{CITY_PROFITS} ORDER BY avg_profit DESC, city, state, country LIMIT 10"
)

BOTTOM_CITIES_BY_AVG_PROFIT = (
    f"{CITY_PROFITS} ORDER BY avg_profit, city, state, country LIMIT 10"
)

GEOGRAPHY_ROLLUP = f"""
    SELECT ['city', 'state', 'country', 'all'][1 + bit_count(grouping(country, state, city))] AS level,
        country, state, city, count(*) AS line_count, count(DISTINCT order_id) AS order_count, {MONEY_TOTALS}
    FROM {_FACTS_WITH_GEO} GROUP BY ROLLUP (country, state, city) HAVING line_count > 0
"""

PROFIT_BY_REGION = f"""
    SELECT region,
        (SELECT coalesce(list(person ORDER BY person), []) FROM stg_people p WHERE p.region = o.region) AS managers,
        count(DISTINCT order_id) AS order_count, {MONEY_TOTALS}, sum(profit) / nullif(sum(sales), 0) AS margin
    FROM stg_orders o GROUP BY region
"""

REFRESH_GEOGRAPHY_REPORT = f"""
    SELECT country, state, city, {_MEASURES}, if(count(DISTINCT origin) = 2, 'updated', min(origin)) AS outcome
    FROM (
        SELECT country, state, city, order_id, sales, profit, 'unchanged' AS origin FROM {_FACTS_WITH_GEO}
        UNION ALL
        SELECT country, state, city, order_id, sales, profit, 'inserted'
        FROM stg_orders ANTI JOIN sales_fact USING (order_id)
    ) GROUP BY country, state, city
"""
