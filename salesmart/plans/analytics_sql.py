"""DuckDB SQL equivalents of the exact analytics jobs."""

from salesmart.plans.shared_sql import MONEY_TOTALS, day

_FACTS_WITH_PRODUCT = "sales_fact JOIN product_dim USING (prod_id)"
_FACTS_WITH_ORDER_DATE = f"(SELECT *, {day('order_date_id')} AS ordered FROM sales_fact WHERE {day('order_date_id')} IS NOT NULL)"
_BASKETS = f"SELECT DISTINCT order_id, product_id FROM {_FACTS_WITH_PRODUCT}"

MONTHLY_SALES_TREND = f"""
    WITH m AS (
        SELECT category, year(ordered)::INTEGER AS year, month(ordered)::INTEGER AS month, {MONEY_TOTALS}
        FROM {_FACTS_WITH_ORDER_DATE} JOIN product_dim USING (prod_id) GROUP BY ALL
    )
    SELECT m.*, sum(m.total_sales) OVER (PARTITION BY m.category, m.year ORDER BY m.month) AS ytd_sales,
        p.total_sales AS prior_year_sales, (m.total_sales - p.total_sales) / nullif(p.total_sales, 0) AS growth
    FROM m LEFT JOIN m p ON p.category = m.category AND p.year = m.year - 1 AND p.month = m.month
"""

RETURNS_BY_CATEGORY = f"""
    SELECT category, sub_category, count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (back) AS returned_orders, returned_orders / order_count AS return_rate,
        coalesce(sum(sales) FILTER (back), 0) AS returned_sales, coalesce(sum(sales) FILTER (NOT back), 0) AS net_sales,
        coalesce(sum(profit) FILTER (NOT back), 0) AS net_profit
    FROM (SELECT *, order_id IN (SELECT order_id FROM stg_returns WHERE returned) AS back FROM {_FACTS_WITH_PRODUCT})
    GROUP BY category, sub_category
"""

DISCOUNT_PROFITABILITY = f"""
    SELECT category, discount, count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines, {MONEY_TOTALS},
        sum(profit) / nullif(sum(sales), 0) AS margin
    FROM {_FACTS_WITH_PRODUCT} GROUP BY ALL
"""

TOP_PRODUCTS_PER_STATE = f"""
    SELECT country, state,
        (row_number() OVER (PARTITION BY country, state ORDER BY sum(sales) DESC, product_id))::INTEGER AS position,
        product_id, {MONEY_TOTALS}
    FROM {_FACTS_WITH_PRODUCT} JOIN geo_dim USING (geo_id) GROUP BY country, state, product_id QUALIFY position <= 5
"""

PRODUCT_ABC_CLASSES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER w AS position, sum(total_sales) OVER w AS cumulative_sales,
            sum(total_sales) OVER () AS overall
        FROM (SELECT product_id, sum(sales) AS total_sales FROM {_FACTS_WITH_PRODUCT} GROUP BY ALL HAVING total_sales > 0)
        WINDOW w AS (ORDER BY total_sales DESC, product_id)
    )
    SELECT * EXCLUDE (overall),
        CASE WHEN 5 * (cumulative_sales - total_sales) < 4 * overall THEN 'A'
             WHEN 20 * (cumulative_sales - total_sales) < 19 * overall THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""

PROFIT_OUTLIERS = f"""
    WITH quartiles AS (
        SELECT sub_category, p[(len(p) + 3) // 4] AS q1, p[(3 * len(p) + 3) // 4] AS q3
        FROM (SELECT sub_category, list(profit ORDER BY profit) AS p FROM {_FACTS_WITH_PRODUCT} GROUP BY ALL)
    )
    SELECT sales_id, sub_category, profit, q1, q3, if(profit < q1, 'low', 'high') AS side
    FROM {_FACTS_WITH_PRODUCT} JOIN quartiles USING (sub_category)
    WHERE profit NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

PRODUCT_PAIRS = f"""
    WITH b AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ({_BASKETS}))
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders, x.n AS orders_a,
        y.n AS orders_b, count(*) * (SELECT count(DISTINCT order_id) FROM b) / (x.n * y.n) AS lift
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY x.product_id, y.product_id, x.n, y.n HAVING pair_orders > 1
"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE b AS ({_BASKETS}),
    needed AS (SELECT greatest(10, count(DISTINCT order_id) / 5000) AS n FROM b),
    held AS (
        SELECT order_id, [product_id] AS product_ids FROM b
        UNION ALL
        SELECT h.order_id, list_append(h.product_ids, b.product_id)
        FROM held h JOIN b ON b.order_id = h.order_id AND b.product_id > h.product_ids[-1]
        QUALIFY count(*) OVER (PARTITION BY h.product_ids, b.product_id) >= (SELECT n FROM needed)
    )
    SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
    FROM held WHERE len(product_ids) > 1 GROUP BY product_ids
"""

SHIPPING_LEAD_TIMES = f"""
    WITH waits AS (
        SELECT shipping_mode, year(ordered)::INTEGER AS year, ({day("ship_date_id")} - ordered)::INTEGER AS d
        FROM {_FACTS_WITH_ORDER_DATE} JOIN shipping_dim USING (ship_id)
    )
    SELECT shipping_mode, year, count(*) AS line_count, avg(d) AS avg_days,
        list(d ORDER BY d)[(count(*) + 1) // 2] AS median_days,
        list(d ORDER BY d)[(9 * count(*) + 9) // 10] AS p90_days, max(d) AS max_days
    FROM waits WHERE d >= 0 GROUP BY shipping_mode, year
"""

CUSTOMER_RFM = f"""
    WITH c AS (
        SELECT cust_id, (max(max(ordered)) OVER () - max(ordered))::INTEGER AS recency_days,
            count(DISTINCT order_id) AS total_orders, sum(sales) AS total_sales, count(*) OVER () AS n
        FROM {_FACTS_WITH_ORDER_DATE} SEMI JOIN customer_dim USING (cust_id) GROUP BY cust_id
    )
    SELECT * EXCLUDE (n),
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INTEGER AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // n)::INTEGER AS m_score
    FROM c
"""

COHORT_RETENTION = f"""
    WITH f AS (
        SELECT *, date_trunc('month', min(ordered) OVER (PARTITION BY cust_id)) AS cohort
        FROM {_FACTS_WITH_ORDER_DATE} SEMI JOIN customer_dim USING (cust_id)
    ),
    sizes AS (SELECT cohort, count(DISTINCT cust_id) AS cohort_size FROM f GROUP BY ALL)
    SELECT strftime(cohort, '%Y%m')::INTEGER AS cohort_month,
        date_diff('month', cohort, ordered)::INTEGER AS months_since, cohort_size,
        count(DISTINCT cust_id) AS active_customers, active_customers / cohort_size AS retention,
        sum(sales) AS total_sales
    FROM f JOIN sizes USING (cohort) GROUP BY 1, 2, 3
"""

RESOLVE_CUSTOMER_IDENTITIES = """
    WITH RECURSIVE seen AS (
        SELECT DISTINCT cust_id, lower(trim(customer_name, ' ')) AS name, geo_id
        FROM customer_dim JOIN sales_fact USING (cust_id)
    ),
    links AS (
        SELECT x.cust_id AS a, y.cust_id AS b FROM customer_dim x JOIN customer_dim y USING (customer_id)
        UNION SELECT x.cust_id, y.cust_id FROM seen x JOIN seen y USING (name, geo_id)
    ),
    reach AS (FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
    SELECT a AS cust_id, min(b) AS master_cust_id, count(*) AS group_size FROM reach GROUP BY a
"""
