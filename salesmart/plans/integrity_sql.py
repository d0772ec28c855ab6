"""DuckDB SQL equivalents of the star schema validation, constraint enforcement and repair jobs."""

from salesmart.model import CALENDAR_DIM, DIMENSIONS, SALES_FACT, WAREHOUSE_TABLES
from salesmart.plans.shared_sql import day

CHECK_UNIQUE = """
    SELECT *, count(*) AS occurrences FROM (
        SELECT 'geo_dim' AS table_name, country AS key_1, city AS key_2, state AS key_3, postal_code AS key_4
        FROM geo_dim WHERE postal_code IS NOT NULL
        UNION ALL SELECT 'customer_dim', customer_id, NULL, NULL, NULL FROM customer_dim
        UNION ALL SELECT 'shipping_dim', shipping_mode, NULL, NULL, NULL FROM shipping_dim
    ) GROUP BY ALL HAVING occurrences > 1
"""

CHECK_FOREIGN_KEY = " UNION ALL ".join(
    f"SELECT sales_id, order_id, '{key}' AS column_name, {key}::BIGINT AS missing_key FROM sales_fact WHERE {predicate}"
    for key, predicate in [
        *(
            (
                table.primary_key,
                "{0} IS NOT NULL AND {0} NOT IN (SELECT {0} FROM {1})".format(
                    table.primary_key, table
                ),
            )
            for table in DIMENSIONS
        ),
        *((key, f"{day(key)} IS NULL") for key in ("order_date_id", "ship_date_id")),
    ]
)

CHECK_STAR_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{rule}' AS rule, count(*) AS violations
    FROM {table} WHERE {predicate}"""
    for table in (*DIMENSIONS, SALES_FACT)
    for field in table.fields
    for rule, constraint, predicate in (
        ("not_null", field.required, f"{field.name} IS NULL"),
        (
            "length",
            field.max_length,
            f"length(rtrim({field.name}, ' ')) > {field.max_length}",
        ),
    )
    if constraint
)

KEY_FAULTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
        count(*) - count({key}) AS null_keys, count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
        count({key}) - count(DISTINCT {key}) AS surplus_rows,
        count(*) FILTER ({" OR ".join(f'"{name}" IS NULL' for name in table.required_columns)}) AS incomplete_rows,
        null_keys + surplus_rows + incomplete_rows = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})"""
    for table in WAREHOUSE_TABLES
    if (key := table.primary_key)
)

_NULL_CALENDAR_COLUMNS = ", ".join(f'NULL AS "{name}"' for name in CALENDAR_DIM.columns)
CHECK_WAREHOUSE_KEYS = (
    f"WITH calendar_dim AS (SELECT {_NULL_CALENDAR_COLUMNS} LIMIT 0) {KEY_FAULTS}"
)

ENFORCE_STAR_CONSTRAINTS = """
    WITH modes AS (SELECT min(ship_id) AS k FROM shipping_dim GROUP BY shipping_mode),
    customers AS (SELECT min(cust_id) AS k FROM customer_dim GROUP BY customer_id),
    places AS (
        SELECT min(geo_id) AS k FROM geo_dim
        GROUP BY country, city, state, postal_code, if(postal_code IS NULL, geo_id, 0)
    ),
    faults AS (
        SELECT sales_id, CASE
            WHEN cust_id IS NULL THEN ['not_null', 'cust_id']
            WHEN prod_id IS NULL THEN ['not_null', 'prod_id']
            WHEN ship_id IS NULL THEN ['not_null', 'ship_id']
            WHEN geo_id IS NULL THEN ['not_null', 'geo_id']
            WHEN cust_id NOT IN (FROM customers) THEN ['foreign_key', 'cust_id']
            WHEN prod_id NOT IN (SELECT prod_id FROM product_dim) THEN ['foreign_key', 'prod_id']
            WHEN ship_id NOT IN (FROM modes) THEN ['foreign_key', 'ship_id']
            WHEN geo_id NOT IN (FROM places) THEN ['foreign_key', 'geo_id'] END AS fault
        FROM sales_fact
    )
    SELECT 'sales_fact' AS table_name, sales_id AS row_key, fault[1] AS reason, fault[2] AS column_name
    FROM faults WHERE fault IS NOT NULL
    UNION ALL SELECT 'shipping_dim', ship_id, 'unique', NULL FROM shipping_dim WHERE ship_id NOT IN (FROM modes)
    UNION ALL SELECT 'customer_dim', cust_id, 'unique', NULL FROM customer_dim WHERE cust_id NOT IN (FROM customers)
    UNION ALL SELECT 'geo_dim', geo_id, 'unique', NULL FROM geo_dim WHERE geo_id NOT IN (FROM places)
"""

MERGE_DUPLICATE_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, old_key, kept_key,
        (SELECT count(*) FROM sales_fact WHERE {table.primary_key} = old_key) AS facts_moved
    FROM (
        SELECT {table.primary_key} AS old_key,
            min({table.primary_key}) OVER (PARTITION BY {", ".join(table.natural_key)}) AS kept_key
        FROM {table}
    ) WHERE old_key > kept_key""" for table in DIMENSIONS
)

DUPLICATE_FACT_LINES = f"""
    SELECT sales_id, min(sales_id) OVER (PARTITION BY {", ".join(SALES_FACT.columns[1:])}) AS kept_sales_id,
        order_id, sales, profit
    FROM sales_fact QUALIFY sales_id > kept_sales_id
"""

REHOME_ORPHAN_FACTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {table.primary_key} AS old_key,
        (SELECT coalesce(
            min({table.primary_key}) FILTER ({" AND ".join(f"{name} = 'Unknown'" for name in table.natural_key)}),
            max({table.primary_key}) + 1, 1
        ) FROM {table}) AS unknown_key,
        count(*) AS facts_moved
    FROM sales_fact ANTI JOIN {table} USING ({table.primary_key}) GROUP BY old_key"""
    for table in DIMENSIONS
)
