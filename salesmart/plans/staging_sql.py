"""DuckDB reference queries for the staging jobs."""

from __future__ import annotations

from salesmart.model import STG_ORDERS, STG_PEOPLE, STG_RETURNS, TEXT, Table
from salesmart.plans.shared_sql import (
    CURRENT_LINES,
    LINE_VALUE_COLUMNS,
    ORDER_COLUMNS,
    validate_records_sql,
    cast_field_sql,
)


def _csv_records(table: Table) -> str:
    """Return SQL that parses and casts the table's CSV records, adding ``broken`` and ``fault`` columns."""
    field_pattern = '"([^"]|"")*"|[^",]*'
    select_list = ", ".join(
        f"""if(cells[{index}] LIKE '"%', replace(cells[{index}][2:-2], '""', '"'), cells[{index}]) AS {name}"""
        for index, name in enumerate(table.columns, 1)
    )
    parsed_sql = f"""(
        SELECT line_id, broken, {select_list} FROM (
            SELECT line_id, regexp_extract_all(line_text || ',', '({field_pattern}),', 1) AS cells,
                NOT regexp_full_match(line_text || ',', '(({field_pattern}),){{{len(table.columns)}}}') AS broken
            FROM csv_lines WHERE source_name = '{table.short_name}' AND line_no <> 1
        )
    )"""
    return validate_records_sql(parsed_sql, table, "line_id", "broken")


STAGE_ORDERS = f"""
    WITH checked AS (SELECT *, if(broken, 'broken', fault) AS problem FROM ({_csv_records(STG_ORDERS)})),
    winners AS (
        SELECT line_id, {ORDER_COLUMNS} FROM checked WHERE problem IS NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY row_id)
    )
    SELECT c.line_id, coalesce(c.problem, if(w.line_id IS NULL, 'superseded', 'staged')) AS outcome,
        w.* EXCLUDE (line_id)
    FROM checked c LEFT JOIN winners w ON c.line_id = w.line_id
"""

STAGE_PEOPLE = f"""
    SELECT person, arg_max(region, line_id) AS region
    FROM ({_csv_records(STG_PEOPLE)}) WHERE NOT broken AND fault IS NULL GROUP BY person
"""

STAGE_RETURNS = f"""
    SELECT line_id, order_id, returned FROM ({_csv_records(STG_RETURNS)}) WHERE NOT broken AND fault IS NULL
"""

UPSERT_STAGING = f"""
    WITH sent AS ({CURRENT_LINES}), changed AS (FROM sent EXCEPT FROM stg_orders)
    SELECT *, if(row_id IN (SELECT row_id FROM stg_orders), 'updated', 'inserted') AS outcome FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM stg_orders ANTI JOIN changed USING (row_id)
"""

CLEAN_ORDERS = f"""
    SELECT row_id, order_id,
        CASE WHEN length(rtrim(postal_code, ' ')) > 20 THEN 'postal_code_too_long'
             WHEN quantity < 1 THEN 'bad_quantity'
             WHEN row_id > earliest THEN 'duplicate'
             ELSE 'kept' END AS outcome,
        if(outcome = 'duplicate', earliest, NULL) AS duplicate_of
    FROM (SELECT *, min(row_id) OVER (PARTITION BY {LINE_VALUE_COLUMNS}) AS earliest FROM stg_orders)
"""

NORMALIZE_CITY_NAMES = """
    SELECT *, first_value(city) OVER (
        PARTITION BY country, state, regexp_replace(trim(lower(nfc_normalize(city)), ' '), ' +', ' ', 'g')
        ORDER BY line_count DESC, city
    ) AS standard_city
    FROM (SELECT country, state, city, count(*) AS line_count FROM stg_orders GROUP BY ALL)
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count(nullif({name}, '')) AS violations FROM order_feed"
    for name in STG_ORDERS.required_columns
)

CHECK_TYPE_LIMITS = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{"length" if field.type == TEXT else "type"}' AS rule,
        count(nullif({field.name}, '')) - count({cast_field_sql(field)}) AS violations FROM order_feed raw"""
    for field in STG_ORDERS.fields
)

CHECK_PRIMARY_KEY = f"""
    SELECT row_id, count(*) AS occurrences
    FROM (SELECT {cast_field_sql(STG_ORDERS.field("row_id"))} AS row_id FROM order_feed raw)
    GROUP BY row_id HAVING occurrences > 1 OR row_id IS NULL
"""

CHECK_VALUE_RULES = r"""
    UNPIVOT (
        SELECT count(*) FILTER (quantity < 1) AS positive_quantity,
            count(*) FILTER (sales <= 0) AS positive_sales,
            count(*) FILTER (discount < 0 OR discount > 1) AS discount_fraction,
            count(*) FILTER (ship_date < order_date) AS ships_after_order,
            count(*) FILTER (NOT regexp_full_match(postal_code, '\d+')) AS postal_code_digits
        FROM stg_orders
    ) ON COLUMNS(*) INTO NAME rule VALUE violations
"""

PROFILE_ORDER_FEED = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
        (SELECT count(*) FROM order_feed WHERE coalesce({name}, '') = '') AS missing_count,
        count(*) AS distinct_count, min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length,
        first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM order_feed WHERE {name} <> '' GROUP BY v)"""
    for name in STG_ORDERS.columns
)

ATTRIBUTE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{attribute}' AS attribute, business_key, count(*) AS variants, sum(n)::BIGINT AS line_count,
        first(v ORDER BY n DESC, v) AS usual_value
    FROM (SELECT {key} AS business_key, {attribute} AS v, count(*) AS n FROM stg_orders GROUP BY ALL)
    GROUP BY business_key HAVING variants > 1"""
    for key, attributes in (
        ("customer_id", ["customer_name", "segment"]),
        ("product_id", ["product_name", "category", "subcategory"]),
    )
    for attribute in attributes
)
