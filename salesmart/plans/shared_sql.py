"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries define each job's expected result and favor clarity over scalability. They read the input tables through
views of the same name.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

from salesmart.model import BOOLEAN, DATE, STG_ORDERS, TEXT, Field, Table

ORDER_COLUMNS = ", ".join(STG_ORDERS.columns)
LINE_VALUE_COLUMNS = ", ".join(STG_ORDERS.columns[1:])
IS_VALID_LINE = "quantity > 0 AND coalesce(length(rtrim(postal_code, ' ')), 0) <= 20"
MONEY_TOTALS = "sum(sales) AS total_sales, sum(profit) AS total_profit"


def mean(expr: str, result_type: str = "DECIMAL(21,16)") -> str:
    """Return SQL for the mean, rounded half away from zero to 16 decimal places.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    scaled_sum = f"replace(sum({expr})::DECIMAL(38,16)::VARCHAR, '.', '')::HUGEINT"
    scaled_mean = f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + count({expr})) // (2 * count({expr})))"
    return f"(({scaled_mean})::DECIMAL(21,0) * 0.0000000000000001)::{result_type}"


def date_id(date_expr: str) -> str:
    """Return SQL that converts a date to a yyyymmdd integer key."""
    return f"strftime({date_expr}, '%Y%m%d')::INTEGER"


def day(id_column: str) -> str:
    """Return SQL that parses a yyyymmdd key as a date, or yields null if the key is invalid."""
    return f"if({id_column} BETWEEN 10000101 AND 99991231, try_strptime({id_column}::VARCHAR, '%Y%m%d')::DATE, NULL)"


def deduplicate_valid_lines(relation: str) -> str:
    """Return SQL that selects valid order lines and deduplicates them, keeping the lowest ``row_id``."""
    return f"SELECT min(row_id) AS row_id, {LINE_VALUE_COLUMNS} FROM {relation} WHERE {IS_VALID_LINE} GROUP BY ALL"


def cast_field_sql(field: Field) -> str:
    """Return SQL that casts a raw string to the field's type, or yields null if it is missing or invalid."""
    raw_value = f"nullif(raw.{field.name}, '')"
    trimmed = f"trim({raw_value}, ' ')"
    if field.type == TEXT:
        return f"if(length(rtrim({raw_value}, ' ')) <= {field.max_length}, {raw_value}, NULL)"
    if field.type == BOOLEAN:
        return f"""CASE WHEN lower({trimmed}) IN ('true', 't', 'yes', 'y', '1') THEN true
                        WHEN lower({trimmed}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""
    if field.type == DATE:
        is_valid_format = rf"regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') AND {trimmed} >= '0001'"
    elif isinstance(field.type, DecimalType):
        is_valid_format = rf"regexp_full_match({trimmed}, '[-+]?\d+(\.\d+)?')"
    else:
        is_valid_format = rf"regexp_full_match({trimmed}, '[-+]?\d+')"
    return f"if({is_valid_format}, TRY_CAST({trimmed} AS {field.type.simpleString()}), NULL)"


def validate_records_sql(relation: str, table: Table, *passthrough_cols: str) -> str:
    """Return SQL that casts ``relation`` to the table's schema and adds ``fault``: 'missing', 'unfit' or null."""
    missing = " OR ".join(
        f"coalesce(raw.{name}, '') = ''" for name in table.required_columns
    )
    invalid = " OR ".join(
        f"(raw.{field.name} <> '' AND {cast_field_sql(field)} IS NULL)"
        for field in table.fields
    )
    columns = ", ".join(
        [
            *passthrough_cols,
            *(f"{cast_field_sql(field)} AS {field.name}" for field in table.fields),
        ]
    )
    return f"SELECT {columns}, CASE WHEN {missing} THEN 'missing' WHEN {invalid} THEN 'unfit' END AS fault FROM {relation} raw"


VALIDATED_MESSAGES = validate_records_sql(
    "(SELECT DISTINCT * FROM order_feed)", STG_ORDERS, "feed_id", "sent_at"
)

CURRENT_LINES = f"""
    SELECT {ORDER_COLUMNS} FROM ({VALIDATED_MESSAGES}) WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, feed_id DESC) = 1
"""


def join_dimension_keys_sql(relation: str) -> str:
    """Return SQL that adds date keys and each existing dimension's lowest matching surrogate key to order lines."""
    return f"""
        SELECT l.*, {date_id("order_date")} AS order_date_id, {date_id("ship_date")} AS ship_date_id,
            (SELECT min(cust_id) FROM customer_dim d WHERE d.customer_id = l.customer_id) AS cust_id,
            (SELECT min(ship_id) FROM shipping_dim d WHERE d.shipping_mode = l.ship_mode) AS ship_id,
            (SELECT min(geo_id) FROM geo_dim d WHERE d.country = l.country AND d.city = l.city AND d.state = l.state
                AND d.postal_code IS NOT DISTINCT FROM l.postal_code) AS geo_id,
            (SELECT min(prod_id) FROM product_dim d WHERE d.product_id = l.product_id AND d.segment = l.segment
                AND d.product_name = l.product_name AND d.category = l.category
                AND d.sub_category = l.subcategory) AS prod_id
        FROM {relation} l
    """


GEO_ORDER = "country, city, state, postal_code NULLS FIRST"
PRODUCT_ORDER = "product_id, product_name, category, subcategory, segment"
FACT_MEASURES = "order_id, sales, profit, quantity, discount"
DIMENSION_ATTRIBUTES = """ship_mode AS shipping_mode, customer_id, country, city, state, postal_code,
    product_id, product_name, category, subcategory AS sub_category, segment"""


def incremental_load_sql(id_expr: str, relation: str) -> str:
    """Return SQL that converts order lines to denormalized facts.

    New dimension members get surrogate keys above the existing maximum, in natural key order.
    """

    def key_sql(key_col: str, table: str, order_by: str) -> str:
        key_offset = (
            f"dense_rank() OVER (PARTITION BY k.{key_col} IS NULL ORDER BY {order_by})"
        )
        return f"coalesce(k.{key_col}, (SELECT coalesce(max({key_col}), 0) FROM {table}) + {key_offset}) AS {key_col}"

    return f"""
        SELECT {id_expr}, {key_sql("cust_id", "customer_dim", "customer_id")}, order_date_id, ship_date_id,
            {key_sql("prod_id", "product_dim", PRODUCT_ORDER)}, {key_sql("ship_id", "shipping_dim", "ship_mode")},
            {key_sql("geo_id", "geo_dim", GEO_ORDER)}, {FACT_MEASURES}, {DIMENSION_ATTRIBUTES}
        FROM ({join_dimension_keys_sql(relation)}) k
    """
