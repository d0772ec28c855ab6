"""Warehouse table definitions: columns, types, constraints, keys and descriptions.

The library never infers schemas. Readers, validators and the catalog all use these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
BOOLEAN = BooleanType()
SALES = DecimalType(9, 4)
DISCOUNT = DecimalType(4, 2)
PROFIT = DecimalType(21, 16)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum text length in code points, excluding trailing spaces."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = True
    comment: str | None = None


@dataclass(frozen=True)
class Partitioning:
    """Hive-style partitioning (``<name>=<value>``) by a SQL expression that returns a non-null integer."""

    name: str
    sql: str


@dataclass(frozen=True)
class Table:
    """A table definition with its constraints.

    ``natural_key`` identifies a dimension member when order lines are loaded, using null-safe equality.
    ``unique`` is the unique constraint; rows with a null in any of its columns never conflict.
    ``cluster_by`` is the sort order chosen for the table's common filters; ``searched_by`` lists additional columns
    used for point lookups.
    """

    name: str
    layer: str
    comment: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    natural_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    searched_by: tuple[str, ...] = ()
    partitioned_by: Partitioning | None = None

    def __str__(self) -> str:
        return self.name

    @property
    def short_name(self) -> str:
        """The table name without its layer prefix, such as ``orders`` for ``stg_orders``."""
        return self.name.removeprefix(f"{self.layer}_")

    @property
    def label(self) -> str:
        """The layer-qualified name used in audit output, such as ``stg.orders``."""
        return f"{self.layer}.{self.short_name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable, as files enforce no constraints and validation must see nulls."""
        return StructType(
            [
                StructField(
                    field.name,
                    field.type,
                    metadata={"comment": field.comment} if field.comment else None,
                )
                for field in self.fields
            ]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


STG_ORDERS = Table(
    "stg_orders",
    "stg",
    "Order lines as the source sent them: typed, but not cleaned.",
    (
        Field("row_id", BIGINT),
        Field("order_id", TEXT, 14),
        Field("order_date", DATE),
        Field("ship_date", DATE),
        Field("ship_mode", TEXT, 14),
        Field("customer_id", TEXT, 8),
        Field("customer_name", TEXT, 22),
        Field("segment", TEXT, 11),
        Field("country", TEXT, 13),
        Field("city", TEXT, 17),
        Field("state", TEXT, 20),
        Field(
            "postal_code",
            TEXT,
            50,
            required=False,
            comment="Text, so that leading zeros survive.",
        ),
        Field("region", TEXT, 7),
        Field("product_id", TEXT, 15),
        Field("category", TEXT, 15),
        Field("subcategory", TEXT, 11),
        Field("product_name", TEXT, 127),
        Field("sales", SALES),
        Field("quantity", INT),
        Field("discount", DISCOUNT),
        Field("profit", PROFIT),
    ),
    primary_key="row_id",
)

STG_PEOPLE = Table(
    "stg_people",
    "stg",
    "Managers and the sales region each one answers for.",
    (Field("person", TEXT, 17), Field("region", TEXT, 7)),
    primary_key="person",
)

STG_RETURNS = Table(
    "stg_returns",
    "stg",
    "Return flags per order. An order may be flagged several times.",
    (Field("order_id", TEXT, 25), Field("returned", BOOLEAN)),
)

SHIPPING_DIM = Table(
    "shipping_dim",
    "dw",
    "One row per shipping mode.",
    (
        Field("ship_id", BIGINT, comment="Surrogate key of the shipping mode."),
        Field("shipping_mode", TEXT, 14),
    ),
    primary_key="ship_id",
    natural_key=("shipping_mode",),
    unique=("shipping_mode",),
)

CUSTOMER_DIM = Table(
    "customer_dim",
    "dw",
    "One row per customer, under their latest name.",
    (
        Field("cust_id", BIGINT, comment="Surrogate key of the customer."),
        Field("customer_id", TEXT, 8),
        Field("customer_name", TEXT, 22),
    ),
    primary_key="cust_id",
    natural_key=("customer_id",),
    unique=("customer_id",),
    cluster_by=("customer_id",),
)

GEO_DIM = Table(
    "geo_dim",
    "dw",
    "One row per place of sale, down to the postal code.",
    (
        Field("geo_id", BIGINT, comment="Surrogate key of the location."),
        Field("country", TEXT, 13),
        Field("city", TEXT, 17),
        Field("state", TEXT, 20),
        Field("postal_code", TEXT, 20, required=False),
    ),
    primary_key="geo_id",
    natural_key=("country", "city", "state", "postal_code"),
    unique=("country", "city", "state", "postal_code"),
    cluster_by=("city", "state"),
    searched_by=("postal_code",),
)

PRODUCT_DIM = Table(
    "product_dim",
    "dw",
    "One row per product, product name and buyer segment.",
    (
        Field("prod_id", BIGINT, comment="Surrogate key of the product."),
        Field("product_id", TEXT, 50),
        Field("product_name", TEXT, 127),
        Field("category", TEXT, 15),
        Field("sub_category", TEXT, 11),
        Field("segment", TEXT, 11),
    ),
    primary_key="prod_id",
    natural_key=("product_id", "product_name", "category", "sub_category", "segment"),
    cluster_by=("category", "product_id"),
    searched_by=("product_id",),
)

CALENDAR_DIM = Table(
    "calendar_dim",
    "dw",
    "One row per calendar day.",
    (
        Field("dateid", INT, comment="The day as the number yyyymmdd."),
        Field("year", INT),
        Field("quarter", INT),
        Field("month", INT),
        Field("week", INT, comment="ISO 8601 week number."),
        Field("date", DATE),
        Field("week_day", TEXT, 20),
        Field("leap", BOOLEAN, comment="True throughout a leap year."),
    ),
    primary_key="dateid",
)

# The order month as yyyymm. Date ids without a valid month go to partition 0.
ORDER_MONTH = Partitioning(
    "month",
    "if(order_date_id BETWEEN 10000101 AND 99991231 AND order_date_id % 10000 BETWEEN 101 AND 1231,"
    " order_date_id DIV 100, 0)",
)

SALES_FACT = Table(
    "sales_fact",
    "dw",
    "One row per sale line; the centre of the star.",
    (
        Field("sales_id", BIGINT, comment="Surrogate key of the sale line."),
        Field("cust_id", BIGINT),
        Field("order_date_id", INT),
        Field("ship_date_id", INT),
        Field("prod_id", BIGINT),
        Field("ship_id", BIGINT),
        Field("geo_id", BIGINT),
        Field("order_id", TEXT, 25),
        Field("sales", SALES),
        Field("profit", PROFIT),
        Field("quantity", INT),
        Field("discount", DISCOUNT),
    ),
    primary_key="sales_id",
    cluster_by=("order_date_id",),
    searched_by=("cust_id", "prod_id", "geo_id"),
    partitioned_by=ORDER_MONTH,
)

CSV_LINES = Table(
    "csv_lines",
    "raw",
    "The lines of landed CSV files. line_id rises in landing order; line 1 of a file is its header.",
    (
        Field("line_id", BIGINT),
        Field("source_name", TEXT),
        Field("file_name", TEXT),
        Field("line_no", INT),
        Field("line_text", TEXT),
    ),
    primary_key="line_id",
)

ORDER_FEED = Table(
    "order_feed",
    "raw",
    "Messages that carry a new or corrected order line as text. A redelivery repeats the whole row.",
    (
        Field("feed_id", BIGINT),
        Field("sent_at", TimestampNTZType()),
        *(Field(name, TEXT, required=False) for name in STG_ORDERS.columns),
    ),
)

STAGING_TABLES = (STG_ORDERS, STG_PEOPLE, STG_RETURNS)
# Dimensions referenced by the fact table. Each foreign key has the same name as the primary key it references.
DIMENSIONS = (CUSTOMER_DIM, PRODUCT_DIM, SHIPPING_DIM, GEO_DIM)
FOREIGN_KEYS = tuple(table.primary_key for table in DIMENSIONS)
WAREHOUSE_TABLES = (*STAGING_TABLES, *DIMENSIONS, CALENDAR_DIM, SALES_FACT)
