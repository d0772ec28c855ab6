"""Build small tables for tests. All names, places and amounts, valid or invalid, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart import model

INPUT_TABLES = (
    model.CSV_LINES,
    model.ORDER_FEED,
    *model.STAGING_TABLES,
    *model.DIMENSIONS,
    model.SALES_FACT,
)


def line(row_id, **overrides):
    """Return a valid staged order line, with optional field overrides."""
    return {
        "row_id": row_id,
        "order_id": f"O-{row_id}",
        "order_date": date(2024, 3, 1),
        "ship_date": date(2024, 3, 4),
        "ship_mode": "Ground",
        "customer_id": "C-1",
        "customer_name": "Ash",
        "segment": "Household",
        "country": "Norland",
        "city": "Springfield",
        "state": "East",
        "postal_code": "01103",
        "region": "Coast",
        "product_id": "P-1",
        "category": "Furniture",
        "subcategory": "Chairs",
        "product_name": "Chair",
        "sales": Decimal(100),
        "quantity": 1,
        "discount": Decimal(0),
        "profit": Decimal(20),
    } | overrides


def make_fact(sales_id, **overrides):
    """Return a valid fact row whose four dimension keys default to 1."""
    return {
        "sales_id": sales_id,
        "cust_id": 1,
        "order_date_id": 20220301,
        "ship_date_id": 20220304,
        "prod_id": 1,
        "ship_id": 1,
        "geo_id": 1,
        "order_id": f"F-{sales_id}",
        "sales": Decimal(100),
        "profit": Decimal(20),
        "quantity": 1,
        "discount": Decimal(0),
    } | overrides


def stringify_row(row):
    return {
        name: (
            format(value, "f")
            if isinstance(value, Decimal)
            else None if value is None else str(value)
        )
        for name, value in row.items()
    }


def message(feed_id, row_id, day=1, **overrides):
    """Return a feed message sent on the given day of July 2025. ``overrides`` are raw strings."""
    return (
        {"feed_id": feed_id, "sent_at": datetime(2025, 7, day)}
        | stringify_row(line(row_id))
        | overrides
    )


def to_csv_line(values):
    fields = [value or "" for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def _to_arrow_table(table, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    """Create a DataFrame with the table's schema from dicts or tuples."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir, files=1, **rows):
    """Write each input table to ``data_dir`` as ``files`` Parquet files. Tables not in ``rows`` are written empty."""
    for table in INPUT_TABLES:
        for part in range(files):
            path = Path(data_dir) / f"{table}.parquet" / f"part-{part}.parquet"
            write_file(path, table, rows.get(table.name, [])[part::files])
    return str(data_dir)


_NAMES = [
    "Ash",
    "ash",
    " ASH ",
    "Zoë",
    "Zoë",
    "O'Neil, Kim",
    'A "B" C',
    "two\nlines",
    "cr\r\nlf",
    "",
    "a\\",
    "#1",
]
_CUSTOMERS = [
    "C-1",
    "c-1",
    "C-1 ",
    "C-2",
    "C-3",
    "",
    "Ａ",
    "\U0001f600",
    "é",
    *(f"K{n}" for n in range(14)),
]
_PLACES = [
    ("Norland", "ab", "c"),
    ("Norland", "a", "bc"),
    ("Norland", "a-b", "c"),
    ("Norland", "a", "b-c"),
    ("Norland", "Saint Émile", "East"),
    ("Norland", " saint  émile", "East"),
    ("Norland", "Saint Emile", "East"),
    ("Norland", "Saint\tÉmile", "East"),
    ("Norland", "Saint Émile", "West"),
    ("Sudland", "", "East"),
    ("", "Nowhere, at all!!!", ""),
]
_POSTAL_CODES = [
    None,
    None,
    "01103",
    "1103",
    "",
    "123\n",
    "١٢",
    "9" * 20 + "  ",
    "9" * 21,
]
_PRODUCTS = [
    *(
        (
            f"P-{n}",
            f"Item {n}",
            ["Tools", "tools", "It's"][n % 3],
            ["Saws", "Nails"][n % 2],
        )
        for n in range(6)
    ),
    ("P-0", 'Item 0, 9" \\ wide', "Tools", "Saws"),
    ("P-1", "Item 1", "Garden", "Saws"),
    ("", "", "", ""),
]
_MODES = ["Ground", "ground", "Ground ", "Air", "Drone"]
_SEGMENTS = ["Household", "Trade"]
_SALES = [
    Decimal(text)
    for text in (
        "0",
        "0.0001",
        "19.99",
        "19.99",
        "250",
        "-250",
        "99999.9999",
        "-99999.9999",
    )
]
_PROFITS = [
    Decimal(text)
    for text in (
        "0",
        "1E-16",
        "-1E-16",
        "3.3",
        "3.3",
        "4",
        "5.0000000000000001",
        "5",
        "2",
        "-7.5",
        "1",
    )
    + ("99999.9999999999999999", "99999.9999999999999998", "-99999.9999999999999999")
]
_DISCOUNTS = [
    Decimal(text) for text in ("0", "0", "0.2", "1", "-0.1", "99.99", "-99.99")
]
_DAYS = [
    date(2020, 2, 29),
    date(2020, 12, 31),
    date(2021, 1, 3),
    date(2024, 12, 30),
    date(2024, 12, 31),
]
_VALID_DATE_IDS = [
    20200229,
    20210228,
    20211231,
    20220215,
    20221231,
    20230101,
    20230214,
    10000101,
    15821010,
    99991231,
]
_INVALID_DATE_IDS = [
    0,
    -20220101,
    20220230,
    19000229,
    20221301,
    20220100,
    9991231,
    2**31 - 1,
]
_BAD_TEXT = {
    "row_id": [
        None,
        "",
        " ",
        " 7 ",
        "+7",
        "007",
        "-0",
        "7.0",
        "7\n",
        "\t7",
        "٧",
        str(2**63),
        str(-(2**63)),
    ],
    "order_date": ["2025-02-29", "2024-02-29", " 2025-07-01 "],
    "ship_date": ["2025-7-1", "0000-01-01", "2025-07-01T00", "+2025-07-01"],
    "sales": [
        "99999.99995",
        "99999.99994",
        "-0.00005",
        "1e3",
        ".5",
        "5.",
        "+1.5",
        "NaN",
        "$1",
        "0" * 50 + "1.5",
    ],
    "quantity": ["2.5", "2147483648", "-2147483648", "+0", "two", "3 ", "1_0"],
    "discount": ["99.995", "0.005", "0,2", "-99.994"],
    "profit": [
        "0." + "4" * 60,
        "1.00000000000000005",
        "-1.00000000000000005",
        "9" * 45,
        None,
    ],
    "city": [
        "x" * 17 + "   ",
        "x" * 18,
        " " + "x" * 17,
        "\U0001f600" * 17,
        " ",
        "",
        "x" * 9000,
    ],
    "postal_code": ["", None, "9" * 50, "9" * 51],
}
_BAD_RECORDS = [
    "",
    ",",
    '"',
    'a"b,c',
    '"a"b,c',
    '"a,b',
    ' "a",b',
    '"a" ,b',
    "a,b,",
    '"",x',
    '"""",yes',
    "a\\,no",
]


def make_edge_case_tables(seed=7):
    """Generate all input tables from small value pools to produce ties, collisions, duplicates and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_random_line(row_id):
        values = dict(zip(["country", "city", "state"], choice(_PLACES)))
        values |= dict(
            zip(
                ["product_id", "product_name", "category", "subcategory"],
                choice(_PRODUCTS),
            )
        )
        pools = {
            "order_id": [f"O-{n}" for n in range(60)] + ["o-1", "O-1 "],
            "order_date": _DAYS,
            "ship_date": _DAYS,
            "ship_mode": _MODES,
            "customer_id": _CUSTOMERS,
            "customer_name": _NAMES,
            "segment": _SEGMENTS,
            "postal_code": _POSTAL_CODES,
            "region": ["Coast", "coast", "Hills", "Lakes"],
            "sales": _SALES,
            "quantity": [1, 2, 3, 4, 2**31 - 1, 0, -1],
            "discount": _DISCOUNTS,
            "profit": _PROFITS,
        }
        return line(
            row_id, **values, **{name: choice(pool) for name, pool in pools.items()}
        )

    def make_random_fact(sales_id):
        key_ranges = {
            "cust_id": range(-1, 30),
            "prod_id": range(1, 20),
            "ship_id": range(1, 6),
            "geo_id": range(1, 28),
        }
        date_ids = _VALID_DATE_IDS * 4 + _INVALID_DATE_IDS
        return make_fact(
            sales_id,
            **{
                name: choice([None, 1, 1, 1, *values])
                for name, values in key_ranges.items()
            },
            order_id=f"O-{rng.randrange(45, 90)}",
            order_date_id=choice(date_ids),
            ship_date_id=choice(date_ids),
            sales=choice(_SALES),
            profit=choice(_PROFITS),
            discount=choice(_DISCOUNTS),
        )

    def add_duplicates(rows, key):
        duplicates = [
            row | {key: 2**62 + n} for n, row in enumerate(rng.choices(rows[:12], k=40))
        ]
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    raw_rows = [stringify_row(make_random_line(rng.randrange(120))) for _ in range(220)]
    raw_rows += [row | {"row_id": str(500 + n)} for n, row in enumerate(raw_rows[-20:])]
    edge_cases = [(name, text) for name, texts in _BAD_TEXT.items() for text in texts]
    raw_rows += [
        stringify_row(line(1000 + n)) | {name: text}
        for n, (name, text) in enumerate(edge_cases)
    ]
    feed = [
        {
            "feed_id": n,
            "sent_at": datetime(2025, 7, choice([1, 2, 30]))
            - timedelta(microseconds=choice([0, 1])),
        }
        | row
        for n, row in enumerate(raw_rows)
    ]
    feed += rng.choices(feed, k=80)
    rng.shuffle(feed)

    flags = ["Yes", " t ", "0", "FALSE", "maybe", "", "ye", "yeſ", "1\t"]
    regions = ["Coast", "Uplands  ", "Far Coast", ""]
    records = {
        "orders": [to_csv_line(row.values()) for row in raw_rows]
        + [to_csv_line(raw_rows[0].values()) + ","],
        "people": [
            to_csv_line([choice([*_NAMES, "x" * 18]), choice(regions)])
            for _ in range(60)
        ],
        "returns": [
            to_csv_line([choice(["O-1", " O-1", "x" * 26]), flag]) for flag in flags * 4
        ],
    }
    csv_lines = [
        (source, f"{source}.csv", line_no, text)
        for source, texts in records.items()
        for line_no, text in enumerate(["header,yes", *texts, *_BAD_RECORDS], 1)
    ]

    return {
        "csv_lines": [(line_id, *row) for line_id, row in enumerate(csv_lines)],
        "order_feed": feed,
        "stg_orders": add_duplicates(
            [make_random_line(row_id) for row_id in range(-20, 700, 3)], "row_id"
        ),
        "stg_people": [
            ("Kim", "Coast"),
            ("Ash", "Coast"),
            ("Él", "Coast"),
            ("Lee", "hills"),
            ("Sam", "Moors"),
        ],
        "stg_returns": [
            (choice([f"O-{n}", f"o-{n}"]), choice([True, False]))
            for n in rng.choices(range(100), k=160)
        ],
        "sales_fact": add_duplicates(
            [make_random_fact(sales_id) for sales_id in range(-10, 900, 2)], "sales_id"
        ),
        "shipping_dim": [
            (3, "Ground"),
            (1, "Air"),
            (2, "Ground"),
            (4, "ground"),
            (9, "Unused"),
        ],
        "customer_dim": [
            (key, choice(_CUSTOMERS), choice(_NAMES))
            for key in [*range(-1, 27), 40, 41]
        ],
        "geo_dim": [
            (key, *choice(_PLACES), choice(_POSTAL_CODES[:3])) for key in range(1, 26)
        ],
        "product_dim": [
            (key, *_PRODUCTS[key % len(_PRODUCTS)], choice(_SEGMENTS))
            for key in range(1, 19)
        ],
    }
