"""Input table definitions and schemas. CSV exports have the same columns in the same order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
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
DOUBLE = DoubleType()
DATE = DateType()
MONEY = DecimalType(18, 2)


class Table(NamedTuple):
    """A table stored as `<name>.parquet` in a data directory, either a single file or a directory of files."""

    name: str
    schema: StructType


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


DEPARTMENTS = Table(
    "retail_departments", columns(department_id=BIGINT, department_name=TEXT)
)
CATEGORIES = Table(
    "retail_categories",
    columns(category_id=BIGINT, category_department_id=BIGINT, category_name=TEXT),
)
PRODUCTS = Table(
    "retail_products",
    columns(
        product_id=BIGINT,
        product_category_id=BIGINT,
        product_name=TEXT,
        product_description=TEXT,
        product_price=MONEY,
        product_image=TEXT,
    ),
)
CUSTOMERS = Table(
    "retail_customers",
    columns(
        customer_id=BIGINT,
        customer_fname=TEXT,
        customer_lname=TEXT,
        customer_email=TEXT,
        customer_password=TEXT,
        customer_street=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
        customer_zipcode=TEXT,
    ),
)
ORDERS = Table(
    "retail_orders",
    columns(
        order_id=BIGINT, order_date=TEXT, order_customer_id=BIGINT, order_status=TEXT
    ),
)
ITEMS = Table(
    "retail_order_items",
    columns(
        order_item_id=BIGINT,
        order_item_order_id=BIGINT,
        order_item_product_id=BIGINT,
        order_item_quantity=INT,
        order_item_subtotal=MONEY,
        order_item_product_price=MONEY,
    ),
)

SALES = Table(
    "dining_sales", columns(customer_id=TEXT, order_date=TEXT, product_id=TEXT)
)
MENU = Table("dining_menu", columns(product_id=TEXT, product_name=TEXT, price=BIGINT))
MEMBERS = Table("dining_members", columns(customer_id=TEXT, join_date=TEXT))

MATCHES = Table(
    "league_matches",
    columns(
        league=TEXT,
        division=TEXT,
        season=INT,
        match_date=DATE,
        home_team=TEXT,
        away_team=TEXT,
        home_goals=INT,
        away_goals=INT,
        result_code=TEXT,
    ),
)
# Maps match file header names to table columns. The league is derived from the file name.
MATCH_FILE_HEADERS = {
    "Div": "division",
    "Season": "season",
    "Date": "match_date",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "home_goals",
    "FTAG": "away_goals",
    "FTR": "result_code",
}

# Quote file schema. The symbol is derived from the file name.
QUOTE_FILE = columns(
    trade_date=DATE,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    adj_close=DOUBLE,
    volume=BIGINT,
)
QUOTES = Table("stock_prices", StructType([StructField("symbol", TEXT), *QUOTE_FILE]))

LANDED_LINES = Table(
    "csv_lines",
    columns(
        file_name=TEXT,
        line_no=BIGINT,
        feed=TEXT,
        landed_at=TimestampNTZType(),
        line_text=TEXT,
    ),
)

RETAIL_TABLES = (DEPARTMENTS, CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, ITEMS)
DINING_TABLES = (SALES, MENU, MEMBERS)
LOADED_TABLES = (*RETAIL_TABLES, *DINING_TABLES, MATCHES, QUOTES)
