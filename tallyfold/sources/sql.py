"""DuckDB reference SQL for the loaders that parse landed lines."""

from __future__ import annotations

from tallyfold.functions.sql import strict_cast

# CTE that splits each landed line into a list of field values, `f`.
SPLIT_LINES = """
    split_lines AS (
        SELECT *, [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
                   FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM csv_lines
    )
"""


def _fields(**column_types: str) -> str:
    exprs = (
        f"f[{i}]" if sql_type == "TEXT" else strict_cast(f"f[{i}]", sql_type)
        for i, sql_type in enumerate(column_types.values(), 1)
    )
    return ", ".join(f"{expr} AS {name}" for expr, name in zip(exprs, column_types))


def _flagged_load_sql(feed: str, **column_types: str) -> str:
    parse_failed = " OR ".join(
        f"(f[{i}] IS NOT NULL AND {name} IS NULL)"
        for i, name in enumerate(column_types, 1)
    )
    return f"""
        WITH {SPLIT_LINES}
        SELECT file_name, line_no, {_fields(**column_types)}, len(f) <> {len(column_types)} OR {parse_failed} AS malformed
        FROM split_lines WHERE feed = '{feed}' AND trim(line_text, ' ') <> ''
    """


def _field_by_header(header: str) -> str:
    return f"d.f[list_position(h.f, '{header}')]"


def _latest_by_id_sql(feed: str, **column_types: str) -> str:
    key = next(iter(column_types))
    return f"""
        WITH {SPLIT_LINES}
        SELECT {_fields(**column_types)} FROM split_lines WHERE feed = '{feed}' AND len(f) = {len(column_types)} AND {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} {ORDER_BY_LATEST}) = 1
    """


ORDER_BY_LATEST = "ORDER BY landed_at DESC, file_name DESC, line_no DESC"

_ORDER_TYPES = {
    "order_id": "BIGINT",
    "order_date": "TEXT",
    "order_customer_id": "BIGINT",
    "order_status": "TEXT",
}
_ITEM_TYPES = {
    "order_item_id": "BIGINT",
    "order_item_order_id": "BIGINT",
    "order_item_product_id": "BIGINT",
    "order_item_quantity": "INT",
    "order_item_subtotal": "DECIMAL(18,2)",
    "order_item_product_price": "DECIMAL(18,2)",
}
_PRODUCT_TYPES = {
    "product_id": "BIGINT",
    "product_category_id": "BIGINT",
    "product_name": "TEXT",
    "product_description": "TEXT",
    "product_price": "DECIMAL(18,2)",
    "product_image": "TEXT",
}

LANDED_ORDER_ITEMS = _flagged_load_sql("order_items", **_ITEM_TYPES)
LANDED_PRODUCTS = _flagged_load_sql("products", **_PRODUCT_TYPES)
LATEST_ORDER_CHANGES = _latest_by_id_sql("orders", **_ORDER_TYPES)
LATEST_ITEM_CHANGES = _latest_by_id_sql("order_items", **_ITEM_TYPES)
LATEST_PRODUCT_CHANGES = _latest_by_id_sql("products", **_PRODUCT_TYPES)

_QUOTE_FIELDS = _fields(
    trade_date="DATE",
    open_price="DOUBLE",
    high_price="DOUBLE",
    low_price="DOUBLE",
    close_price="DOUBLE",
    adj_close="DOUBLE",
    volume="BIGINT",
)

LANDED_QUOTES = f"""
    WITH {SPLIT_LINES}
    SELECT file_name, line_no, split_part(file_name, '_', 1) AS symbol, {_QUOTE_FIELDS}
    FROM split_lines WHERE feed = 'prices' AND line_no <> 1 AND trim(line_text, ' ') <> ''
"""

VALID_QUOTES = f"""
    WITH {SPLIT_LINES}
    SELECT landed_at, file_name, line_no, split_part(file_name, '_', 1) AS symbol, {_QUOTE_FIELDS}
    FROM split_lines
    WHERE feed = 'prices' AND line_no <> 1 AND len(f) = 7 AND trade_date IS NOT NULL AND close_price IS NOT NULL
"""

VALID_ORDER_CHANGES = f"""
    WITH {SPLIT_LINES}
    SELECT landed_at, file_name, line_no, {_fields(**_ORDER_TYPES)}
    FROM split_lines WHERE feed = 'orders' AND len(f) = 4 AND order_id IS NOT NULL
"""

LANDED_MATCHES = f"""
    WITH {SPLIT_LINES}
    SELECT d.file_name, d.line_no, split_part(d.file_name, '_', 1) AS league,
           {_field_by_header("Div")} AS division,
           {strict_cast(_field_by_header("Season"), "INT")} AS season,
           {strict_cast(_field_by_header("Date"), "DATE")} AS match_date,
           {_field_by_header("HomeTeam")} AS home_team,
           {_field_by_header("AwayTeam")} AS away_team,
           {strict_cast(_field_by_header("FTHG"), "INT")} AS home_goals,
           {strict_cast(_field_by_header("FTAG"), "INT")} AS away_goals,
           {_field_by_header("FTR")} AS result_code
    FROM split_lines d
    LEFT JOIN (FROM split_lines WHERE feed = 'matches' AND line_no = 1) h ON h.file_name = d.file_name
    WHERE d.feed = 'matches' AND d.line_no <> 1 AND trim(d.line_text, ' ') <> ''
"""

MATCH_FILE_SCHEMAS = f"""
    WITH {SPLIT_LINES},
    names AS (
        SELECT file_name, generate_subscripts(f, 1)::INT AS column_position, unnest(f) AS column_name
        FROM split_lines WHERE feed = 'matches' AND line_no = 1 AND trim(line_text, ' ') <> ''
    ),
    cells AS (
        SELECT names.*, f[column_position] AS cell
        FROM names LEFT JOIN (FROM split_lines WHERE feed = 'matches' AND line_no <> 1) USING (file_name)
    )
    SELECT file_name, column_position, column_name,
           CASE count(cell) WHEN 0 THEN 'string'
                WHEN count({strict_cast("cell", "INT")}) THEN 'int'
                WHEN count({strict_cast("cell", "BIGINT")}) THEN 'bigint'
                WHEN count({strict_cast("cell", "DOUBLE")}) THEN 'double'
                WHEN count({strict_cast("cell", "DATE")}) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(cell) AS value_count
    FROM cells GROUP BY file_name, column_position, column_name
"""
