"""Column names and table schemas shared by all jobs. A schema maps each column name to its SQL type."""

from collections.abc import Mapping

TableSchema = Mapping[str, str]

MONTH_COL = "date_block_num"
COUNT_COL = "item_cnt_month"
PAIR_KEYS = ("shop_id", "item_id")
PAIR_MONTH_KEYS = (*PAIR_KEYS, MONTH_COL)

SALES_SCHEMA: TableSchema = {
    "row_seq": "bigint",
    "sale_date": "string",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
    "loaded_at": "timestamp_ntz",
}
TILL_RECORDS_SCHEMA: TableSchema = {
    "record_id": "bigint",
    "till_id": "bigint",
    "sale_date": "string",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_price": "double",
    "item_cnt_day": "double",
}
ITEMS_SCHEMA: TableSchema = {
    "item_id": "bigint",
    "item_name": "string",
    "item_category_id": "bigint",
}
CATEGORIES_SCHEMA: TableSchema = {
    "item_category_id": "bigint",
    "item_category_name": "string",
}
GRID_SCHEMA: TableSchema = {
    "grid_id": "bigint",
    "shop_id": "bigint",
    "item_id": "bigint",
}
UPLOADS_SCHEMA: TableSchema = {
    "upload_id": "bigint",
    "file_name": "string",
    "csv_text": "string",
}
FEATURES_SCHEMA: TableSchema = {
    "shop_id": "bigint",
    "item_id": "bigint",
    MONTH_COL: "bigint",
    COUNT_COL: "double",
    "date_year": "bigint",
    "date_month": "bigint",
    "item_price": "double",
    "item_name": "string",
    "item_category_id": "bigint",
    "item_category_name": "string",
}
SUBMISSION_SCHEMA: TableSchema = {"grid_id": "bigint", COUNT_COL: "double"}


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is safe in SQL even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(table_schema: TableSchema) -> str:
    """Convert a schema to a DDL string that Spark's readers accept."""
    return ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in table_schema.items()
    )
