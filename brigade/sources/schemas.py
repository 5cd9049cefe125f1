"""Declared schemas of the twelve restaurant tables.

Ids are bigint, money is decimal(10,2), times are timestamps without a zone and a
dish's recipe is an array of ingredient ids. The first column of every table is its
primary key.
"""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "branch": _schema(
        ("branch_id", LongType()), ("name", StringType()), ("location", StringType())
    ),
    "employee": _schema(
        ("employee_id", LongType()),
        ("name", StringType()),
        ("salary", MONEY),
        ("role_id", LongType()),
        ("role_name", StringType()),
        ("branch_id", LongType()),
    ),
    "menu_dish": _schema(
        ("dish_id", LongType()),
        ("dish_name", StringType()),
        ("price", MONEY),
        ("category_id", LongType()),
        ("category_name", StringType()),
        ("menu_id", LongType()),
        ("menu_name", StringType()),
        ("branch_id", LongType()),
        ("ingredient_ids", ArrayType(LongType(), True)),
    ),
    "ingredient": _schema(
        ("ingredient_id", LongType()),
        ("name", StringType()),
        ("supplier_id", LongType()),
        ("supplier_name", StringType()),
        ("supplier_phone", StringType()),
        ("stock_quantity", IntegerType()),
    ),
    "dining_table": _schema(
        ("table_id", LongType()),
        ("capacity", IntegerType()),
        ("status", StringType()),
        ("branch_id", LongType()),
    ),
    "guest": _schema(
        ("customer_id", LongType()),
        ("name", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "guest_order": _schema(
        ("order_id", LongType()),
        ("order_time", TimestampNTZType()),
        ("customer_id", LongType()),
        ("employee_id", LongType()),
    ),
    "order_item": _schema(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("dish_id", LongType()),
        ("quantity", IntegerType()),
    ),
    "payment": _schema(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("amount", MONEY),
        ("method", StringType()),
    ),
    "reservation": _schema(
        ("reservation_id", LongType()),
        ("customer_id", LongType()),
        ("table_id", LongType()),
        ("reservation_time", TimestampNTZType()),
    ),
    "shift": _schema(
        ("shift_id", LongType()),
        ("employee_id", LongType()),
        ("start_time", TimestampNTZType()),
        ("end_time", TimestampNTZType()),
    ),
    "write_request": _schema(
        ("seq", LongType()),
        ("received_at", TimestampNTZType()),
        ("kind", StringType()),
        ("path_id", StringType()),
        ("body", StringType()),
        ("actor_type", StringType()),
        ("actor_role", StringType()),
        ("actor_access_level", StringType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# The eleven tables that hold stored rows; write_request is the request log.
STORED_TABLES = tuple(name for name in TABLE_NAMES if name != "write_request")


def primary_key(table):
    """The primary key column of a table: its first column."""
    return SCHEMAS[table].fields[0].name
