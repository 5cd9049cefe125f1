"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("branch", "employee", "menu_dish", "ingredient", "dining_table", "guest", "guest_order",
          "order_item", "payment", "reservation", "shift", "write_request")


def duckdb_rows(location: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(location, name)}.parquet')")
    return con.execute(sql).fetchall()


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows):
    return collections.Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows):
    left, right = as_bag(spark_rows), as_bag(duck_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
