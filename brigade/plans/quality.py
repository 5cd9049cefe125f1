"""Data-quality jobs over a table folder."""

from pyspark.sql import DataFrame, SparkSession

from brigade.operators import accounts, database
from brigade.operators import quality as Q
from brigade.runtime import new_run_folder
from brigade.sources.schemas import STORED_TABLES
from brigade.sources.sinks import write_table
from brigade.sources.tables import load_tables, read_table


def _stored(spark, location):
    return load_tables(spark, location, STORED_TABLES)


def check_row_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Stored rows breaking a not-null rule, a length limit or a value check."""
    return Q.check_row_constraints(_stored(spark, location))


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate primary and unique key values; nulls are distinct."""
    return Q.check_unique_keys(_stored(spark, location))


def check_unique_keys_strict(spark: SparkSession, location: str) -> DataFrame:
    """Duplicate key values, counting all nulls of a key as one value."""
    return Q.check_unique_keys(_stored(spark, location), nulls_distinct=False)


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Stored references that point at no parent row."""
    return Q.check_foreign_keys(_stored(spark, location))


def clean_restaurant_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write kept and quarantined rows of every stored table and report the counts."""
    return Q.clean_tables(_stored(spark, location), target or new_run_folder(spark, "clean_tables"))


def merge_duplicate_customers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write guest with one row per person, and guest_order and reservation with the kept ids, to `target`;
    return the merged accounts with the ids that each replaces."""
    guest, guest_order, reservation = (read_table(spark, location, n) for n in ("guest", "guest_order", "reservation"))
    people, tables = accounts.merge_duplicate_customers(guest, guest_order, reservation)
    target = target or new_run_folder(spark, "merged_customers")
    for name, df in tables.items():
        write_table(df, f"{target}/{name}")
    return people


def build_database_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the database's normalized tables below `target`, customers merged, and count what each took and refused."""
    exports = _stored(spark, location)
    merged = accounts.merge_duplicate_customers(*(exports[n] for n in ("guest", "guest_order", "reservation")))[1]
    return database.build_database_tables(exports | merged, target or new_run_folder(spark, "database"))


# DuckDB statements of the same results over views named like the tables.

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'branch' AS table_name, 'branch_id' AS key_name, CAST(branch_id AS VARCHAR) AS key_value FROM branch
  UNION ALL SELECT 'employee', 'employee_id', CAST(employee_id AS VARCHAR) FROM employee
  UNION ALL SELECT 'menu_dish', 'dish_id', CAST(dish_id AS VARCHAR) FROM menu_dish
  UNION ALL SELECT 'ingredient', 'ingredient_id', CAST(ingredient_id AS VARCHAR) FROM ingredient
  UNION ALL SELECT 'dining_table', 'table_id', CAST(table_id AS VARCHAR) FROM dining_table
  UNION ALL SELECT 'guest', 'customer_id', CAST(customer_id AS VARCHAR) FROM guest
  UNION ALL SELECT 'guest_order', 'order_id', CAST(order_id AS VARCHAR) FROM guest_order
  UNION ALL SELECT 'order_item', 'order_item_id', CAST(order_item_id AS VARCHAR) FROM order_item
  UNION ALL SELECT 'payment', 'payment_id', CAST(payment_id AS VARCHAR) FROM payment
  UNION ALL SELECT 'reservation', 'reservation_id', CAST(reservation_id AS VARCHAR) FROM reservation
  UNION ALL SELECT 'shift', 'shift_id', CAST(shift_id AS VARCHAR) FROM shift
  UNION ALL SELECT 'guest', 'phone', lower(rtrim(phone)) FROM guest
  UNION ALL SELECT 'guest', 'email', lower(rtrim(email)) FROM guest
  UNION ALL SELECT 'payment', 'order_id', CAST(order_id AS VARCHAR) FROM payment)
SELECT table_name, key_name, key_value, count(*)::BIGINT AS n FROM k WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH r AS (
  SELECT 'employee' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, 'branch_id' AS column_name,
         branch_id AS v FROM employee WHERE branch_id NOT IN (SELECT branch_id FROM branch)
  UNION ALL SELECT 'menu_dish', CAST(dish_id AS VARCHAR), 'branch_id', branch_id FROM menu_dish
    WHERE branch_id NOT IN (SELECT branch_id FROM branch)
  UNION ALL SELECT 'dining_table', CAST(table_id AS VARCHAR), 'branch_id', branch_id FROM dining_table
    WHERE branch_id NOT IN (SELECT branch_id FROM branch)
  UNION ALL SELECT 'guest_order', CAST(order_id AS VARCHAR), 'customer_id', customer_id FROM guest_order
    WHERE customer_id NOT IN (SELECT customer_id FROM guest)
  UNION ALL SELECT 'reservation', CAST(reservation_id AS VARCHAR), 'customer_id', customer_id FROM reservation
    WHERE customer_id NOT IN (SELECT customer_id FROM guest)
  UNION ALL SELECT 'guest_order', CAST(order_id AS VARCHAR), 'employee_id', employee_id FROM guest_order
    WHERE employee_id NOT IN (SELECT employee_id FROM employee)
  UNION ALL SELECT 'shift', CAST(shift_id AS VARCHAR), 'employee_id', employee_id FROM shift
    WHERE employee_id NOT IN (SELECT employee_id FROM employee)
  UNION ALL SELECT 'order_item', CAST(order_item_id AS VARCHAR), 'order_id', order_id FROM order_item
    WHERE order_id NOT IN (SELECT order_id FROM guest_order)
  UNION ALL SELECT 'payment', CAST(payment_id AS VARCHAR), 'order_id', order_id FROM payment
    WHERE order_id NOT IN (SELECT order_id FROM guest_order)
  UNION ALL SELECT 'order_item', CAST(order_item_id AS VARCHAR), 'dish_id', dish_id FROM order_item
    WHERE dish_id NOT IN (SELECT dish_id FROM menu_dish)
  UNION ALL SELECT 'reservation', CAST(reservation_id AS VARCHAR), 'table_id', table_id FROM reservation
    WHERE table_id NOT IN (SELECT table_id FROM dining_table)
  UNION ALL SELECT 'menu_dish', CAST(dish_id AS VARCHAR), 'ingredient_ids', x FROM
    (SELECT dish_id, unnest(ingredient_ids) AS x FROM menu_dish) WHERE x NOT IN (SELECT ingredient_id FROM ingredient))
SELECT DISTINCT table_name, row_key, column_name, v AS missing_value FROM r WHERE v IS NOT NULL
"""
