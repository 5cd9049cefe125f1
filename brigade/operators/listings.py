"""Joined listings, searches and bulk lookups.

A lookup of one id becomes a lookup of a table of ids: callers pass a DataFrame of
keys, and a key that matches nothing gives no row (or found = false in the
existence checks). Filters are plain column predicates so they reach the Parquet scan.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.intervals import overlap_join
from brigade.functions.text import contains_ci, fold, sort_key, starts_with_ci
from brigade.operators.common import distinct_lines, only, recipe_bridge


def _names(guest: DataFrame, employee: DataFrame):
    customers = guest.select("customer_id", F.col("name").alias("customer_name"))
    employees = employee.select("employee_id", F.col("name").alias("employee_name"))
    return customers, employees


def list_orders(guest_order: DataFrame, guest: DataFrame, employee: DataFrame,
                customer_id=None, day=None) -> DataFrame:
    """Orders whose customer and employee exist, with their names, newest first.
    Optionally only one customer's orders and only one calendar day."""
    orders = guest_order
    if customer_id is not None:
        orders = orders.filter(F.col("customer_id") == F.lit(customer_id))
    if day is not None:
        day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        orders = orders.filter(
            (F.col("order_time") >= F.lit(lo.isoformat(" ")).cast("timestamp_ntz"))
            & (F.col("order_time") < F.lit(hi.isoformat(" ")).cast("timestamp_ntz"))
        )
    customers, employees = _names(guest, employee)
    return (
        orders.join(customers, "customer_id")
        .join(employees, "employee_id")
        .select("order_id", "order_time", "customer_id", "customer_name", "employee_id", "employee_name")
        .orderBy(F.desc_nulls_last("order_time"), F.desc("order_id"))
    )


def list_payments(payment: DataFrame, guest_order: DataFrame, guest: DataFrame, method=None) -> DataFrame:
    """Payments whose order and customer exist, latest payment first. `method`, when
    given, is compared exactly."""
    if method is not None:
        payment = payment.filter(F.col("method") == F.lit(method))
    orders = guest_order.select("order_id", "order_time", "customer_id")
    customers = guest.select("customer_id", F.col("name").alias("customer_name"))
    return (
        payment.join(orders, "order_id")
        .join(customers, "customer_id")
        .select("payment_id", "order_id", "amount", "method", "order_time", "customer_id", "customer_name")
        .orderBy(F.desc("payment_id"))
    )


def _matches(search):
    if search is None or search == "":
        return F.lit(True)
    return contains_ci("name", search) | contains_ci("phone", search) | contains_ci("email", search)


def _page_args(page, limit):
    page = page or 1
    limit = limit or 20
    if limit < 0:
        raise ValueError("limit must not be negative")
    return max(1, int(page)), int(limit)


def search_customers(guest: DataFrame, search=None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of customers whose name, phone or email contains `search` (case
    ignored, null fields never match), in customer_id order."""
    page, limit = _page_args(page, limit)
    matched = guest.filter(_matches(search)).select("customer_id", "name", "phone", "email", "created_at")
    return matched.orderBy("customer_id").offset((page - 1) * limit).limit(limit)


def customer_page_info(guest: DataFrame, search=None, page: int = 1, limit: int = 20) -> DataFrame:
    """Match count of a customer search and the number of pages it fills."""
    page, limit = _page_args(page, limit)
    total = guest.filter(_matches(search)).agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
        F.col("total").cast("long"),
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages"),
    )


def list_reservations(reservation: DataFrame, guest: DataFrame, dining_table: DataFrame) -> DataFrame:
    """Bookings whose customer and table exist, with the customer's contact and the
    table's current status, latest booking time first."""
    customers = guest.select(
        "customer_id", F.col("name").alias("customer_name"), F.col("phone").alias("customer_phone")
    )
    tables = dining_table.select("table_id", "capacity", F.col("status").alias("table_status"))
    return (
        reservation.join(customers, "customer_id")
        .join(tables, "table_id")
        .select("reservation_id", "reservation_time", "customer_id", "customer_name", "customer_phone",
                "table_id", "capacity", "table_status")
        .orderBy(F.desc("reservation_time"), F.asc("reservation_id"))
    )


def list_tables(dining_table: DataFrame, branch: DataFrame) -> DataFrame:
    """Dining tables whose branch exists, by branch then table."""
    branches = branch.select("branch_id", F.col("name").alias("branch_name"))
    return (
        dining_table.join(branches, "branch_id")
        .select("table_id", "capacity", "status", "branch_id", "branch_name")
        .orderBy("branch_id", "table_id")
    )


def list_inventory(ingredient: DataFrame) -> DataFrame:
    """Ingredients with a stock record and their supplier contact, by name."""
    return (
        ingredient.filter(F.col("stock_quantity").isNotNull())
        .select("ingredient_id", F.col("name").alias("ingredient_name"),
                F.col("stock_quantity").alias("quantity"), "supplier_id", "supplier_name", "supplier_phone")
        .orderBy(sort_key("ingredient_name"), "ingredient_id")
    )


def low_stock(ingredient: DataFrame, threshold: int = 10) -> DataFrame:
    """Ingredients whose stock is at or below `threshold` (zero and negative stock
    included, no stock record excluded), lowest first, with supplier contact."""
    return (
        ingredient.filter(F.col("stock_quantity") <= F.lit(threshold))
        .select("ingredient_id", F.col("name").alias("ingredient_name"),
                F.col("stock_quantity").alias("quantity"), "supplier_name", "supplier_phone")
        .orderBy("quantity", "ingredient_id")
    )


def list_dishes(menu_dish: DataFrame) -> DataFrame:
    """Every dish with its category and menu, by category name then dish name."""
    return menu_dish.select(
        "dish_id", "dish_name", "price", "category_id", "category_name", "menu_id", "menu_name"
    ).orderBy(sort_key("category_name"), sort_key("dish_name"), "dish_id")


def list_categories(menu_dish: DataFrame) -> DataFrame:
    """Every category with its menu, named as on the category's lowest dish_id row."""
    first = menu_dish.groupBy("category_id").agg(
        F.min(F.struct("dish_id", "category_name", "menu_id", "menu_name")).alias("row")
    )
    return first.select(
        "category_id", "row.category_name", "row.menu_id", "row.menu_name"
    ).orderBy(sort_key("menu_name"), sort_key("category_name"), "category_id")


def list_shifts(shift: DataFrame, employee: DataFrame, branch: DataFrame, employee_id=None) -> DataFrame:
    """The roster with employee, role and branch, latest start first; optionally one
    employee's shifts. Times are as stored."""
    if employee_id is not None:
        shift = shift.filter(F.col("employee_id") == F.lit(employee_id))
    staff = employee.select("employee_id", F.col("name").alias("employee_name"), "role_name", "branch_id")
    branches = branch.select("branch_id", F.col("name").alias("branch_name"))
    return (
        shift.join(staff, "employee_id")
        .join(branches, "branch_id")
        .select("shift_id", "start_time", "end_time", "employee_id", "employee_name", "role_name", "branch_name")
        .orderBy(F.desc("start_time"), F.asc("shift_id"))
    )


def orders_after(guest_order: DataFrame, instant) -> DataFrame:
    """Orders placed strictly after `instant`."""
    instant = instant if isinstance(instant, dt.datetime) else dt.datetime.fromisoformat(str(instant))
    return guest_order.filter(F.col("order_time") > F.lit(instant.isoformat(" ")).cast("timestamp_ntz"))


def dishes_by_prefix(menu_dish: DataFrame, prefix: str) -> DataFrame:
    """Dishes whose name starts with `prefix`, ignoring case."""
    return menu_dish.filter(starts_with_ci("dish_name", prefix))


def customers_by_phone(guest: DataFrame, phones: DataFrame) -> DataFrame:
    """Stored customers whose phone equals one of `phones` (column `phone`), trailing
    spaces ignored and other characters exact. Each customer appears once."""
    wanted = phones.select(F.rtrim("phone").alias("_phone")).filter(
        F.col("_phone").isNotNull() & (F.col("_phone") != "")
    ).distinct()
    stored = guest.withColumn("_phone", F.rtrim("phone")).filter(F.col("_phone") != "")
    return stored.join(wanted, "_phone", "left_semi").drop("_phone")


def employees_by_name(employee: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Resolve folded names to one employee each: the lowest employee_id among the
    employees with that folded name. `names` (column `name`) limits the lookup."""
    staff = employee.withColumn("name_key", fold("name"))
    if names is not None:
        staff = staff.join(names.select(fold("name").alias("name_key")).distinct(), "name_key", "left_semi")
    first = staff.groupBy("name_key").agg(
        F.min(F.struct("employee_id", "name", "role_name", "role_id", "branch_id")).alias("e")
    )
    return first.select("name_key", "e.employee_id", "e.name", "e.role_name", "e.role_id", "e.branch_id")


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str, columns) -> DataFrame:
    """Bulk existence check: one row per distinct key with found and the row's
    `columns` (null when not found). `keys` has one column named `key`."""
    distinct_keys = keys.select("key").filter(F.col("key").isNotNull()).distinct()
    rows = table.select(F.col(key).alias("key"), *columns, F.lit(True).alias("_found"))
    return distinct_keys.join(rows, "key", "left").select(
        "key", F.coalesce("_found", F.lit(False)).alias("found"), *columns
    )


def payment_detail(payment: DataFrame, guest_order: DataFrame, guest: DataFrame, employee: DataFrame,
                   ids: DataFrame | None = None) -> DataFrame:
    """Flat receipt per payment whose order, customer and employee exist. With `ids` (payment_id), only those payments."""
    payment = only(payment, ids, "payment_id")
    orders = guest_order.select("order_id", "order_time", "customer_id", "employee_id")
    customers = guest.select("customer_id", F.col("name").alias("customer_name"), "phone", "email")
    employees = employee.select("employee_id", F.col("name").alias("employee_name"))
    return (
        payment.join(orders, "order_id")
        .join(customers, "customer_id")
        .join(employees, "employee_id")
        .select("payment_id", "amount", "method", "order_id", "order_time", "customer_id",
                "customer_name", "phone", "email", "employee_name")
    )


def shift_conflicts(proposed: DataFrame, shift: DataFrame) -> DataFrame:
    """Every stored shift of the same employee overlapping a proposed shift
    (columns seq, employee_id, start_time, end_time). Touching shifts do not overlap."""
    stored = shift.select(
        "employee_id", "shift_id", F.col("start_time").alias("s_start"), F.col("end_time").alias("s_end")
    )
    wanted = proposed.select(
        "seq", "employee_id", F.col("start_time").alias("p_start"), F.col("end_time").alias("p_end")
    )
    pairs = overlap_join(wanted, stored, "employee_id", "p_start", "p_end", "s_start", "s_end")
    return pairs.select(
        "seq", "shift_id", F.col("s_start").alias("start_time"), F.col("s_end").alias("end_time")
    )


def overlapping_stored_shifts(shift: DataFrame) -> DataFrame:
    """Every pair of stored shifts of one employee whose times overlap."""
    a = shift.select("employee_id", F.col("shift_id").alias("shift_id_a"),
                     F.col("start_time").alias("a_start"), F.col("end_time").alias("a_end"))
    b = shift.select("employee_id", F.col("shift_id").alias("shift_id_b"),
                     F.col("start_time").alias("b_start"), F.col("end_time").alias("b_end"))
    pairs = overlap_join(a, b, "employee_id", "a_start", "a_end", "b_start", "b_end")
    return pairs.filter(F.col("shift_id_a") < F.col("shift_id_b")).select(
        "employee_id", "shift_id_a", "shift_id_b"
    ).dropDuplicates(["shift_id_a", "shift_id_b"])


def ingredient_demand(order_item: DataFrame, menu_dish: DataFrame, ingredient: DataFrame,
                      ids: DataFrame | None = None) -> DataFrame:
    """Order lines expanded through recipes: one row per line and ingredient, needing
    the line's quantity (one unit per portion). With `ids` (order_id), only those orders."""
    order_item = only(order_item, ids, "order_id")
    lines = distinct_lines(order_item, by_order=True).filter(F.col("quantity") >= 1)
    names = ingredient.select("ingredient_id", F.col("name").alias("ingredient_name"))
    return (
        lines.join(recipe_bridge(menu_dish, ingredient), "dish_id")
        .join(names, "ingredient_id")
        .select("order_id", "order_item_id", "ingredient_id", "ingredient_name",
                F.col("quantity").alias("needed"))
    )


def reservation_clashes(reservation: DataFrame) -> DataFrame:
    """Tables booked more than once for the same time."""
    return (
        reservation.groupBy("table_id", "reservation_time")
        .agg(F.count(F.lit(1)).alias("bookings"), F.min("reservation_id").alias("first_reservation_id"))
        .filter(F.col("bookings") > 1)
    )
