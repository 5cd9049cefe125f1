"""Listing, search and lookup jobs over a table folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators import listings as L
from brigade.operators.requests import parse_requests
from brigade.functions.requests import BODY, body_is_object, extract_fields, parse_body, text_value
from brigade.sources.tables import read_table


def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def list_orders(spark: SparkSession, location: str, customer_id=None, day=None) -> DataFrame:
    """Orders with customer and employee names, newest first."""
    return L.list_orders(*_t(spark, location, "guest_order", "guest", "employee"), customer_id, day)


def list_orders_for_customer_day(spark: SparkSession, location: str, customer_id=1, day="2025-06-14") -> DataFrame:
    """One customer's orders on one day (by default the walk-in guest on a busy Saturday)."""
    return list_orders(spark, location, customer_id, day)


def list_payments(spark: SparkSession, location: str, method=None) -> DataFrame:
    """Payments with order time and customer, latest first."""
    return L.list_payments(*_t(spark, location, "payment", "guest_order", "guest"), method)


def list_payments_by_method(spark: SparkSession, location: str, method="Cash") -> DataFrame:
    """Payments of one method, compared exactly."""
    return list_payments(spark, location, method)


def search_customers(spark: SparkSession, location: str, search="ka", page=3, limit=20) -> DataFrame:
    """One page of a customer search."""
    return L.search_customers(*_t(spark, location, "guest"), search, page, limit)


def customer_page_info(spark: SparkSession, location: str, search="ka", page=3, limit=20) -> DataFrame:
    """Match count and page count of a customer search."""
    return L.customer_page_info(*_t(spark, location, "guest"), search, page, limit)


def list_reservations(spark: SparkSession, location: str) -> DataFrame:
    """Bookings with customer contact and table status."""
    return L.list_reservations(*_t(spark, location, "reservation", "guest", "dining_table"))


def list_tables(spark: SparkSession, location: str) -> DataFrame:
    """Dining tables by branch."""
    return L.list_tables(*_t(spark, location, "dining_table", "branch"))


def list_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Stock records with supplier contact."""
    return L.list_inventory(*_t(spark, location, "ingredient"))


def low_stock(spark: SparkSession, location: str, threshold: int = 10) -> DataFrame:
    """Ingredients at or below the reorder threshold."""
    return L.low_stock(*_t(spark, location, "ingredient"), threshold)


def list_dishes(spark: SparkSession, location: str) -> DataFrame:
    """Every dish with category and menu."""
    return L.list_dishes(*_t(spark, location, "menu_dish"))


def list_categories(spark: SparkSession, location: str) -> DataFrame:
    """Every category with its menu."""
    return L.list_categories(*_t(spark, location, "menu_dish"))


def list_shifts(spark: SparkSession, location: str, employee_id=None) -> DataFrame:
    """The roster with employee, role and branch."""
    return L.list_shifts(*_t(spark, location, "shift", "employee", "branch"), employee_id)


def list_shifts_for_employee(spark: SparkSession, location: str, employee_id=7) -> DataFrame:
    """One employee's shifts."""
    return list_shifts(spark, location, employee_id)


def orders_after(spark: SparkSession, location: str, instant="2025-12-01 00:00:00") -> DataFrame:
    """Orders placed strictly after an instant."""
    return L.orders_after(*_t(spark, location, "guest_order"), instant)


def dishes_by_prefix(spark: SparkSession, location: str, prefix="cr") -> DataFrame:
    """Dishes whose name starts with a prefix."""
    return L.dishes_by_prefix(*_t(spark, location, "menu_dish"), prefix)


def signup_phones(write_request: DataFrame) -> DataFrame:
    """Phones given in customer sign-up requests: non-empty texts of JSON-object bodies."""
    bodies = write_request.filter(F.col("kind") == "create_customer").withColumn(BODY, parse_body("body"))
    bodies = extract_fields(bodies.filter(body_is_object()), ["phone"])
    return bodies.select(text_value("phone").alias("phone")).filter(
        F.col("phone").isNotNull() & (F.col("phone") != "")
    )


def customers_by_phone(spark: SparkSession, location: str) -> DataFrame:
    """Stored customers holding a phone that a sign-up request gives."""
    guest, write_request = _t(spark, location, "guest", "write_request")
    return L.customers_by_phone(guest, signup_phones(write_request))


def employees_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Each folded employee name resolved to one employee."""
    return L.employees_by_name(*_t(spark, location, "employee"))


def customer_keys_in_orders(spark: SparkSession, location: str) -> DataFrame:
    """Whether each customer id referenced by an order exists."""
    guest_order, guest = _t(spark, location, "guest_order", "guest")
    keys = guest_order.select(F.col("customer_id").alias("key"))
    return L.lookup_by_key(keys, guest, "customer_id", ["name"])


def dish_keys_in_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Whether each dish id on an order line exists, with name and price."""
    order_item, menu_dish = _t(spark, location, "order_item", "menu_dish")
    keys = order_item.select(F.col("dish_id").alias("key"))
    return L.lookup_by_key(keys, menu_dish, "dish_id", ["dish_name", "price"])


def payment_detail(spark: SparkSession, location: str) -> DataFrame:
    """Flat receipt for every payment."""
    return L.payment_detail(*_t(spark, location, "payment", "guest_order", "guest", "employee"))


def proposed_shifts(write_request: DataFrame) -> DataFrame:
    """Valid create_shift requests as proposed shifts (times in UTC)."""
    parsed = parse_requests(write_request)
    valid = parsed.filter((F.col("kind") == "create_shift") & (F.size("errors") == 0))
    return valid.select("seq", "employee_id", "start_time", "end_time")


def shift_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Stored shifts overlapping each proposed shift of the request log."""
    write_request, shift = _t(spark, location, "write_request", "shift")
    return L.shift_conflicts(proposed_shifts(write_request), shift)


def overlapping_stored_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of overlapping stored shifts of one employee."""
    return L.overlapping_stored_shifts(*_t(spark, location, "shift"))


def ingredient_demand(spark: SparkSession, location: str) -> DataFrame:
    """Order lines expanded through recipes into ingredient units."""
    return L.ingredient_demand(*_t(spark, location, "order_item", "menu_dish", "ingredient"))


def reservation_clashes(spark: SparkSession, location: str) -> DataFrame:
    """Tables booked more than once for the same time."""
    return L.reservation_clashes(*_t(spark, location, "reservation"))


# DuckDB statements of the same results over views named like the tables; tests
# compare each job with its statement.

LIST_ORDERS_SQL = """
SELECT o.order_id, o.order_time, o.customer_id, g.name AS customer_name, o.employee_id, e.name AS employee_name
FROM guest_order o JOIN guest g USING (customer_id) JOIN employee e USING (employee_id)
"""

LIST_ORDERS_FOR_CUSTOMER_DAY_SQL = LIST_ORDERS_SQL + """
WHERE o.customer_id = 1 AND o.order_time >= TIMESTAMP '2025-06-14' AND o.order_time < TIMESTAMP '2025-06-15'
"""

LIST_PAYMENTS_SQL = """
SELECT p.payment_id, p.order_id, p.amount, p.method, o.order_time, o.customer_id, g.name AS customer_name
FROM payment p JOIN guest_order o USING (order_id) JOIN guest g ON g.customer_id = o.customer_id
"""

LIST_PAYMENTS_BY_METHOD_SQL = LIST_PAYMENTS_SQL + " WHERE p.method = 'Cash'"

SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, name, phone, email, created_at FROM guest
WHERE contains(lower(name), 'ka') OR contains(lower(phone), 'ka') OR contains(lower(email), 'ka')
ORDER BY customer_id LIMIT 20 OFFSET 40
"""

CUSTOMER_PAGE_INFO_SQL = """
SELECT 3 AS page, 20 AS "limit", count(*)::BIGINT AS total, ceil(count(*) / 20.0)::BIGINT AS pages FROM guest
WHERE contains(lower(name), 'ka') OR contains(lower(phone), 'ka') OR contains(lower(email), 'ka')
"""

LIST_RESERVATIONS_SQL = """
SELECT r.reservation_id, r.reservation_time, r.customer_id, g.name AS customer_name, g.phone AS customer_phone,
       r.table_id, t.capacity, t.status AS table_status
FROM reservation r JOIN guest g USING (customer_id) JOIN dining_table t USING (table_id)
"""

LIST_TABLES_SQL = """
SELECT t.table_id, t.capacity, t.status, t.branch_id, b.name AS branch_name
FROM dining_table t JOIN branch b USING (branch_id)
"""

LIST_INVENTORY_SQL = """
SELECT ingredient_id, name AS ingredient_name, stock_quantity AS quantity, supplier_id, supplier_name, supplier_phone
FROM ingredient WHERE stock_quantity IS NOT NULL
"""

LOW_STOCK_SQL = """
SELECT ingredient_id, name AS ingredient_name, stock_quantity AS quantity, supplier_name, supplier_phone
FROM ingredient WHERE stock_quantity <= 10
"""

LIST_DISHES_SQL = """
SELECT dish_id, dish_name, price, category_id, category_name, menu_id, menu_name FROM menu_dish
"""

LIST_CATEGORIES_SQL = """
SELECT category_id, arg_min(category_name, dish_id) AS category_name, arg_min(menu_id, dish_id) AS menu_id,
       arg_min(menu_name, dish_id) AS menu_name
FROM menu_dish GROUP BY category_id
"""

LIST_SHIFTS_SQL = """
SELECT s.shift_id, s.start_time, s.end_time, s.employee_id, e.name AS employee_name, e.role_name,
       b.name AS branch_name
FROM shift s JOIN employee e USING (employee_id) JOIN branch b ON b.branch_id = e.branch_id
"""

LIST_SHIFTS_FOR_EMPLOYEE_SQL = LIST_SHIFTS_SQL + " WHERE s.employee_id = 7"

ORDERS_AFTER_SQL = "SELECT * FROM guest_order WHERE order_time > TIMESTAMP '2025-12-01 00:00:00'"

DISHES_BY_PREFIX_SQL = "SELECT * FROM menu_dish WHERE starts_with(lower(dish_name), 'cr')"

EMPLOYEES_BY_NAME_SQL = """
SELECT lower(rtrim(name)) AS name_key, min(employee_id) AS employee_id, arg_min(name, employee_id) AS name,
       arg_min(role_name, employee_id) AS role_name, arg_min(role_id, employee_id) AS role_id,
       arg_min(branch_id, employee_id) AS branch_id
FROM employee GROUP BY lower(rtrim(name))
"""

CUSTOMER_KEYS_IN_ORDERS_SQL = """
SELECT k.key, g.customer_id IS NOT NULL AS found, g.name
FROM (SELECT DISTINCT customer_id AS key FROM guest_order) k LEFT JOIN guest g ON g.customer_id = k.key
"""

DISH_KEYS_IN_ORDER_LINES_SQL = """
SELECT k.key, d.dish_id IS NOT NULL AS found, d.dish_name, d.price
FROM (SELECT DISTINCT dish_id AS key FROM order_item) k LEFT JOIN menu_dish d ON d.dish_id = k.key
"""

PAYMENT_DETAIL_SQL = """
SELECT p.payment_id, p.amount, p.method, p.order_id, o.order_time, o.customer_id, g.name AS customer_name,
       g.phone, g.email, e.name AS employee_name
FROM payment p JOIN guest_order o USING (order_id) JOIN guest g ON g.customer_id = o.customer_id
JOIN employee e ON e.employee_id = o.employee_id
"""

OVERLAPPING_STORED_SHIFTS_SQL = """
SELECT a.employee_id, a.shift_id AS shift_id_a, b.shift_id AS shift_id_b
FROM shift a JOIN shift b ON a.employee_id = b.employee_id AND a.shift_id < b.shift_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
"""

INGREDIENT_DEMAND_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_item WHERE quantity >= 1),
bridge AS (SELECT DISTINCT dish_id, unnest(ingredient_ids) AS ingredient_id FROM menu_dish)
SELECT l.order_id, l.order_item_id, b.ingredient_id, i.name AS ingredient_name, l.quantity AS needed
FROM lines l JOIN menu_dish d USING (dish_id) JOIN bridge b ON b.dish_id = l.dish_id
JOIN ingredient i ON i.ingredient_id = b.ingredient_id
"""

RESERVATION_CLASHES_SQL = """
SELECT table_id, reservation_time, count(*)::BIGINT AS bookings, min(reservation_id) AS first_reservation_id
FROM reservation GROUP BY table_id, reservation_time HAVING count(*) > 1
"""

CUSTOMERS_BY_PHONE_SQL = """
WITH asked AS (
  SELECT DISTINCT rtrim(json_extract_string(body, '$.phone')) AS phone FROM write_request
  WHERE kind = 'create_customer' AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(body::JSON, '$.phone') = 'VARCHAR' AND json_extract_string(body, '$.phone') <> '')
SELECT g.* FROM guest g WHERE rtrim(g.phone) <> '' AND rtrim(g.phone) IN (SELECT phone FROM asked)
"""
