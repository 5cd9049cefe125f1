"""Report jobs over a table folder."""

from pyspark.sql import DataFrame, SparkSession

from brigade.operators import reports as R
from brigade.sources.tables import read_table

# The standard reporting quarter and the span the data covers.
QUARTER_START, QUARTER_END = "2025-01-01", "2025-03-31"
SPAN_START, SPAN_END = "2024-01-01", "2025-12-31"


def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def sales_summary(spark: SparkSession, location: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Orders placed in the period and the payments recorded against them."""
    return R.sales_summary(*_t(spark, location, "guest_order", "payment"), start, end)


def sales_by_method(spark: SparkSession, location: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """The period's payments per method, highest revenue first."""
    return R.sales_by_method(*_t(spark, location, "guest_order", "payment"), start, end)


def sales_report(spark: SparkSession, location: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Summary and method breakdown of the period as one document."""
    return R.sales_report(*_t(spark, location, "guest_order", "payment"), start, end)


def daily_sales_summary(spark: SparkSession, location: str, first_day=SPAN_START, last_day=SPAN_END) -> DataFrame:
    """The sales summary of every day of the span."""
    return R.daily_sales_summary(*_t(spark, location, "guest_order", "payment"), first_day, last_day)


def popular_dishes(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """The most ordered dishes with revenue at current prices."""
    return R.popular_dishes(*_t(spark, location, "order_item", "menu_dish"), top)


def popular_dishes_by_branch(spark: SparkSession, location: str, top: int = 3) -> DataFrame:
    """Each branch's most ordered dishes."""
    return R.popular_dishes_by_branch(*_t(spark, location, "order_item", "menu_dish"), top)


def inventory_usage(spark: SparkSession, location: str) -> DataFrame:
    """Ingredient units used by all ordered portions, beside current stock."""
    return R.inventory_usage(*_t(spark, location, "order_item", "menu_dish", "ingredient"))


def order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Each order's value at current prices with its customer's name."""
    return R.order_summary(*_t(spark, location, "guest_order", "order_item", "menu_dish", "guest"))


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Amount due for every order."""
    return R.order_totals(*_t(spark, location, "guest_order", "order_item", "menu_dish"))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Paid amounts against current totals, with payment counts."""
    return R.payment_reconciliation(*_t(spark, location, "guest_order", "order_item", "menu_dish", "payment"))


def unpaid_orders(spark: SparkSession, location: str) -> DataFrame:
    """Orders with something due and no payment."""
    return R.unpaid_orders(*_t(spark, location, "guest_order", "order_item", "menu_dish", "payment"))


def branch_sales(spark: SparkSession, location: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Orders and payment revenue per branch for the period."""
    return R.branch_sales(*_t(spark, location, "guest_order", "payment", "employee", "branch"), start, end)


def supplier_reorder_list(spark: SparkSession, location: str, threshold: int = 10, days: int = 30) -> DataFrame:
    """Low-stock ingredients by supplier with their recent use."""
    return R.supplier_reorder_list(
        *_t(spark, location, "guest_order", "order_item", "menu_dish", "ingredient"), threshold, days)


def table_bookings_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Bookings per branch and day against the tables each branch has."""
    return R.table_bookings_by_day(*_t(spark, location, "reservation", "dining_table"))


def approx_daily_customers(spark: SparkSession, location: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct customers per day."""
    return R.approx_daily_customers(*_t(spark, location, "guest_order"), log_size)


def dish_income(spark: SparkSession, location: str) -> DataFrame:
    """What guests really paid, split among the dishes they ordered, by month."""
    return R.dish_income(*_t(spark, location, "guest_order", "order_item", "menu_dish", "payment"))


# DuckDB statements of the same results over views named like the tables; tests
# compare each job with its statement.

BRANCH_SALES_SQL = """
WITH o AS (SELECT g.order_id, e.branch_id FROM guest_order g JOIN employee e USING (employee_id)
           WHERE g.order_time >= TIMESTAMP '2025-01-01' AND g.order_time < TIMESTAMP '2025-04-01'),
c AS (SELECT branch_id, count(DISTINCT order_id) AS n FROM o GROUP BY branch_id),
r AS (SELECT o.branch_id, sum(p.amount) AS rev FROM payment p JOIN (SELECT DISTINCT order_id, branch_id FROM o) o
      USING (order_id) GROUP BY o.branch_id)
SELECT b.branch_id, b.name AS branch_name, coalesce(c.n, 0)::BIGINT AS total_orders,
       coalesce(r.rev, 0)::DECIMAL(20,2) AS total_revenue
FROM branch b LEFT JOIN c USING (branch_id) LEFT JOIN r USING (branch_id)
"""

SUPPLIER_REORDER_LIST_SQL = """
WITH recent AS (SELECT order_id FROM guest_order
                WHERE order_time > (SELECT max(order_time) FROM guest_order) - INTERVAL 30 DAY),
lines AS (SELECT oi.dish_id, oi.quantity FROM (SELECT DISTINCT * FROM order_item) oi JOIN menu_dish d USING (dish_id)
          WHERE oi.quantity >= 1 AND oi.order_id IN (SELECT order_id FROM recent)),
bridge AS (SELECT DISTINCT dish_id, unnest(ingredient_ids) AS ingredient_id FROM menu_dish),
used AS (SELECT b.ingredient_id, sum(l.quantity) AS units FROM lines l JOIN bridge b USING (dish_id)
         GROUP BY b.ingredient_id)
SELECT i.supplier_id, i.supplier_name, i.supplier_phone, i.ingredient_id, i.name AS ingredient_name,
       i.stock_quantity AS quantity, coalesce(u.units, 0)::BIGINT AS units_used_recently
FROM ingredient i LEFT JOIN used u USING (ingredient_id) WHERE i.stock_quantity <= 10
"""

TABLE_BOOKINGS_BY_DAY_SQL = """
WITH t AS (SELECT table_id, branch_id FROM dining_table),
n AS (SELECT branch_id, count(DISTINCT table_id) AS tables FROM t GROUP BY branch_id),
b AS (SELECT t.branch_id, CAST(r.reservation_time AS DATE) AS day, count(*) AS bookings,
             count(DISTINCT r.table_id) AS tables_booked
      FROM reservation r JOIN t USING (table_id) GROUP BY ALL)
SELECT b.branch_id, b.day, b.bookings::BIGINT AS bookings, b.tables_booked::BIGINT AS tables_booked,
       n.tables::BIGINT AS tables
FROM b JOIN n USING (branch_id)
"""

LINES_SQL = """
  lines AS (
    SELECT oi.order_item_id, oi.order_id, oi.dish_id, oi.quantity, d.price
    FROM (SELECT DISTINCT * FROM order_item) oi JOIN menu_dish d USING (dish_id)
    WHERE oi.quantity >= 1)"""

SALES_SUMMARY_SQL = """
WITH o AS (SELECT order_id FROM guest_order
           WHERE order_time >= TIMESTAMP '2025-01-01' AND order_time < TIMESTAMP '2025-04-01')
SELECT (SELECT count(DISTINCT order_id) FROM o)::BIGINT AS total_orders,
       coalesce((SELECT sum(amount) FROM payment WHERE order_id IN (SELECT order_id FROM o)), 0)::DECIMAL(20,2)
         AS total_revenue
"""

SALES_BY_METHOD_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM guest_order
           WHERE order_time >= TIMESTAMP '2025-01-01' AND order_time < TIMESTAMP '2025-04-01'),
p AS (SELECT CASE lower(trim(method)) WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card'
             WHEN 'online' THEN 'Online' END AS method, amount
      FROM payment WHERE order_id IN (SELECT order_id FROM o))
SELECT method, count(*)::BIGINT AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(20,2) AS method_revenue
FROM p GROUP BY method
"""

DAILY_SALES_SUMMARY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
o AS (SELECT order_id, CAST(order_time AS DATE) AS day FROM guest_order WHERE order_time IS NOT NULL),
c AS (SELECT day, count(DISTINCT order_id) AS n FROM o GROUP BY day),
r AS (SELECT o.day, sum(p.amount) AS rev FROM payment p JOIN (SELECT DISTINCT order_id, day FROM o) o USING (order_id)
      GROUP BY o.day)
SELECT days.day, coalesce(c.n, 0)::BIGINT AS total_orders, coalesce(r.rev, 0)::DECIMAL(20,2) AS total_revenue
FROM days LEFT JOIN c USING (day) LEFT JOIN r USING (day)
"""

POPULAR_DISHES_SQL = f"""
WITH {LINES_SQL},
t AS (SELECT dish_id, sum(quantity) AS total_ordered, sum(quantity * price) AS total_revenue
      FROM lines GROUP BY dish_id)
SELECT t.dish_id, d.dish_name, d.price, d.category_name, t.total_ordered::BIGINT AS total_ordered,
       t.total_revenue::DECIMAL(31,2) AS total_revenue
FROM t JOIN menu_dish d USING (dish_id)
ORDER BY t.total_ordered DESC, t.dish_id LIMIT 10
"""

POPULAR_DISHES_BY_BRANCH_SQL = f"""
WITH {LINES_SQL},
t AS (SELECT l.dish_id, d.branch_id, sum(l.quantity) AS total_ordered
      FROM lines l JOIN menu_dish d USING (dish_id) GROUP BY l.dish_id, d.branch_id),
r AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY total_ordered DESC, dish_id) AS rank FROM t)
SELECT branch_id, rank::INTEGER AS rank, dish_id, total_ordered::BIGINT AS total_ordered FROM r WHERE rank <= 3
"""

INVENTORY_USAGE_SQL = f"""
WITH {LINES_SQL},
bridge AS (SELECT DISTINCT dish_id, unnest(ingredient_ids) AS ingredient_id FROM menu_dish),
u AS (SELECT b.ingredient_id, sum(l.quantity) AS used FROM lines l JOIN bridge b USING (dish_id)
      GROUP BY b.ingredient_id)
SELECT i.ingredient_id, i.name AS ingredient_name, i.supplier_name, u.used::BIGINT AS estimated_units_used,
       i.stock_quantity AS current_stock
FROM u JOIN ingredient i USING (ingredient_id) WHERE i.stock_quantity IS NOT NULL
"""

ORDER_SUMMARY_SQL = f"""
WITH {LINES_SQL}
SELECT o.order_id, g.name, sum(l.quantity * l.price)::DECIMAL(31,2) AS total_amount
FROM guest_order o JOIN lines l USING (order_id) JOIN guest g USING (customer_id)
GROUP BY o.order_id, g.name
"""

ORDER_TOTALS_SQL = f"""
WITH {LINES_SQL},
v AS (SELECT order_id, sum(quantity * price) AS total FROM lines GROUP BY order_id)
SELECT o.order_id, coalesce(v.total, 0)::DECIMAL(31,2) AS total FROM guest_order o LEFT JOIN v USING (order_id)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {LINES_SQL},
v AS (SELECT order_id, sum(quantity * price) AS total FROM lines GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_count, coalesce(sum(amount), 0) AS paid FROM payment GROUP BY order_id)
SELECT o.order_id, p.payment_count::BIGINT AS payment_count, p.paid::DECIMAL(20,2) AS paid,
       coalesce(v.total, 0)::DECIMAL(31,2) AS current_total,
       (p.paid - coalesce(v.total, 0))::DECIMAL(32,2) AS difference
FROM guest_order o JOIN p USING (order_id) LEFT JOIN v USING (order_id)
"""

UNPAID_ORDERS_SQL = f"""
WITH {LINES_SQL},
v AS (SELECT order_id, sum(quantity * price) AS total FROM lines GROUP BY order_id)
SELECT o.order_id, o.order_time, o.customer_id, v.total::DECIMAL(31,2) AS total
FROM guest_order o JOIN v USING (order_id)
WHERE v.total > 0 AND o.order_id NOT IN (SELECT order_id FROM payment)
"""

DISH_INCOME_SQL = """
WITH l AS (SELECT order_id, dish_id, quantity, quantity * price AS value
  FROM (SELECT DISTINCT * FROM order_item) JOIN menu_dish USING (dish_id) WHERE quantity >= 1 AND price > 0),
p AS (SELECT order_id, coalesce(sum(amount), 0)::DOUBLE AS paid FROM payment GROUP BY order_id),
s AS (SELECT date_trunc('month', order_time)::DATE AS month, dish_id, coalesce(quantity, 0) AS portions,
    coalesce(paid * value::DOUBLE / sum(value::DOUBLE) OVER (PARTITION BY order_id), paid) AS income
  FROM guest_order JOIN p USING (order_id) LEFT JOIN l USING (order_id))
SELECT month, dish_id, sum(portions)::BIGINT AS portions, sum(income) AS income FROM s GROUP BY month, dish_id
"""
