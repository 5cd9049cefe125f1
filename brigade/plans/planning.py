"""Planning reports over a table folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from brigade.operators import bookings, loyalty
from brigade.operators import planning as P
from brigade.runtime import new_run_folder
from brigade.sources.sinks import write_table
from brigade.sources.tables import read_table

FIRST_DAY = dt.date(2025, 12, 1)


def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def dishes_ordered_together(spark: SparkSession, location: str) -> DataFrame:
    """Which dishes guests order together, and how much more often than by chance."""
    return P.dishes_ordered_together(*_t(spark, location, "order_item", "menu_dish"))


def staffing_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Orders taken against waiters on shift, by branch and hour."""
    return P.staffing_by_hour(*_t(spark, location, "guest_order", "employee", "shift"))


def forecast_ingredient_demand(spark: SparkSession, location: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Units of each ingredient needed on each of the 28 days from `first_day`."""
    return P.forecast_ingredient_demand(*_t(spark, location, "guest_order", "order_item", "menu_dish", "ingredient"), first_day)


def predict_returning_customers(spark: SparkSession, location: str, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """How likely each customer is to order within 30 days from `first_day`, for choosing whom to invite back."""
    return loyalty.predict_returning_customers(*_t(spark, location, "guest", "guest_order"), first_day)


def resolve_double_bookings(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write reservation, with bookings moved off tables booked twice, to `target`; return the bookings that had to move."""
    moves, reservation = bookings.resolve_double_bookings(*_t(spark, location, "reservation", "dining_table"))
    write_table(reservation, f"{target or new_run_folder(spark, 'resolved_bookings')}/reservation")
    return moves.select("reservation_id", "reservation_time", "table_id", "new_table_id")


# DuckDB statements of the same results over views named like the tables.

DISHES_ORDERED_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, dish_id FROM order_item WHERE quantity >= 1 AND dish_id IN (SELECT dish_id FROM menu_dish)),
n AS (SELECT dish_id, count(*) AS orders FROM b GROUP BY dish_id)
SELECT x.dish_id AS dish_a, y.dish_id AS dish_b, count(*) AS orders_together, any_value(p.orders) AS orders_a, any_value(q.orders) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.orders)::DOUBLE * any_value(q.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.dish_id < y.dish_id JOIN n p ON p.dish_id = x.dish_id JOIN n q ON q.dish_id = y.dish_id
GROUP BY x.dish_id, y.dish_id
"""

STAFFING_BY_HOUR_SQL = """
WITH o AS (SELECT branch_id, date_trunc('hour', order_time) AS hour, count(*) AS orders
  FROM guest_order JOIN employee USING (employee_id) WHERE order_time IS NOT NULL GROUP BY ALL),
s AS (SELECT branch_id, employee_id, start_time, end_time,
    unnest(generate_series(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour
  FROM shift JOIN employee USING (employee_id) WHERE role_name = 'Waiter' AND end_time > start_time),
w AS (SELECT branch_id, hour, count(DISTINCT employee_id) AS waiters FROM s WHERE end_time > hour GROUP BY ALL)
SELECT coalesce(o.branch_id, w.branch_id) AS branch_id, coalesce(o.hour, w.hour)::TIMESTAMP AS hour,
  coalesce(orders, 0) AS orders, coalesce(waiters, 0) AS waiters
FROM o FULL JOIN w ON o.branch_id = w.branch_id AND o.hour = w.hour
"""
