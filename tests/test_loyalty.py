"""Customers likely to come back; the small tables are made up for the test."""

import datetime as dt

import duckdb
import pytest

from brigade.operators.loyalty import predict_returning_customers
from brigade.plans import planning
from tests.helpers import table

OUTCOME_SQL = """
SELECT customer_id, bool_or(order_time >= '2025-11-01' AND order_time < '2025-12-01') AS lately,
  bool_or(order_time >= '2025-12-01' AND order_time < '2025-12-31')::INT AS returned
FROM read_parquet('{0}/guest_order.parquet')
WHERE order_time IS NOT NULL AND customer_id IN (SELECT customer_id FROM read_parquet('{0}/guest.parquet')) GROUP BY customer_id HAVING min(order_time) < '2025-12-01'
"""


def test_estimates_beat_recent_orders_alone(spark, sf001):
    outcome = {c: (lately, y) for c, lately, y in duckdb.sql(OUTCOME_SQL.format(sf001)).fetchall()}
    found = {r["customer_id"]: r["return_probability"] for r in planning.predict_returning_customers(spark, sf001).collect()}
    assert found.keys() == outcome.keys() and all(0 <= p <= 1 for p in found.values())
    share = {}
    for group in (True, False):
        ys = [y for lately, y in outcome.values() if lately == group]
        share[group] = sum(ys) / len(ys)
    plain = sum((share[lately] - y) ** 2 for lately, y in outcome.values())
    assert sum((found[c] - y) ** 2 for c, (_, y) in outcome.items()) < 0.85 * plain


def test_later_orders_change_nothing(spark, smallest):
    guest, orders = planning._t(spark, smallest, "guest", "guest_order")
    early = orders.where("order_time < timestamp_ntz'2025-12-01 00:00:00'")
    found, again = ({r["customer_id"]: r["return_probability"] for r in predict_returning_customers(guest, o, planning.FIRST_DAY).collect()}
                    for o in (orders, early))
    assert found == pytest.approx(again, abs=1e-9)


@pytest.mark.parametrize("days_before,expected", [([], []), ([3], [0.5]), ([400], [0.0]), ([40, 3], [1.0])])
def test_little_to_learn_from(spark, days_before, expected):
    day = dt.date(2025, 6, 1)
    orders = [(n, dt.datetime(2025, 6, 1) - dt.timedelta(days=d), 1, 1) for n, d in enumerate(days_before)]
    orders += [(90, None, 1, 1), (91, dt.datetime(2025, 6, 1), 2, 1), (92, dt.datetime(2025, 1, 1), 7, 1)]
    guests = table(spark, "guest", [(n, f"Guest {n}", None, None, None) for n in (1, 2)])
    rows = predict_returning_customers(guests, table(spark, "guest_order", orders), day).collect()
    assert [r["return_probability"] for r in rows] == pytest.approx(expected, abs=0.01)
