"""Rows are made up for the test."""

import datetime as dt
import os

import duckdb

from brigade.operators.planning import forecast_ingredient_demand, staffing_by_hour
from brigade.plans import planning
from tests.conftest import data_root
from tests.helpers import money, table

USED_SQL = """
SELECT i AS ingredient_id, order_time::DATE AS day, sum(quantity) AS units
FROM (SELECT DISTINCT * FROM read_parquet('{0}/order_item.parquet') WHERE quantity >= 1)
JOIN (SELECT DISTINCT dish_id, unnest(ingredient_ids) AS i FROM read_parquet('{0}/menu_dish.parquet')) USING (dish_id)
JOIN read_parquet('{0}/guest_order.parquet') USING (order_id) GROUP BY ALL
"""


def test_shifts_reach_into_hours(spark):
    at = lambda hour, minute=0, day=1: dt.datetime(2025, 3, day, hour, minute)
    employee = table(spark, "employee", [(n, f"E{n}", money(1), 2, role, 1) for n, role in ((1, "Waiter"), (2, "Waiter"), (3, "Chef"))])
    shift = table(spark, "shift", [(1, 1, at(12), at(14)), (2, 1, at(13, 30), at(15, 1)), (3, 2, at(23, 59), at(1, 0, 2)), (4, 3, at(12), at(13)),
                                   (5, 2, at(13), at(13)), (6, 2, at(14), at(13)), (7, 9, at(12), at(13))])
    orders = table(spark, "guest_order", [(1, at(13, 59), 1, 3), (2, at(9), 1, 1), (3, None, 1, 1), (4, at(9), 1, 9)])
    found = {r["hour"]: (r["orders"], r["waiters"]) for r in staffing_by_hour(orders, employee, shift).collect()}
    assert found == {at(9): (1, 0), at(12): (0, 1), at(13): (1, 1), at(14): (0, 1), at(15): (0, 1), at(23): (0, 1), at(0, 0, 2): (0, 1)}


def test_forecast_beats_weekday_means_and_ignores_later_orders(spark):
    location = os.path.join(data_root(), "sf0.01")
    first = planning.FIRST_DAY
    used = {(i, d): float(u) for i, d, u in duckdb.sql(USED_SQL.format(location)).fetchall()}
    rows = planning.forecast_ingredient_demand(spark, location).collect()
    ids = {r["ingredient_id"] for r in rows}
    assert len(rows) == 28 * len(ids) and {r["day"] for r in rows} == {first + dt.timedelta(days=n) for n in range(28)}
    assert all(r["units_forecast"] >= 0 for r in rows)

    def plain(i, day):
        back = [day - dt.timedelta(weeks=k) for k in range(1, 13)]
        own = [used.get((i, d), 0) for d in back if first - dt.timedelta(weeks=8) <= d < first]
        return sum(own) / len(own)

    error = lambda guess: sum((used.get((r["ingredient_id"], r["day"]), 0) - guess(r)) ** 2 for r in rows)
    assert error(lambda r: r["units_forecast"]) < 0.95 * error(lambda r: plain(r["ingredient_id"], r["day"]))

    tables = planning._t(spark, location, "guest_order", "order_item", "menu_dish", "ingredient")
    early = tables[0].where("order_time < timestamp_ntz'2025-12-01 00:00:00'")
    again = forecast_ingredient_demand(early, *tables[1:], first).collect()
    key = lambda r: (r["ingredient_id"], r["day"])
    assert [(key(r), round(r["units_forecast"], 9)) for r in sorted(rows, key=key)] == [
        (key(r), round(r["units_forecast"], 9)) for r in sorted(again, key=key)]


def test_forecast_without_orders(spark):
    empty = [table(spark, name, []) for name in ("guest_order", "order_item", "menu_dish")]
    rows = forecast_ingredient_demand(*empty, table(spark, "ingredient", [(1, "Salt", 1, "A", None, 4)]), dt.date(2025, 1, 1), 3).collect()
    assert [r["units_forecast"] for r in rows] == [0.0] * 3
