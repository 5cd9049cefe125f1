"""Reports for planning ahead: menus, rosters and purchases."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.operators.common import distinct_lines
from brigade.operators.listings import ingredient_demand
from brigade.runtime import materialize

HISTORY_WEEKS = 52   # over which an ingredient's share and the course of a week are taken
RECENT_WEEKS = 8     # over which the chain's level is taken


def dishes_ordered_together(order_item: DataFrame, menu_dish: DataFrame) -> DataFrame:
    """Pairs of dishes that share an order, with the orders of both and of each, and their lift.

    Each order's dishes are gathered once; its pairs are counted before they are shuffled, and
    there are at most as many different ones as pairs of dishes on the menus. A lift above 1 means more often than by chance.
    """
    lines = order_item.filter(F.col("quantity") >= 1).join(menu_dish.select("dish_id"), "dish_id", "left_semi")
    baskets = materialize(lines.groupBy("order_id").agg(F.sort_array(F.collect_set("dish_id")).alias("dishes")))
    alone = baskets.select(F.explode("dishes").alias("dish")).groupBy("dish").count()
    pairs = F.flatten(F.transform("dishes", lambda a, n: F.transform(
        F.slice("dishes", n + 2, F.size("dishes")), lambda b: F.struct(a.alias("dish_a"), b.alias("dish_b")))))
    together = baskets.select(F.inline(pairs)).groupBy("dish_a", "dish_b").agg(F.count("*").alias("orders_together"))
    lift = F.col("orders_together").cast("double") * baskets.count() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (together.join(alone.toDF("dish_a", "orders_a"), "dish_a").join(alone.toDF("dish_b", "orders_b"), "dish_b")
            .select("dish_a", "dish_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def _hour(time: F.Column) -> F.Column:
    """The start of a time's clock hour, whatever the session's time zone."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(time))


def staffing_by_hour(guest_order: DataFrame, employee: DataFrame, shift: DataFrame) -> DataFrame:
    """Orders taken and waiters on shift, for each branch and clock hour that has either.

    An order belongs to its employee's branch. A waiter counts once in every hour that a shift of
    theirs reaches into; a shift that ends on the hour does not reach into it.
    """
    orders = guest_order.filter(F.col("order_time").isNotNull()).join(employee.select("employee_id", "branch_id"), "employee_id").groupBy(
        "branch_id", _hour(F.col("order_time")).alias("hour")).agg(F.count("*").alias("orders"), F.lit(0).cast("long").alias("waiters"))
    waiters = employee.filter(F.col("role_name") == "Waiter").select("employee_id", "branch_id")
    last = _hour(F.col("end_time") - F.expr("interval 1 microsecond"))
    hours = F.explode(F.sequence(_hour(F.col("start_time")), last, F.expr("interval 1 hour")))
    on_shift = (shift.filter(F.col("end_time") > F.col("start_time")).join(waiters, "employee_id")
                .select("employee_id", "branch_id", hours.alias("hour")).distinct()
                .groupBy("branch_id", "hour").agg(F.lit(0).cast("long").alias("orders"), F.count("*").alias("waiters")))
    return orders.unionByName(on_shift).groupBy("branch_id", "hour").agg(F.sum("orders").alias("orders"), F.sum("waiters").alias("waiters"))


def units_used(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame, ingredient: DataFrame) -> DataFrame:
    """Units of each ingredient used on each day with any: ingredient_id, day, units."""
    days = guest_order.filter(F.col("order_time").isNotNull()).select("order_id", F.to_date("order_time").alias("day"))
    # combined by order first, as the days come by a join on the order
    needs = ingredient_demand(order_item, menu_dish, ingredient).groupBy("order_id", "ingredient_id").agg(F.sum("needed").alias("units"))
    return needs.join(days, "order_id").groupBy("ingredient_id", "day").agg(F.sum("units").cast("double").alias("units"))


def forecast_ingredient_demand(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame, ingredient: DataFrame,
                               first_day: dt.date, days: int = 28) -> DataFrame:
    """Units of each ingredient that will be needed on each of `days` days: ingredient_id, day, units_forecast.

    Only orders placed before `first_day` count. What one ingredient needs on one weekday is too
    little to average, so the forecast is a product: the ingredient's mean over a year, the
    weekday's part in all units of that year, and how the last weeks compare with the year. With less history,
    the whole weeks that there are count. An ingredient never used gets 0.
    """
    before = guest_order.filter(F.col("order_time") < F.lit(first_day).cast("timestamp_ntz"))
    used = materialize(units_used(before, order_item, menu_dish, ingredient))
    earliest = used.agg(F.min("day")).first()[0] or first_day
    weeks = min(max((first_day - earliest).days // 7, 1), HISTORY_WEEKS)
    recent = min(weeks, RECENT_WEEKS)
    used = used.filter(F.col("day") >= F.lit(first_day - dt.timedelta(weeks=weeks)))

    share = used.groupBy("ingredient_id").agg((F.sum("units") / (7 * weeks)).alias("mean"))
    year, lately = used.agg(F.sum("units"), F.sum(F.when(F.col("day") >= F.lit(first_day - dt.timedelta(weeks=recent)), F.col("units")))).first()
    level = ((lately or 0) / recent) / (year / weeks) if year else 0.0
    course = used.groupBy(F.weekday("day").alias("weekday")).agg((F.sum("units") * 7 / F.lit(year or 1.0)).alias("part"))
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))).alias("day")
    rows = ingredient.select("ingredient_id", ahead).withColumn("weekday", F.weekday("day"))
    return rows.join(share, "ingredient_id", "left").join(course, "weekday", "left").select(
        "ingredient_id", "day", F.coalesce(F.col("mean") * F.col("part") * level, F.lit(0.0)).alias("units_forecast"))
