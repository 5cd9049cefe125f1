"""Sales, popularity and ingredient-usage reports.

Revenue comes in two kinds: sales reports sum the stored payments, while order values
use each dish's current price. They need not agree; both stay exact decimals.
Aggregations run before joins so that a hot key (the walk-in customer, the chain-wide
signature dish) is combined map-side instead of shuffled row by row.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.operators.common import countable_lines, line_values, only, recipe_bridge, spread

MONEY_SUM = "decimal(20,2)"
VALUE_SUM = "decimal(31,2)"
PAYMENT_METHODS = ("Cash", "Card", "Online")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def orders_in_period(guest_order: DataFrame, start, end) -> DataFrame:
    """Orders with start <= order_time < end + 1 day; both bounds are whole days.

    A period that ends before it starts is an error.
    """
    if _as_date(end) < _as_date(start):
        raise ValueError(f"the period ends ({end}) before it starts ({start})")
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    return guest_order.filter(
        (F.col("order_time") >= F.lit(lo.isoformat(" ")).cast("timestamp_ntz"))
        & (F.col("order_time") < F.lit(hi.isoformat(" ")).cast("timestamp_ntz"))
    )


def sales_summary(guest_order: DataFrame, payment: DataFrame, start, end) -> DataFrame:
    """One row: distinct orders placed in the period, paid or not, and the sum of every
    payment recorded against them (an order paid twice counts both; 0.00 if none)."""
    orders = orders_in_period(guest_order, start, end).select("order_id")
    order_count = orders.agg(F.count_distinct("order_id").alias("total_orders"))
    paid = payment.join(orders.distinct(), "order_id", "left_semi")
    revenue = paid.agg(F.sum("amount").alias("total_revenue"))
    return order_count.crossJoin(revenue).select(
        F.col("total_orders").cast("long"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    )


def normalized_method(col="method"):
    """Payment method with surrounding spaces trimmed and case ignored, shown as
    Cash, Card or Online; any other or missing method is null."""
    key = F.lower(F.trim(F.col(col)))
    out = F.lit(None).cast("string")
    for name in reversed(PAYMENT_METHODS):
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    return out


def sales_by_method(guest_order: DataFrame, payment: DataFrame, start, end) -> DataFrame:
    """Payments of the period's orders per method: count and revenue, highest first."""
    orders = orders_in_period(guest_order, start, end).select("order_id").distinct()
    paid = payment.join(orders, "order_id", "left_semi")
    grouped = paid.groupBy(normalized_method().alias("method")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("method_revenue"),
    )
    return grouped.orderBy(F.desc("method_revenue"), F.asc_nulls_last("method"))


def sales_report(guest_order: DataFrame, payment: DataFrame, start, end) -> DataFrame:
    """The period's summary and method breakdown as one nested document."""
    summary = sales_summary(guest_order, payment, start, end)
    methods = sales_by_method(guest_order, payment, start, end)
    element = F.struct("method", "transaction_count", "method_revenue")
    by_method = methods.agg(F.collect_list(element).alias("by_method"))
    ordered = F.array_sort(
        F.coalesce("by_method", F.array().cast("array<struct<method:string,"
                                               "transaction_count:bigint,method_revenue:decimal(20,2)>>")),
        lambda a, b: F.when(a["method_revenue"] > b["method_revenue"], -1)
        .when(a["method_revenue"] < b["method_revenue"], 1)
        .when(a["method"].isNull() & b["method"].isNull(), 0)
        .when(a["method"].isNull(), 1)
        .when(b["method"].isNull(), -1)
        .when(a["method"] < b["method"], -1)
        .when(a["method"] > b["method"], 1)
        .otherwise(0),
    )
    period = F.struct(
        F.lit(_as_date(start)).alias("start"), F.lit(_as_date(end)).alias("end")
    )
    return summary.crossJoin(by_method).select(
        period.alias("period"),
        F.struct("total_orders", "total_revenue").alias("summary"),
        ordered.alias("by_method"),
    )


def daily_sales_summary(guest_order: DataFrame, payment: DataFrame, first_day, last_day) -> DataFrame:
    """The sales summary of every calendar day from first_day to last_day at once;
    days without orders get zeros. Orders with no order_time count on no day."""
    spark = guest_order.sparkSession
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(_as_date(first_day)), F.lit(_as_date(last_day)), F.expr("interval 1 day"))
        ).alias("day")
    )
    orders = orders_in_period(guest_order, first_day, last_day).select(
        "order_id", F.to_date("order_time").alias("day")
    )
    counts = orders.groupBy("day").agg(F.count_distinct("order_id").alias("total_orders"))
    order_days = orders.dropDuplicates(["order_id"])
    revenue = (
        payment.select("order_id", "amount")
        .join(order_days, "order_id")
        .groupBy("day")
        .agg(F.sum("amount").alias("total_revenue"))
    )
    return (
        days.join(counts, "day", "left")
        .join(revenue, "day", "left")
        .select(
            "day",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        )
        .orderBy("day")
    )


def dish_totals(order_item: DataFrame, menu_dish: DataFrame) -> DataFrame:
    """Per dish with at least one countable line: total quantity ordered."""
    lines = countable_lines(order_item, menu_dish)
    return lines.groupBy("dish_id").agg(F.sum("quantity").cast("long").alias("total_ordered"))


def popular_dishes(order_item: DataFrame, menu_dish: DataFrame, top: int = 10) -> DataFrame:
    """The `top` dishes by quantity over all orders, paid or not, with revenue at the
    current price; ties go to the lower dish_id. Unsold dishes never appear."""
    if top < 0:
        raise ValueError("top must not be negative")
    totals = dish_totals(order_item, menu_dish)
    dishes = menu_dish.select("dish_id", "dish_name", "price", "category_name")
    ranked = totals.join(dishes, "dish_id").select(
        "dish_id",
        "dish_name",
        "price",
        "category_name",
        "total_ordered",
        (F.col("total_ordered") * F.col("price")).cast(VALUE_SUM).alias("total_revenue"),
    )
    return ranked.orderBy(F.desc("total_ordered"), F.asc("dish_id")).limit(top)


def popular_dishes_by_branch(order_item: DataFrame, menu_dish: DataFrame, top: int = 3) -> DataFrame:
    """Per branch, its `top` dishes by quantity ordered, ties to the lower dish_id."""
    totals = dish_totals(order_item, menu_dish).join(
        menu_dish.select("dish_id", "branch_id"), "dish_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("branch_id").orderBy(F.desc("total_ordered"), F.asc("dish_id"))
    )
    return (
        totals.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .select("branch_id", F.col("rank").cast("int"), "dish_id", "total_ordered")
        .orderBy("branch_id", "rank")
    )


def inventory_usage(order_item: DataFrame, menu_dish: DataFrame, ingredient: DataFrame) -> DataFrame:
    """Units of each ingredient used by all ordered portions (one unit per portion),
    with supplier and current stock; ingredients with no stock record or never used
    are absent. Whether stock was deducted plays no part."""
    per_dish = dish_totals(order_item, menu_dish)
    used = (
        per_dish.join(recipe_bridge(menu_dish, ingredient), "dish_id")
        .groupBy("ingredient_id")
        .agg(F.sum("total_ordered").cast("long").alias("estimated_units_used"))
    )
    stock = ingredient.filter(F.col("stock_quantity").isNotNull()).select(
        "ingredient_id",
        F.col("name").alias("ingredient_name"),
        "supplier_name",
        F.col("stock_quantity").alias("current_stock"),
    )
    return (
        used.join(stock, "ingredient_id")
        .select("ingredient_id", "ingredient_name", "supplier_name", "estimated_units_used", "current_stock")
        .orderBy(F.desc("estimated_units_used"), F.asc("ingredient_id"))
    )


def order_summary(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame,
                  guest: DataFrame) -> DataFrame:
    """Each order with at least one countable line and a known customer, valued at
    current prices, with the customer's name."""
    values = line_values(order_item, menu_dish)
    return (
        guest_order.select("order_id", "customer_id")
        .join(values, "order_id")
        .join(guest.select("customer_id", "name"), "customer_id")
        .select("order_id", "name", F.col("total").cast(VALUE_SUM).alias("total_amount"))
    )


def order_totals(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Amount due for every order at current prices; 0.00 with no priced lines. With `ids` (order_id), only those orders."""
    guest_order, order_item = only(guest_order, ids, "order_id"), only(order_item, ids, "order_id")
    values = line_values(order_item, menu_dish)
    return guest_order.select("order_id").join(values, "order_id", "left").select(
        "order_id", F.coalesce("total", F.lit(0)).cast(VALUE_SUM).alias("total")
    )


def payment_reconciliation(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame,
                           payment: DataFrame) -> DataFrame:
    """Each paid order: how many payments, what was paid and the current total."""
    paid = spread(payment, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("paid"),
    )
    totals = order_totals(guest_order, order_item, menu_dish)
    return paid.join(totals, "order_id").select(
        "order_id",
        "payment_count",
        "paid",
        F.col("total").alias("current_total"),
        (F.col("paid") - F.col("total")).cast("decimal(32,2)").alias("difference"),
    )


def unpaid_orders(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame,
                  payment: DataFrame) -> DataFrame:
    """Orders with something due and no payment: the cashiers' work list."""
    totals = order_totals(guest_order, order_item, menu_dish).filter(F.col("total") > 0)
    unpaid = totals.join(payment.select("order_id"), "order_id", "left_anti")
    return (
        unpaid.join(guest_order.select("order_id", "order_time", "customer_id"), "order_id")
        .select("order_id", "order_time", "customer_id", "total")
        .orderBy(F.asc_nulls_last("order_time"), F.asc("order_id"))
    )


def approx_daily_customers(guest_order: DataFrame, log_size: int = 14) -> DataFrame:
    """Per calendar day, an estimate of the distinct customers who ordered.

    The HyperLogLog sketch has 2 ** log_size slots: with 14, its standard error is below
    1 %, and days with few customers are counted all but exactly."""
    return (
        guest_order.filter(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time").alias("day"))
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_size)), F.lit(0)).cast("double").alias("customers_estimate"))
        .orderBy("day")
    )


def branch_sales(guest_order: DataFrame, payment: DataFrame, employee: DataFrame, branch: DataFrame,
                 start, end) -> DataFrame:
    """Per branch, the period's orders and the payments recorded against them. An
    order belongs to the branch of the employee who took it; orders whose employee
    or branch is unknown are left out. Branches without orders show zeros."""
    orders = orders_in_period(guest_order, start, end).select("order_id", "employee_id").join(
        employee.select("employee_id", "branch_id"), "employee_id")
    counts = orders.groupBy("branch_id").agg(F.count_distinct("order_id").alias("total_orders"))
    revenue = (
        payment.select("order_id", "amount")
        .join(orders.select("order_id", "branch_id").dropDuplicates(["order_id"]), "order_id")
        .groupBy("branch_id").agg(F.sum("amount").alias("total_revenue"))
    )
    return (
        branch.select("branch_id", F.col("name").alias("branch_name"))
        .join(counts, "branch_id", "left").join(revenue, "branch_id", "left")
        .select(
            "branch_id", "branch_name",
            F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
            F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "branch_id")
    )


def supplier_reorder_list(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame,
                          ingredient: DataFrame, threshold: int = 10, days: int = 30) -> DataFrame:
    """Ingredients at or below the reorder threshold, grouped by supplier, with the
    units their dishes used in the last `days` days of orders (ending at the latest
    order time), so purchasing can size each reorder."""
    latest = guest_order.agg(F.max("order_time")).first()[0]
    low = ingredient.filter(F.col("stock_quantity") <= F.lit(threshold)).select(
        "supplier_id", "supplier_name", "supplier_phone", "ingredient_id",
        F.col("name").alias("ingredient_name"), F.col("stock_quantity").alias("quantity"))
    if latest is None:
        used = low.sparkSession.createDataFrame([], "ingredient_id bigint, units_used bigint")
    else:
        since = (latest - dt.timedelta(days=days)).isoformat(" ")
        recent = guest_order.filter(F.col("order_time") > F.lit(since).cast("timestamp_ntz")).select("order_id")
        lines = countable_lines(order_item.join(recent, "order_id", "left_semi"), menu_dish)
        per_dish = lines.groupBy("dish_id").agg(F.sum("quantity").alias("q"))
        used = per_dish.join(recipe_bridge(menu_dish, ingredient), "dish_id").groupBy("ingredient_id").agg(
            F.sum("q").cast("long").alias("units_used"))
    return (
        low.join(used, "ingredient_id", "left")
        .select("supplier_id", "supplier_name", "supplier_phone", "ingredient_id", "ingredient_name", "quantity",
                F.coalesce("units_used", F.lit(0)).cast("long").alias("units_used_recently"))
        .orderBy("supplier_id", "quantity", "ingredient_id")
    )


def table_bookings_by_day(reservation: DataFrame, dining_table: DataFrame) -> DataFrame:
    """Per branch and calendar day with bookings: how many bookings and how many
    distinct tables they take, against the number of tables the branch has. Bookings
    of unknown tables are left out."""
    tables = dining_table.select("table_id", "branch_id")
    per_branch = tables.groupBy("branch_id").agg(F.count_distinct("table_id").alias("tables"))
    booked = reservation.select("table_id", F.to_date("reservation_time").alias("day")).join(tables, "table_id")
    per_day = booked.groupBy("branch_id", "day").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("table_id").alias("tables_booked"))
    return per_day.join(per_branch, "branch_id").select(
        "branch_id", "day", F.col("bookings").cast("long"), F.col("tables_booked").cast("long"),
        F.col("tables").cast("long"),
    ).orderBy("branch_id", "day")


def dish_income(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame, payment: DataFrame) -> DataFrame:
    """What guests paid for each dish by month: month, dish_id, portions, income.

    An order's payments are split among its lines in proportion to quantity times current price;
    lines without a price take no part. Income of orders with no such line stands under a null
    dish_id with 0 portions, so that all income equals all payments of known orders.
    """
    lines = countable_lines(order_item, menu_dish, by_order=True).where(F.col("price") > 0)
    dishes = lines.groupBy("order_id", "dish_id").agg(
        F.sum("quantity").alias("portions"), F.sum(F.col("quantity") * F.col("price")).cast("double").alias("value"))
    totals = dishes.groupBy("order_id").agg(F.sum("value").alias("total"))
    paid = spread(payment, "order_id").groupBy("order_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("paid"))
    month = F.trunc(F.to_date("order_time"), "month").alias("month")
    shares = guest_order.select("order_id", month).join(paid, "order_id").join(dishes.join(totals, "order_id"), "order_id", "left")
    share = F.coalesce(F.col("paid") * F.col("value") / F.col("total"), F.col("paid"))
    return shares.groupBy("month", "dish_id").agg(F.coalesce(F.sum("portions"), F.lit(0)).cast("long").alias("portions"), F.sum(share).alias("income"))
