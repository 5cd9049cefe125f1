"""Building blocks shared by the reports, documents and write jobs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 500_000  # about as many rows as one task should group


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """`df` hash-partitioned by `keys` into parts of about TASK_ROWS rows.

    The memory of a task that groups rows by keys that seldom repeat grows with its rows, so the number of
    parts has to grow with the table. Below TASK_ROWS, Spark chooses it.
    """
    rows = df.count()
    if rows <= TASK_ROWS:
        return df.repartition(*keys)
    return df.repartition(max(math.ceil(rows / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism), *keys)


def distinct_lines(order_item: DataFrame, by_order: bool = False) -> DataFrame:
    """Order lines with identical repeated rows counted once.

    With `by_order`, lines are first hash-partitioned by order_id: the duplicate
    removal and every later per-order aggregation or join then share that one
    shuffle of the largest table instead of shuffling it twice.
    """
    if by_order:
        order_item = spread(order_item, "order_id")
    return order_item.dropDuplicates()


def only(df: DataFrame, ids: DataFrame | None, key: str) -> DataFrame:
    """The rows of `df` whose `key` is in `ids`, a table of ids in which repeats change nothing; all rows without one."""
    return df if ids is None else df.join(ids.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def countable_lines(order_item: DataFrame, menu_dish: DataFrame, by_order: bool = False) -> DataFrame:
    """Distinct order lines with a quantity of at least 1 and a known dish, carrying
    the dish's current price (null when the dish has no price)."""
    dishes = menu_dish.select("dish_id", "price")
    lines = distinct_lines(order_item.filter(F.col("quantity") >= 1), by_order)
    return lines.join(dishes, "dish_id")


def recipe_bridge(menu_dish: DataFrame, ingredient: DataFrame) -> DataFrame:
    """One row per dish and distinct ingredient id of its recipe that is an ingredient.

    Empty and null recipes give no rows; ids that are not ingredients are left out.
    """
    exploded = menu_dish.select(
        "dish_id", F.explode(F.array_distinct("ingredient_ids")).alias("ingredient_id")
    ).filter(F.col("ingredient_id").isNotNull())
    return exploded.join(ingredient.select("ingredient_id"), "ingredient_id", "left_semi")


def line_values(order_item: DataFrame, menu_dish: DataFrame) -> DataFrame:
    """Per order: the sum of quantity times current price over its countable lines,
    skipping null prices (null when nothing priced remains)."""
    lines = countable_lines(order_item, menu_dish, by_order=True)
    return lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("total")
    )
