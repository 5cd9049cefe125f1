"""From the flat exports to the normalized tables of the back office's database.

Exports repeat a role on every employee, a menu on every dish and so on. Each target table
takes its columns from one export, and a row is only loaded if it obeys the schema's rules.
Tables are built after those they refer to, so a refused branch refuses its menus, their categories and
their dishes in turn.
"""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.text import fold
from brigade.operators.common import spread
from brigade.operators.quality import row_rules

REFUSED = "refused"
REASONS = "reasons"


@dataclass(frozen=True)
class Target:
    """A table to load: its columns (the first is its key), and which column refers to which table."""

    source: str
    columns: tuple[str, ...]
    refers: dict[str, str] = field(default_factory=dict)
    one_per_key: bool = False   # valued as on the export's row with the lowest first column
    unique: str | None = None


# In an order in which every table comes after those it refers to.
TARGETS = {
    "role": Target("employee", ("role_id", "role_name"), one_per_key=True, unique="role_name"),
    "branch": Target("branch", ("branch_id", "name", "location")),
    "employee": Target("employee", ("employee_id", "name", "salary", "role_id", "branch_id"), {"role_id": "role", "branch_id": "branch"}),
    "shift": Target("shift", ("shift_id", "employee_id", "start_time", "end_time"), {"employee_id": "employee"}),
    "customer": Target("guest", ("customer_id", "name", "phone", "email", "created_at")),
    "dining_table": Target("dining_table", ("table_id", "capacity", "status", "branch_id"), {"branch_id": "branch"}),
    "reservation": Target("reservation", ("reservation_id", "customer_id", "table_id", "reservation_time"),
                          {"customer_id": "customer", "table_id": "dining_table"}),
    "menu": Target("menu_dish", ("menu_id", "menu_name", "branch_id"), {"branch_id": "branch"}, one_per_key=True),
    "menu_category": Target("menu_dish", ("category_id", "category_name", "menu_id"), {"menu_id": "menu"}, one_per_key=True),
    "menu_dish": Target("menu_dish", ("dish_id", "dish_name", "price", "category_id"), {"category_id": "menu_category"}),
    "supplier": Target("ingredient", ("supplier_id", "supplier_name", "supplier_phone"), one_per_key=True, unique="supplier_phone"),
    "ingredient": Target("ingredient", ("ingredient_id", "name", "supplier_id"), {"supplier_id": "supplier"}),
    "inventory": Target("ingredient", ("ingredient_id", "stock_quantity"), {"ingredient_id": "ingredient"}),
    "menu_dish_ingredient": Target("menu_dish", ("dish_id", "ingredient_id"), {"dish_id": "menu_dish", "ingredient_id": "ingredient"}),
    "orders": Target("guest_order", ("order_id", "order_time", "customer_id", "employee_id"),
                     {"customer_id": "customer", "employee_id": "employee"}),
    "order_item": Target("order_item", ("order_item_id", "order_id", "dish_id", "quantity"), {"order_id": "orders", "dish_id": "menu_dish"}),
    "payment": Target("payment", ("payment_id", "order_id", "amount", "method"), {"order_id": "orders"}, unique="order_id"),
}


def candidates(name: str, exports: dict[str, DataFrame]) -> DataFrame:
    """The rows that the exports hold for a table."""
    target, source = TARGETS[name], exports[TARGETS[name].source]
    if name == "menu_dish_ingredient":
        return source.select("dish_id", F.explode("ingredient_ids").alias("ingredient_id")).where("ingredient_id is not null").distinct()
    if target.one_per_key:
        key, *rest = target.columns
        lowest = F.min(F.struct(source.columns[0], *rest)).alias("lowest")
        return source.groupBy(key).agg(lowest).select(key, *(f"lowest.{c}" for c in rest))
    rows = spread(source, source.columns[0]).distinct()
    return (rows.where("stock_quantity is not null") if name == "inventory" else rows).select(*target.columns)


def judged(name: str, exports: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """A table's candidates with `refused` and, for refused ones, `reasons`: each column and the rule that it breaks.

    `loaded` holds the rows loaded of each earlier table.
    """
    target, rows = TARGETS[name], candidates(name, exports)
    reason = lambda column, rule: F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))
    broken = [F.when(fails, reason(column, rule)) for column, rule, fails in row_rules(target.source) if column in target.columns]
    for column, parent in target.refers.items():
        known = loaded[parent].select(F.col(TARGETS[parent].columns[0]).alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
        rows = rows.join(known, column, "left")
        broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), reason(column, "reference")))
    rows = rows.withColumn(REASONS, F.array_compact(F.array(*broken)))
    if target.unique:
        key = target.columns[0]
        text = dict(rows.dtypes)[target.unique] == "string"
        rows = rows.withColumn("_value", fold(target.unique) if text else F.col(target.unique))
        first = rows.where(F.size(REASONS) == 0).groupBy("_value").agg(F.min(key).alias("_first"))
        taken = F.when((F.size(REASONS) == 0) & (F.col(key) > F.col("_first")), F.array(reason(target.unique, "unique")))
        rows = rows.join(first, "_value", "left").withColumn(REASONS, F.coalesce(taken, REASONS))
    return rows.select(*target.columns, REASONS, (F.size(REASONS) > 0).alias(REFUSED))


def build_database_tables(exports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load every table below `folder` and count its rows: table_name, candidates, loaded, refused.

    `<table>/refused=false` holds the loaded rows and `<table>/refused=true` the others with the rules
    that they break. Customers are taken as they come, so duplicates are to be merged before.
    """
    loaded, counts = {}, []
    for name in TARGETS:
        rows = judged(name, exports, loaded)
        rows.write.partitionBy(REFUSED).parquet(f"{folder}/{name}")
        written = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")
        loaded[name] = written.where(~F.col(REFUSED))
        counts.append(written.agg(F.count("*").alias("candidates"), F.count_if(~F.col(REFUSED)).alias("loaded"),
                                  F.count_if(REFUSED).alias("refused")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
