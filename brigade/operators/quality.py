"""Data-quality audits of the stored tables.

Each audit is one scan per table with native column expressions: a row's failed rules
are gathered into an array and exploded, orphans are found with anti joins and
duplicate keys with a grouped count, so every audit runs in parallel over the data.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.text import fold
from brigade.operators.common import spread
from brigade.runtime import materialize
from brigade.sources.schemas import SCHEMAS, STORED_TABLES, primary_key

NAME_COLUMNS = ("name", "dish_name", "category_name", "menu_name", "supplier_name", "role_name")

# Length limits in characters, beyond the 100 of every name column.
MAX_LENGTH = {
    ("branch", "location"): 200,
    ("guest", "phone"): 15,
    ("ingredient", "supplier_phone"): 15,
    ("guest", "email"): 100,
    ("dining_table", "status"): 20,
    ("payment", "method"): 20,
}

NOT_NULL_TIMES = {"branch": ("location",), "shift": ("start_time", "end_time"),
                  "reservation": ("reservation_time",)}

# Value checks of the schema; a null value passes.
VALUE_CHECKS = {
    ("employee", "salary"): lambda c: c > 0,
    ("menu_dish", "price"): lambda c: c > 0,
    ("dining_table", "capacity"): lambda c: c > 0,
    ("ingredient", "stock_quantity"): lambda c: c >= 0,
    ("order_item", "quantity"): lambda c: c > 0,
    ("payment", "amount"): lambda c: c > 0,
    ("dining_table", "status"): lambda c: c.isin("Available", "Occupied", "Reserved"),
    ("payment", "method"): lambda c: c.isin("Cash", "Card", "Online"),
}

# Foreign keys as (child table, column, parent table, parent key).
REFERENCES = (
    ("employee", "branch_id", "branch", "branch_id"),
    ("menu_dish", "branch_id", "branch", "branch_id"),
    ("dining_table", "branch_id", "branch", "branch_id"),
    ("guest_order", "customer_id", "guest", "customer_id"),
    ("reservation", "customer_id", "guest", "customer_id"),
    ("guest_order", "employee_id", "employee", "employee_id"),
    ("shift", "employee_id", "employee", "employee_id"),
    ("order_item", "order_id", "guest_order", "order_id"),
    ("payment", "order_id", "guest_order", "order_id"),
    ("order_item", "dish_id", "menu_dish", "dish_id"),
    ("reservation", "table_id", "dining_table", "table_id"),
    ("menu_dish", "ingredient_ids", "ingredient", "ingredient_id"),
)

# Unique keys beyond each table's primary key; text keys compare folded.
UNIQUE_KEYS = (("guest", "phone"), ("guest", "email"), ("payment", "order_id"))


def row_rules(table: str):
    """(column, rule, failing condition) for every row rule of `table`."""
    rules = []
    for field in SCHEMAS[table].fields:
        name = field.name
        if name.endswith("_id") or name in NAME_COLUMNS or name in NOT_NULL_TIMES.get(table, ()):
            rules.append((name, "not_null", F.col(name).isNull()))
    for field in SCHEMAS[table].fields:
        name = field.name
        limit = 100 if name in NAME_COLUMNS else MAX_LENGTH.get((table, name))
        if limit is not None:
            rules.append((name, "max_length", F.coalesce(F.length(name) > limit, F.lit(False))))
    for (t, name), ok in VALUE_CHECKS.items():
        if t == table:
            rules.append((name, "check", F.coalesce(~ok(F.col(name)), F.lit(False))))
    return rules


def _failures(df: DataFrame, table: str) -> F.Column:
    hits = [F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in row_rules(table)]
    return F.array_compact(F.array(*hits))


def _row_key(table: str) -> F.Column:
    return F.col(primary_key(table)).cast("string")


def check_row_constraints(tables: dict) -> DataFrame:
    """Stored rows breaking a not-null rule, a length limit or a value check:
    one row per (table, row key, column, rule)."""
    parts = []
    for table in STORED_TABLES:
        df = tables[table]
        found = df.select(_row_key(table).alias("row_key"), F.explode(_failures(df, table)).alias("f"))
        parts.append(found.select(
            F.lit(table).alias("table_name"), "row_key", "f.column_name", "f.rule"
        ))
    return reduce(DataFrame.unionByName, parts).distinct()


def _orphans(tables: dict, child: str, column: str, parent: str, parent_key: str) -> DataFrame:
    df = tables[child]
    if column == "ingredient_ids":
        refs = df.select(_row_key(child).alias("row_key"), F.explode(column).alias("value"))
    else:
        refs = df.select(_row_key(child).alias("row_key"), F.col(column).alias("value"))
    refs = refs.filter(F.col("value").isNotNull())
    keys = tables[parent].select(F.col(parent_key).alias("value"))
    return refs.join(keys, "value", "left_anti").select(
        F.lit(child).alias("table_name"), "row_key", F.lit(column).alias("column_name"),
        F.col("value").cast("long").alias("missing_value"),
    )


def check_foreign_keys(tables: dict) -> DataFrame:
    """Stored rows whose reference points at no row of the parent table."""
    parts = [_orphans(tables, *ref) for ref in REFERENCES]
    return reduce(DataFrame.unionByName, parts).distinct()


def _key_values(tables: dict, table: str, column: str) -> DataFrame:
    df = tables[table]
    is_text = dict((f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields)[column] == "string"
    value = fold(column) if is_text else F.col(column).cast("string")
    return df.select(value.alias("key_value"))


def check_unique_keys(tables: dict, nulls_distinct: bool = True) -> DataFrame:
    """Values of primary and unique keys held by two or more stored rows, with n the
    number of such rows. With nulls_distinct=False all nulls of a key count as one
    value and are reported with key_value null."""
    keys = [(t, primary_key(t)) for t in STORED_TABLES] + list(UNIQUE_KEYS)
    parts = []
    for table, column in keys:
        values = _key_values(tables, table, column)
        count = F.count(F.lit(1)).alias("n")
        counted = spread(values.filter(F.col("key_value").isNotNull()), "key_value").groupBy("key_value").agg(count)
        if not nulls_distinct:  # counted where they are, as they would all go to one task
            counted = counted.unionByName(values.filter(F.col("key_value").isNull()).groupBy("key_value").agg(count))
        counted = counted.filter(F.col("n") > 1)
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("key_name"), "key_value", "n"
        ))
    return reduce(DataFrame.unionByName, parts)


def clean_tables(tables: dict, target: str) -> DataFrame:
    """Split every stored table into kept and quarantined rows below `target`.

    Identical repeated rows collapse to one. Of the distinct rows, a row is
    quarantined when a row rule or a reference check reports its key (parents taken
    from the raw tables) or when another distinct row shares its primary key. Each
    table is written once, partitioned by `quarantined`: `<table>/quarantined=false`
    holds the kept rows and `<table>/quarantined=true` the quarantined rows with the
    rules they break (`rules`, null for kept rows). Returns per table: rows_in,
    rows_kept, rows_quarantined and duplicates_dropped, counted from the written rows.
    """
    spark = next(iter(tables.values())).sparkSession
    reports = check_row_constraints(tables).select("table_name", "row_key", "column_name", "rule").unionByName(
        check_foreign_keys(tables).select("table_name", "row_key", "column_name", F.lit("reference").alias("rule"))
    )
    flagged = materialize(reports.groupBy("table_name", "row_key").agg(
        F.array_sort(F.collect_set(F.struct("column_name", "rule"))).alias("rules")
    ))
    rule_type = flagged.schema["rules"].dataType
    counts = []
    for table in STORED_TABLES:
        raw = tables[table]
        key = primary_key(table)
        distinct_rows = spread(raw, key).distinct()
        shared = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1) \
            .select(key, F.lit(True).alias("_shared"))
        rules = flagged.filter(F.col("table_name") == table).select(
            F.col("row_key").cast(raw.schema[key].dataType).alias(key), "rules")
        own_rule = F.array(F.struct(F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule")))
        marked = (
            distinct_rows.join(rules, key, "left")
            .join(shared, key, "left")
            .withColumn("rules", F.when(
                F.coalesce("_shared", F.lit(False)),
                F.array_union(F.coalesce("rules", F.array().cast(rule_type)), own_rule),
            ).when(F.col(key).isNull() & F.col("rules").isNull(), F.array(
                F.struct(F.lit(key).alias("column_name"), F.lit("not_null").alias("rule"))
            )).otherwise(F.col("rules")))
            .withColumn("quarantined", F.col("rules").isNotNull())
            .select(*raw.columns, "rules", "quarantined")
        )
        marked.write.mode("errorifexists").partitionBy("quarantined").parquet(f"{target}/{table}")
        written = spark.read.schema(marked.schema).parquet(f"{target}/{table}")  # an empty table has no file to take it from
        counts.append(
            raw.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(written.agg(
                F.count(F.when(~F.col("quarantined"), 1)).alias("rows_kept"),
                F.count(F.when(F.col("quarantined"), 1)).alias("rows_quarantined"),
            )).select(
                F.lit(table).alias("table_name"),
                F.col("rows_in").cast("long"),
                F.col("rows_kept").cast("long"),
                F.col("rows_quarantined").cast("long"),
                (F.col("rows_in") - F.col("rows_kept") - F.col("rows_quarantined")).cast("long")
                .alias("duplicates_dropped"),
            )
        )
    return reduce(DataFrame.unionByName, counts)
