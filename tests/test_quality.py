"""Audits, cleaning and typed loading."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brigade.operators import quality as Q
from brigade.operators import reports as R
from brigade.plans import quality, tables
from brigade.sources.schemas import STORED_TABLES
from brigade.sources.tables import SchemaMismatch, read_table
from tests.conftest import data_root
from tests.helpers import money, table


def test_row_rules_on_made_up_rows(spark):
    t = {
        "branch": table(spark, "branch", [(1, "B" * 101, None)]),
        "dining_table": table(spark, "dining_table", [(1, 0, "available ", 1), (2, 4, None, 1)]),
        "payment": table(spark, "payment", [(1, 1, money(0), "Cash"), (2, 1, None, "cash")]),
    }
    for name in ("employee", "menu_dish", "ingredient", "guest", "guest_order", "order_item", "reservation", "shift"):
        t[name] = table(spark, name, [])
    got = {tuple(r) for r in Q.check_row_constraints(t).collect()}
    assert got == {
        ("branch", "1", "name", "max_length"), ("branch", "1", "location", "not_null"),
        ("dining_table", "1", "capacity", "check"), ("dining_table", "1", "status", "check"),
        ("payment", "1", "amount", "check"), ("payment", "2", "method", "check"),
    }


def test_strict_unique_keys_count_nulls_together(spark, sf001):
    loose = {tuple(r[:3]): r.n for r in quality.check_unique_keys(spark, sf001).collect()}
    strict = {tuple(r[:3]): r.n for r in quality.check_unique_keys_strict(spark, sf001).collect()}
    nulls = {k: v for k, v in strict.items() if k[2] is None}
    guest = spark.read.parquet(f"{sf001}/guest.parquet")
    assert nulls[("guest", "phone", None)] == guest.filter(F.col("phone").isNull()).count()
    assert {k: v for k, v in strict.items() if k[2] is not None} == loose


def test_cleaning_accounts_for_every_row(spark, scratch):
    location = os.path.join(data_root(), "odd")
    counts = {r.table_name: r for r in quality.clean_restaurant_tables(spark, location, scratch).collect()}
    assert len(counts) == 11
    for name, r in counts.items():
        assert r.rows_in == r.rows_kept + r.rows_quarantined + r.duplicates_dropped
        raw = spark.read.parquet(f"{location}/{name}.parquet")
        assert r.duplicates_dropped == raw.count() - raw.distinct().count()
    kept = spark.read.parquet(f"{scratch}/order_item").filter(~F.col("quarantined").cast("boolean"))
    assert kept.groupBy("order_item_id").count().filter("count > 1").count() == 0


def test_cleaning_counts_kept_and_quarantined_rows(spark, scratch):
    made_up = {"branch": [(1, "A", "x"), (2, "B", None)], "order_item": [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 1, 0), (3, 9, 1, 1), (4, 1, 1, 1), (4, 1, 1, 2)],
               "guest_order": [(1, None, 1, 1)], "guest": [(1, "G", None, None, None)], "employee": [(1, "E", money(1), 1, "Chef", 1)],
               "menu_dish": [(1, "D", money(1), 1, "C", 1, "M", 1, None)]}
    counts = Q.clean_tables({name: table(spark, name, made_up.get(name, [])) for name in STORED_TABLES}, f"{scratch}/clean").collect()
    found = {r[0]: tuple(r)[1:] for r in counts}
    assert found["branch"] == (2, 1, 1, 0) and found["order_item"] == (6, 1, 4, 1) and found["payment"] == (0, 0, 0, 0) and len(found) == 11


def test_load_fails_if_one_part_lacks_a_column(spark, scratch):
    for name in STORED_TABLES + ("write_request",):
        table(spark, name, []).write.parquet(f"{scratch}/{name}.parquet")
    table(spark, "branch", [(1, "A", "x")]).write.mode("append").parquet(f"{scratch}/branch.parquet")
    assert {r.row_count for r in tables.load_restaurant_tables(spark, scratch, f"{scratch}/good").collect()} == {0, 1}
    assert read_table(spark, f"{scratch}/good", "branch").count() == 1
    table(spark, "branch", [(2, "B", "y")]).drop("location").write.mode("append").parquet(f"{scratch}/branch.parquet")
    with pytest.raises(SchemaMismatch):
        tables.load_restaurant_tables(spark, scratch, f"{scratch}/bad")


def test_load_fails_on_a_type_mismatch(spark, scratch):
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    pq.write_table(pa.table({"branch_id": pa.array([1], pa.int32()), "name": ["x"], "location": ["y"]}),
                   os.path.join(bad, "branch.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "branch")
    counts = {r.table_name: r.row_count for r in
              tables.load_restaurant_tables(spark, os.path.join(data_root(), "sf0.001"), f"{scratch}/typed").collect()}
    assert counts["order_item"] == pq.ParquetFile(os.path.join(data_root(), "sf0.001", "order_item.parquet")).metadata.num_rows


def test_daily_customer_estimate_is_within_five_percent(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/guest_order.parquet")
    estimate = R.approx_daily_customers(orders)
    exact = orders.filter(F.col("order_time").isNotNull()).groupBy(F.to_date("order_time").alias("day")) \
        .agg(F.count_distinct("customer_id").alias("exact"))
    worst = estimate.join(exact, "day").select(
        F.max(F.abs(F.col("customers_estimate") - F.col("exact")) / F.col("exact")).alias("e")).first().e
    assert worst <= 0.05
    assert estimate.count() == exact.count()


def test_append_rows_assigns_keys_and_defaults(spark):
    import datetime as dt

    from brigade.sources.sinks import append_rows

    guest = table(spark, "guest", [(4, "A", None, None, dt.datetime(2024, 1, 1)), (9, "B", "1", None, None)])
    rows = spark.createDataFrame([(30, "C", None), (20, "D", "x@y.zz")], "seq bigint, name string, email string")
    now = dt.datetime(2026, 3, 1, 12)
    whole, new = append_rows(guest, rows, "customer_id", "seq", now)
    assert sorted((r.customer_id, r.name, r.created_at) for r in new.collect()) == [(10, "D", now), (11, "C", now)]
    assert whole.count() == 4 and whole.columns == guest.columns
