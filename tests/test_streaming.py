"""Streaming jobs equal their batch versions, and a restart neither loses nor repeats rows."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brigade.operators import reports as R
from brigade.operators.requests import validate_requests
from brigade.sources.schemas import SCHEMAS
from brigade.streaming import daily_sales, read_written
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def _split_copy(source, folder, name, parts):
    """Copy table `name` into `folder` as `parts` files of consecutive rows, each
    file in its own subfolder so the stream sees them as separate arrivals."""
    rows = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        sub = os.path.join(folder, f"part{i}")
        os.makedirs(sub, exist_ok=True)
        pq.write_table(rows.slice(i * step, step), os.path.join(sub, f"{name}.parquet"))


def test_daily_sales_stream_with_restart(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    staged = os.path.join(scratch, "staged")
    _split_copy(source, staged, "guest_order", 2)
    _split_copy(source, staged, "payment", 2)
    inbox = os.path.join(scratch, "inbox")
    target = os.path.join(scratch, "daily")

    def stream(name):
        return (spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", f"{name}.parquet").option("maxFilesPerTrigger", 1).parquet(inbox))

    # First delivery: the first half of the orders and the second half of the payments.
    os.makedirs(os.path.join(inbox, "o0"))
    shutil.copy(os.path.join(staged, "part0", "guest_order.parquet"), os.path.join(inbox, "o0"))
    os.makedirs(os.path.join(inbox, "p1"))
    shutil.copy(os.path.join(staged, "part1", "payment.parquet"), os.path.join(inbox, "p1"))
    daily_sales.run_daily_sales(stream("guest_order"), stream("payment"), target).awaitTermination()
    # After a restart, the rest arrives.
    os.makedirs(os.path.join(inbox, "o1"))
    shutil.copy(os.path.join(staged, "part1", "guest_order.parquet"), os.path.join(inbox, "o1"))
    os.makedirs(os.path.join(inbox, "p0"))
    shutil.copy(os.path.join(staged, "part0", "payment.parquet"), os.path.join(inbox, "p0"))
    daily_sales.run_daily_sales(stream("guest_order"), stream("payment"), target).awaitTermination()
    got = daily_sales.latest_totals(spark, target)
    batch = R.daily_sales_summary(spark.read.parquet(f"{source}/guest_order.parquet"),
                                  spark.read.parquet(f"{source}/payment.parquet"), "2024-01-01", "2025-12-31")
    expected = batch.filter(F.col("total_orders") > 0)
    assert_same_rows(got.collect(), expected.collect())


def test_tables_stored_as_part_files(spark, smallest, scratch):
    for name in ("guest_order", "payment"):
        spark.read.parquet(f"{smallest}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    parts, single = (sorted(map(tuple, daily_sales.stream_daily_sales(spark, place).collect())) for place in (scratch, smallest))
    assert parts == single and parts


def test_a_failed_read_is_not_taken_for_no_output(spark, scratch):
    assert read_written(spark, f"{scratch}/missing") is None
    with open(f"{scratch}/part-0.parquet", "w") as broken:
        broken.write("not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        read_written(spark, scratch)
