"""Per-day order counts and payment revenue, kept up to date from two streams.

Orders count on the calendar day of their order_time; payments carry no time, so each
payment is matched to its order with a stream-stream join that keeps both sides in
state (an order may arrive days late, back-dated, or after its payment). Every
micro-batch folds its per-day deltas into the previous per-day totals and writes the
new totals under its batch id, so a replayed batch rewrites the same version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.runtime import new_run_folder
from brigade.streaming import batch_folder, read_stream, read_written

REVENUE = "decimal(20,2)"


def daily_deltas(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Streaming rows (day, orders, revenue) whose per-day sums are the totals."""
    placed = orders.filter(F.col("order_time").isNotNull()).select(
        "order_id", F.to_date("order_time").alias("day")
    )
    matched = payments.select("order_id", "amount").join(placed, "order_id")
    return placed.select(
        "day", F.lit(1).cast("long").alias("orders"), F.lit(0).cast(REVENUE).alias("revenue")
    ).unionByName(
        matched.select(
            "day", F.lit(0).cast("long").alias("orders"),
            F.coalesce("amount", F.lit(0)).cast(REVENUE).alias("revenue"),
        )
    )


def run_daily_sales(orders: DataFrame, payments: DataFrame, target: str):
    """Start the per-day totals stream; returns the query."""
    spark = orders.sparkSession
    totals_root = f"{target}/totals"

    def previous_totals(batch_id: int):
        versions = read_written(spark, totals_root)
        if versions is None:
            return None
        earlier = versions.filter(F.col("batch_id") < batch_id)
        latest = earlier.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return None
        return earlier.filter(F.col("batch_id") == latest).drop("batch_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("day").agg(
            F.sum("orders").alias("total_orders"), F.sum("revenue").alias("total_revenue")
        )
        before = previous_totals(batch_id)
        if before is not None:
            deltas = before.unionByName(deltas).groupBy("day").agg(
                F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").alias("total_revenue")
            )
        deltas.select(
            "day", F.col("total_orders").cast("long"), F.col("total_revenue").cast(REVENUE)
        ).write.mode("overwrite").parquet(batch_folder(totals_root, batch_id))

    return (
        daily_deltas(orders, payments).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def latest_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest per-day totals written under `target`."""
    versions = spark.read.parquet(f"{target}/totals")
    newest = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, "batch_id").drop("batch_id").orderBy("day")


def stream_daily_sales(spark: SparkSession, location: str, target: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream guest_order and payment of `location` to their end and return the
    per-day totals (day, total_orders, total_revenue) for days with an order."""
    target = target or new_run_folder(spark, "daily_sales")
    orders = read_stream(spark, location, "guest_order", files_per_batch)
    payments = read_stream(spark, location, "payment", files_per_batch)
    run_daily_sales(orders, payments, target).awaitTermination()
    return latest_totals(spark, target)
