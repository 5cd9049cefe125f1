"""One account per customer.

Guests who signed up several times share a phone or an e-mail. Every contact value links its
holders to the lowest id among them, so a value with many holders gives as many links, not
as many pairs; people are the connected components of those links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.components import connect
from brigade.functions.text import fold
from brigade.runtime import materialize

CONTACTS = ("phone", "email")


def _filled(column: str) -> F.Column:
    """The column's value, or null if it is blank."""
    return F.when(F.trim(F.col(column).cast("string")) != "", F.col(column))


def shared_contacts(guest: DataFrame) -> DataFrame:
    """Links (a, b) between customers with an equal phone or e-mail, ignoring case and trailing spaces."""
    values = F.array(*(F.struct(F.lit(name).alias("kind"), fold(_filled(name)).alias("value")) for name in CONTACTS))
    held = guest.select("customer_id", F.inline(values)).where("value is not null")
    lowest = held.groupBy("kind", "value").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("high")).where("a < high")
    return held.join(lowest, ["kind", "value"]).select("a", F.col("customer_id").alias("b")).where("a < b").distinct()


def merged_ids(guest: DataFrame) -> DataFrame:
    """customer_id and kept_id of every customer who becomes part of another account."""
    return connect(shared_contacts(guest)).where("node <> root").select(F.col("node").alias("customer_id"), F.col("root").alias("kept_id"))


def with_kept_customer(df: DataFrame, moved: DataFrame) -> DataFrame:
    """`df` with customer_id replaced where `moved` (customer_id, kept_id) has it; unknown ids stay."""
    kept = df.join(moved, "customer_id", "left")
    return kept.select(*(F.coalesce("kept_id", c).alias(c) if c == "customer_id" else c for c in df.columns))


def merge_customers(guest: DataFrame, moved: DataFrame) -> DataFrame:
    """One row per person: lowest id and its name, the first phone, e-mail and creation time by id, and all ids."""
    def first(column: str) -> F.Column:
        value = F.when(_filled(column).isNotNull(), F.struct("customer_id", column))
        return F.min(value)[column].alias(column)

    people = guest.join(moved, "customer_id", "left").withColumn("person", F.coalesce("kept_id", "customer_id"))
    return people.groupBy("person").agg(
        F.min(F.struct("customer_id", "name"))["name"].alias("name"), *map(first, (*CONTACTS, "created_at")),
        F.sort_array(F.collect_set("customer_id")).alias("merged_ids")).withColumnRenamed("person", "customer_id")


def merge_duplicate_customers(guest: DataFrame, guest_order: DataFrame, reservation: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The merged accounts with `merged_ids`, and the three tables as they then are."""
    moved = materialize(merged_ids(guest))
    people = materialize(merge_customers(guest, moved))
    return people, {"guest": people.select(*guest.columns), "guest_order": with_kept_customer(guest_order, moved),
                    "reservation": with_kept_customer(reservation, moved)}
