"""Moving bookings off tables that were booked twice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brigade.runtime import materialize

SLOT = ["branch_id", "reservation_time"]


def _seat(state: F.Column, booking: F.Column) -> F.Column:
    """One booking takes the first free table that is large enough, if there is one."""
    fitting = F.filter(state["free"], lambda t: t["capacity"] >= booking["capacity"])
    table = F.get(fitting, F.lit(0))["table_id"]
    return F.struct(F.filter(state["free"], lambda t: ~t["table_id"].eqNullSafe(table)).alias("free"),
                    F.concat(state["moves"], F.array(F.struct(booking["reservation_id"].alias("reservation_id"),
                                                              table.alias("new_table_id")))).alias("moves"))


def resolve_double_bookings(reservation: DataFrame, dining_table: DataFrame) -> tuple:
    """(moves, reservation with the new tables).

    Of the bookings of one table at one time, the lowest reservation_id stays. The others, in order
    of reservation_id, each take the smallest free table of the branch that seats as many as the
    present one, ties by table_id. `moves` has one row for each of them; new_table_id is null if no
    table was left or the present one is unknown, and the booking then stays where it is.

    A branch's bookings of one time are settled together. However many there are, no more bookings
    of one capacity can move than the branch has tables, and once one finds none, neither does a
    later one; so only that many are gathered, and the rest are known to stay.
    """
    held = reservation.groupBy("table_id", "reservation_time").agg(F.min("reservation_id").alias("keeper"))
    extra = materialize(reservation.join(held, ["table_id", "reservation_time"]).where("reservation_id > keeper")
                        .select("reservation_id", "reservation_time", "table_id"))
    tables = dining_table.select("table_id", "branch_id", "capacity")
    branches = materialize(tables.groupBy("branch_id").agg(F.sort_array(F.collect_list(F.struct("capacity", "table_id"))).alias("tables")))
    most = branches.agg(F.max(F.size("tables"))).first()[0] or 0

    turn = F.row_number().over(Window.partitionBy(*SLOT, "capacity").orderBy("reservation_id"))
    asking = (extra.join(tables, "table_id").withColumn("turn", turn).where(F.col("turn") <= most)
              .groupBy(*SLOT).agg(F.sort_array(F.collect_list(F.struct("reservation_id", "capacity"))).alias("asking")))
    taken = held.join(tables, "table_id").groupBy(*SLOT).agg(F.collect_set("table_id").alias("taken"))
    free = F.filter("tables", lambda t: ~F.array_contains("taken", t["table_id"]))
    nothing = F.array().cast("array<struct<reservation_id:bigint,new_table_id:bigint>>")
    settled = F.aggregate("asking", F.struct(free.alias("free"), nothing.alias("moves")), _seat, lambda state: state["moves"])
    found = asking.join(taken, SLOT).join(branches, "branch_id").select(F.inline(settled)).where("new_table_id IS NOT NULL")

    moves = materialize(extra.join(found, "reservation_id", "left"))
    new_table = F.coalesce("new_table_id", "table_id").alias("table_id")
    moved = reservation.join(moves.select("reservation_id", "new_table_id"), "reservation_id", "left")
    return moves, moved.select(*[new_table if c == "table_id" else c for c in reservation.columns])
