"""Jobs that apply the logged write requests to the stored tables.

Each job of one kind reads the request log and the tables it needs, decides every
command, writes below `target` (by default a new folder under the cluster's shared
checkpoint folder) the outcomes, the appended rows of tables that only grow and new
copies of the small tables it updates, and returns the outcomes as read back from
storage. The replay jobs apply every kind in one seq order and write every table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.functions.text import fold
from brigade.operators import commands as W
from brigade.operators.log import transaction_log as build_log
from brigade.operators.replay import replay_log
from brigade.operators import requests as Rq
from brigade.operators.documents import open_orders
from brigade.operators.stock import apply_stock_commands, inventory_shortages as find_shortages
from brigade.operators.stock import process_inventory as deduct_stock, with_stock
from brigade.operators.listings import low_stock
from brigade.runtime import materialize, new_run_folder, side_by_side
from brigade.sources.schemas import STORED_TABLES
from brigade.sources.sinks import write_result, write_table
from brigade.sources.tables import read_table


def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def _commands(spark, location, kind):
    """The typed commands of one kind, parsed once and stored for the job's passes."""
    (write_request,) = _t(spark, location, "write_request")
    # Copies of a request share its seq and kind, so filtering by kind before the
    # deduplication keeps the same requests and parses only this kind's bodies.
    of_kind = write_request.filter(F.col("kind") == kind)
    return materialize(Rq.commands_of(Rq.parse_requests(of_kind), kind))


def _finish(spark, job, result, target):
    target = target or new_run_folder(spark, job)
    paths = write_result(result.outcomes, result.tables, target, result.added)
    return spark.read.parquet(paths["outcomes"])


def audit_permissions(spark: SparkSession, location: str) -> DataFrame:
    """Access status of every logged request under the route policy."""
    return Rq.audit_permissions(*_t(spark, location, "write_request"))


def validate_requests(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Split the request log: write the typed valid commands of each kind and, as
    `rejected`, the requests whose body breaks a rule; return the rejected ones with
    their failing fields."""
    target = target or new_run_folder(spark, "validated_requests")
    parsed = materialize(Rq.parse_requests(*_t(spark, location, "write_request")))
    for kind in Rq.KINDS:
        write_table(Rq.valid_commands(parsed, kind), f"{target}/{kind}")
    write_table(Rq.rejected(parsed), f"{target}/rejected")
    return spark.read.parquet(f"{target}/rejected")


def late_requests(spark: SparkSession, location: str) -> DataFrame:
    """Requests that reached the log after a request with a higher seq."""
    return Rq.late_requests(*_t(spark, location, "write_request"))


def place_orders(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply create-order requests; append accepted orders and lines."""
    tables = _t(spark, location, "guest", "employee", "menu_dish", "guest_order", "order_item")
    result = W.place_orders(_commands(spark, location, "create_order"), *tables)
    return _finish(spark, "place_orders", result, target)


def settle_payments(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply payment requests at each order's current total."""
    tables = _t(spark, location, "guest_order", "order_item", "menu_dish", "payment")
    result = W.settle_payments(_commands(spark, location, "create_payment"), *tables)
    return _finish(spark, "settle_payments", result, target)


def reserve_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply booking requests; booked tables become Reserved."""
    tables = _t(spark, location, "guest", "dining_table", "reservation")
    result = W.reserve_tables(_commands(spark, location, "create_reservation"), *tables)
    return _finish(spark, "reserve_tables", result, target)


def set_table_status(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply table-status updates; the last accepted one per table wins."""
    tables = _t(spark, location, "dining_table")
    result = W.set_table_status(_commands(spark, location, "update_table_status"), *tables)
    return _finish(spark, "set_table_status", result, target)


def set_inventory(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply absolute stock settings to existing stock records."""
    tables = _t(spark, location, "ingredient")
    result = W.set_inventory(_commands(spark, location, "update_inventory"), *tables)
    return _finish(spark, "set_inventory", result, target)


def register_admins(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply admin sign-ups to an empty account table."""
    result = W.register_admins(_commands(spark, location, "register_admin"))
    return _finish(spark, "register_admins", result, target)


def admins_by_username(spark: SparkSession, location: str) -> DataFrame:
    """Sign-in lookup of the accounts that the logged admin sign-ups create, by
    folded username, never exposing the password hash."""
    result = W.register_admins(_commands(spark, location, "register_admin"))
    accounts = result.tables["admin"]
    asked = _commands(spark, location, "register_admin").select(fold("username").alias("name_key")) \
        .filter(F.col("name_key").isNotNull()).distinct()
    return accounts.withColumn("name_key", fold("username")).join(asked, "name_key", "left_semi").select(
        "name_key", "admin_id", "username", "access_level"
    )


def register_customers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply customer sign-ups; phones and e-mails stay unique."""
    tables = _t(spark, location, "guest")
    result = W.register_customers(_commands(spark, location, "create_customer"), *tables)
    return _finish(spark, "register_customers", result, target)


def assign_shifts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply shift requests; overlapping shifts are refused."""
    tables = _t(spark, location, "employee", "shift")
    result = W.assign_shifts(_commands(spark, location, "create_shift"), *tables)
    return _finish(spark, "assign_shifts", result, target)


def process_inventory(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Apply stock deductions for orders against global stock."""
    tables = _t(spark, location, "order_item", "menu_dish", "ingredient")
    result = deduct_stock(_commands(spark, location, "process_inventory"), *tables)
    return _finish(spark, "process_inventory", result, target)


def inventory_shortages(spark: SparkSession, location: str) -> DataFrame:
    """The ingredients that ran short for each refused stock deduction, by order line."""
    tables = _t(spark, location, "order_item", "menu_dish", "ingredient")
    ledger = apply_stock_commands(_commands(spark, location, "process_inventory"), *tables)
    return find_shortages(ledger.refused, *tables)


def open_requested_orders(spark: SparkSession, location: str) -> DataFrame:
    """The documents of the orders that valid payment and stock requests name, one row per id asked for."""
    (write_request,) = _t(spark, location, "write_request")
    parsed = Rq.parse_requests(write_request.filter(F.col("kind").isin("create_payment", "process_inventory")))
    asked = materialize(parsed.filter(F.size("errors") == 0).select("seq", F.when(
        F.col("kind") == "create_payment", F.col("order_id")).otherwise(F.col("path_id")).alias("order_id")))
    return open_orders(asked, *_t(spark, location, "guest_order", "order_item", "menu_dish", "guest", "employee"))


def low_stock_after_processing(spark: SparkSession, location: str, target: str | None = None,
                               threshold: int = 10) -> DataFrame:
    """Apply stock deductions and stock settings in one seq order, write the
    ingredient table with the final stock and list what is left at or below the
    reorder threshold."""
    order_item, menu_dish, ingredient = _t(spark, location, "order_item", "menu_dish", "ingredient")
    settings = W.set_inventory(_commands(spark, location, "update_inventory"), ingredient).outcomes \
        .filter(F.col("status") == 200).select("seq", "ingredient_id", "quantity")
    ledger = apply_stock_commands(_commands(spark, location, "process_inventory"), order_item, menu_dish,
                                  ingredient, settings)
    target = target or new_run_folder(spark, "low_stock_after_processing")
    paths = write_result(ledger.outcomes, {"ingredient": with_stock(ingredient, ledger.final_stock)}, target)
    return low_stock(spark.read.parquet(paths["ingredient"]), threshold)


def transaction_log(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write the commit and rollback log of the five transactional write kinds as a
    table in folder `target` and return it."""
    target = target or new_run_folder(spark, "transaction_log")
    t = {n: read_table(spark, location, n) for n in (
        "guest", "employee", "menu_dish", "guest_order", "order_item", "payment", "dining_table",
        "reservation", "shift", "ingredient", "write_request")}
    parsed = materialize(Rq.parse_requests(t["write_request"]))
    jobs = {
        "CREATE_ORDER": lambda: W.place_orders(Rq.commands_of(parsed, "create_order"), t["guest"], t["employee"],
                                               t["menu_dish"], t["guest_order"], t["order_item"]),
        "PROCESS_INVENTORY": lambda: deduct_stock(Rq.commands_of(parsed, "process_inventory"), t["order_item"],
                                                  t["menu_dish"], t["ingredient"]),
        "CREATE_PAYMENT": lambda: W.settle_payments(Rq.commands_of(parsed, "create_payment"), t["guest_order"],
                                                    t["order_item"], t["menu_dish"], t["payment"]),
        "CREATE_RESERVATION": lambda: W.reserve_tables(Rq.commands_of(parsed, "create_reservation"), t["guest"],
                                                       t["dining_table"], t["reservation"]),
        "CREATE_SHIFT": lambda: W.assign_shifts(Rq.commands_of(parsed, "create_shift"), t["employee"], t["shift"]),
    }
    outcomes = {name: result.outcomes for name, result in zip(jobs, side_by_side(spark, *jobs.values()))}
    write_table(build_log(parsed, outcomes), target)
    return spark.read.parquet(target)


# DuckDB statements of the same results over views named like the tables.

AUDIT_PERMISSIONS_SQL = """
SELECT seq, kind, (CASE
  WHEN actor_type IS NULL THEN 401
  WHEN kind = 'create_order' THEN CASE WHEN actor_type = 'employee' AND lower(actor_role) = 'waiter' THEN 200 ELSE 403 END
  WHEN kind = 'create_payment' THEN CASE WHEN actor_type = 'employee' AND lower(actor_role) = 'cashier' THEN 200 ELSE 403 END
  WHEN kind IN ('process_inventory', 'update_inventory')
    THEN CASE WHEN actor_type = 'employee' AND lower(actor_role) = 'chef' THEN 200 ELSE 403 END
  WHEN kind = 'create_shift' THEN CASE WHEN actor_type = 'admin' THEN 200 ELSE 403 END
  WHEN kind = 'register_admin' THEN CASE WHEN actor_type = 'admin' AND actor_access_level = 'Super' THEN 200 ELSE 403 END
  WHEN kind IN ('create_reservation', 'update_table_status', 'create_customer') THEN 200
  ELSE 403 END)::INTEGER AS status
FROM (SELECT DISTINCT * FROM write_request)
"""

LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, received_at FROM write_request),
m AS (SELECT seq, received_at, max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS latest FROM r)
SELECT seq, received_at, date_diff('microsecond', received_at, latest)::BIGINT AS lateness_us
FROM m WHERE latest > received_at
"""


def _replay_into(spark, write_request, tables, admin, target):
    replay = replay_log(write_request, tables, admin)
    side_by_side(spark, *[partial(write_table, df, f"{target}/{name}")
                          for name, df in {"outcomes": replay.outcomes, **replay.tables}.items()])
    return target


def _stored_tables(spark, location):
    return {n: read_table(spark, location, n) for n in STORED_TABLES}


def apply_request_log(spark: SparkSession, location: str, target: str | None = None,
                      through_seq: int | None = None) -> DataFrame:
    """Replay the request log in seq order across all kinds (optionally only up to
    `through_seq`), write the outcomes and every resulting table below `target` and
    return the outcomes (seq, kind, status, new_id)."""
    target = target or new_run_folder(spark, "request_log")
    (write_request,) = _t(spark, location, "write_request")
    if through_seq is not None:
        write_request = write_request.filter(F.col("seq") <= through_seq)
    _replay_into(spark, write_request, _stored_tables(spark, location), None, target)
    return spark.read.parquet(f"{target}/outcomes")


def resume_log(spark: SparkSession, location: str, stopped: str, target: str | None = None) -> DataFrame:
    """Continue a replay that stopped after the highest seq in `stopped` (the folder a
    stopped run wrote), from the tables it wrote; write below `target` and return the
    outcomes of both runs together."""
    target = target or new_run_folder(spark, "request_log_resumed")
    done = spark.read.parquet(f"{stopped}/outcomes")
    last = done.agg(F.max("seq")).first()[0]
    (write_request,) = _t(spark, location, "write_request")
    remaining = write_request.filter(F.col("seq") > F.lit(last)) if last is not None else write_request
    tables = {n: spark.read.parquet(f"{stopped}/{n}") for n in STORED_TABLES}
    _replay_into(spark, remaining, tables, spark.read.parquet(f"{stopped}/admin"), target)
    return done.unionByName(spark.read.parquet(f"{target}/outcomes"))


def resume_request_log(spark: SparkSession, location: str, stop_after: int | None = None) -> DataFrame:
    """Stop a replay after `stop_after` (by default the middle seq of the log), resume
    it from the tables the stopped run wrote and return all outcomes; they equal those
    of one uninterrupted replay."""
    if stop_after is None:
        (write_request,) = _t(spark, location, "write_request")
        stop_after = write_request.agg(F.percentile_approx("seq", 0.5)).first()[0]
    stopped = new_run_folder(spark, "request_log_stopped")
    apply_request_log(spark, location, stopped, stop_after)
    return resume_log(spark, location, stopped)
