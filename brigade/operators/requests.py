"""The write-request log: access audit, body validation and typed commands.

Each logged request names a kind, an optional id from the request path, a JSON body
and the signed-in actor. A request's outcome is decided in this order: 401 without a
signed-in actor, 403 when the actor lacks the role its kind needs, 400 when the body
breaks a rule, and only then the kind's own checks. Identical repeated log rows
(same seq) count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.ordered import running_aggregate
from brigade.functions.requests import (
    BODY,
    EMAIL_SHAPE,
    INT_MAX,
    LONG_MAX,
    body_is_object,
    extract_fields,
    instant_value,
    integer_value,
    is_missing_or_null,
    parse_body,
    path_integer,
    text_value,
    whole_number,
)

BODY_FIELDS = (
    "customer_id", "employee_id", "order_id", "table_id", "method", "status", "access_level",
    "reservation_time", "start_time", "end_time", "quantity", "name", "username", "password_hash",
    "phone", "email",
)

KINDS = (
    "create_order", "create_payment", "process_inventory", "create_reservation",
    "update_table_status", "create_shift", "update_inventory", "create_customer", "register_admin",
)
PATH_KINDS = ("update_table_status", "process_inventory", "update_inventory")

# Exact enumerations accepted in request bodies.
PAYMENT_METHODS = ("Cash", "Card", "Online")
TABLE_STATUSES = ("Available", "Occupied", "Reserved")
ACCESS_LEVELS = ("Super", "Normal")

# Employee role each kind needs (compared ignoring case); admins never hold these.
ROLE_NEEDED = {
    "create_order": "waiter",
    "create_payment": "cashier",
    "process_inventory": "chef",
    "update_inventory": "chef",
}
OPEN_TO_ANY_ACTOR = ("create_reservation", "update_table_status", "create_customer")


def distinct_requests(write_request: DataFrame) -> DataFrame:
    """One row per seq; rows that share a seq are identical copies.

    The log is spread over as many partitions as the cluster has cores first: body
    parsing, which follows, costs far more per row than its bytes suggest, so the
    partitions must not be merged by size.
    """
    cores = write_request.sparkSession.sparkContext.defaultParallelism
    return write_request.repartition(cores, "seq").dropDuplicates(["seq"])


def permission_status() -> F.Column:
    """200, 401 or 403 for a request row under the route policy."""
    actor = F.col("actor_type")
    role = F.lower(F.col("actor_role"))
    kind = F.col("kind")
    status = F.lit(403)
    for k, needed in ROLE_NEEDED.items():
        status = F.when((kind == k) & (actor == "employee") & (role == needed), F.lit(200)).otherwise(status)
    status = F.when((kind == "create_shift") & (actor == "admin"), F.lit(200)).otherwise(status)
    status = F.when(
        (kind == "register_admin") & (actor == "admin") & (F.col("actor_access_level") == "Super"), F.lit(200)
    ).otherwise(status)
    status = F.when(kind.isin(*OPEN_TO_ANY_ACTOR), F.lit(200)).otherwise(status)
    return F.when(actor.isNull(), F.lit(401)).otherwise(status).cast("int")


def audit_permissions(write_request: DataFrame) -> DataFrame:
    """Label each logged request with the access status its route policy gives the
    actor. Body validity plays no part; this labels data and grants nothing."""
    return distinct_requests(write_request).select("seq", "kind", permission_status().alias("status"))


def _id_ok(name):
    value = integer_value(name, 1)
    return value, value.isNotNull()


def _enum_ok(name, allowed):
    value = text_value(name)
    return value, value.isNotNull() & value.isin(*allowed)


def _text_ok(name, low, high):
    value = text_value(name)
    n = F.length(value)
    return value, value.isNotNull() & (n >= low) & (n <= high)


def _optional_text_ok(name, high, shape=None):
    value = text_value(name)
    ok = value.isNotNull() & (F.length(value) <= high)
    if shape is not None:
        ok = ok & ((value == "") | value.rlike(shape))
    return value, is_missing_or_null(name) | ok


def _instant_ok(name):
    value = instant_value(text_value(name))
    return value, value.isNotNull()


def parse_requests(write_request: DataFrame) -> DataFrame:
    """Distinct requests with their access status, the sorted distinct names of the
    fields that break a rule (empty when valid) and every typed body field.

    Unknown fields are ignored and missing required fields fail. Integers may be
    JSON numbers or numeric texts of integer value; ids must be at least 1. Of a key that
    a body repeats the last value counts, which is a setting of the session.
    """
    write_request.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    df = distinct_requests(write_request).withColumn(BODY, parse_body("body"))
    df = extract_fields(df, BODY_FIELDS).withColumn("_is_object", body_is_object())
    kind = F.col("kind")

    customer_id, customer_ok = _id_ok("customer_id")
    employee_id, employee_ok = _id_ok("employee_id")
    order_id, order_ok = _id_ok("order_id")
    table_id, table_ok = _id_ok("table_id")
    method, method_ok = _enum_ok("method", PAYMENT_METHODS)
    new_status, status_ok = _enum_ok("status", TABLE_STATUSES)
    access_level, access_ok = _enum_ok("access_level", ACCESS_LEVELS)
    reservation_time, reservation_time_ok = _instant_ok("reservation_time")
    start_time, start_ok = _instant_ok("start_time")
    end_time, end_ok = _instant_ok("end_time")
    end_after_start = end_ok & (~start_ok | (end_time > start_time))
    quantity = integer_value("quantity", 0, INT_MAX)
    quantity_ok = quantity.isNotNull()
    name, name_ok = _text_ok("name", 1, 100)
    username, username_ok = _text_ok("username", 1, 50)
    password_hash, password_ok = _text_ok("password_hash", 1, 1 << 30)
    phone, phone_ok = _optional_text_ok("phone", 15)
    email, email_ok = _optional_text_ok("email", 100, EMAIL_SHAPE)
    path_id = path_integer("path_id")

    df = df.withColumn(
        "_items",
        F.expr(
            f"""transform(try_variant_get({BODY}, '$.items', 'array<variant>'), e -> named_struct(
                'is_object', coalesce(startswith(schema_of_variant(e), 'OBJECT'), false),
                'dish_type', schema_of_variant(variant_get(e, '$.dish_id')),
                'dish_number', try_variant_get(e, '$.dish_id', 'decimal(38,18)'),
                'quantity_type', schema_of_variant(variant_get(e, '$.quantity')),
                'quantity_number', try_variant_get(e, '$.quantity', 'decimal(38,18)')))"""
        ),
    )

    typed_items = F.transform(
        "_items",
        lambda e: F.struct(
            F.when(e["is_object"], whole_number(e["dish_type"], e["dish_number"], 1, LONG_MAX))
            .cast("long").alias("dish_id"),
            F.when(e["is_object"], whole_number(e["quantity_type"], e["quantity_number"], 1, INT_MAX))
            .cast("int").alias("quantity"),
        ),
    )
    items_ok = (
        F.coalesce(F.size("_items") > 0, F.lit(False))
        & F.coalesce(F.forall(typed_items, lambda x: x["dish_id"].isNotNull() & x["quantity"].isNotNull()), F.lit(False))
    )

    checks = {
        "create_order": [("customer_id", customer_ok), ("employee_id", employee_ok), ("items", items_ok)],
        "create_payment": [("order_id", order_ok), ("method", method_ok)],
        "create_reservation": [("customer_id", customer_ok), ("table_id", table_ok),
                               ("reservation_time", reservation_time_ok)],
        "create_shift": [("employee_id", employee_ok), ("start_time", start_ok), ("end_time", end_after_start)],
        "update_table_status": [("status", status_ok), ("path_id", path_id.isNotNull())],
        "process_inventory": [("path_id", path_id.isNotNull())],
        "update_inventory": [("quantity", quantity_ok), ("path_id", path_id.isNotNull())],
        "create_customer": [("name", name_ok), ("phone", phone_ok), ("email", email_ok)],
        "register_admin": [("username", username_ok), ("password_hash", password_ok),
                           ("access_level", access_ok)],
    }
    errors = F.array().cast("array<string>")
    for k, rules in checks.items():
        failed = F.array_compact(F.array(*[F.when(~ok, F.lit(field)) for field, ok in rules]))
        errors = F.when(kind == k, failed).otherwise(errors)
    errors = F.when(~kind.isin(*KINDS), F.array(F.lit("kind"))).otherwise(errors)
    errors = F.when(~F.col("_is_object"), F.array(F.lit("body"))).otherwise(F.array_sort(F.array_distinct(errors)))

    return df.select(
        "seq", "received_at", "kind", permission_status().alias("access_status"),
        errors.alias("errors"),
        customer_id.alias("customer_id"),
        employee_id.alias("employee_id"),
        typed_items.alias("items"),
        order_id.alias("order_id"),
        method.alias("method"),
        table_id.alias("table_id"),
        reservation_time.alias("reservation_time"),
        new_status.alias("new_status"),
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        quantity.cast("int").alias("quantity"),
        name.alias("name"),
        phone.alias("phone"),
        email.alias("email"),
        username.alias("username"),
        password_hash.alias("password_hash"),
        access_level.alias("access_level"),
        path_id.alias("path_id"),
    )


def validate_requests(write_request: DataFrame) -> DataFrame:
    """Requests that break a rule, each with the sorted names of its failing fields.
    A body that is not a JSON object gives only ["body"]."""
    return rejected(parse_requests(write_request))


def rejected(parsed: DataFrame) -> DataFrame:
    """The parsed requests that break a rule: seq, kind, errors."""
    return parsed.filter(F.size("errors") > 0).select("seq", "kind", "errors")


def valid_commands(parsed: DataFrame, kind: str) -> DataFrame:
    """The parsed requests of one kind that break no rule, with the kind's typed fields."""
    valid = parsed.filter((F.col("kind") == kind) & (F.size("errors") == 0))
    return valid.select("seq", "received_at", *COMMAND_FIELDS[kind])


# Typed command columns of each kind.
COMMAND_FIELDS = {
    "create_order": ("customer_id", "employee_id", "items"),
    "create_payment": ("order_id", "method"),
    "create_reservation": ("customer_id", "table_id", "reservation_time"),
    "update_table_status": ("path_id", "new_status"),
    "create_shift": ("employee_id", "start_time", "end_time"),
    "process_inventory": ("path_id",),
    "update_inventory": ("path_id", "quantity"),
    "create_customer": ("name", "phone", "email"),
    "register_admin": ("username", "password_hash", "access_level"),
}


def gate_status() -> F.Column:
    """The status decided before a kind's own checks: 401 or 403 from the access
    policy, else 400 for a body that breaks a rule; null when the command proceeds."""
    return (
        F.when(F.col("access_status") != 200, F.col("access_status"))
        .when(F.size("errors") > 0, F.lit(400))
        .cast("int")
    )


def commands_of(parsed: DataFrame, kind: str) -> DataFrame:
    """Commands of one kind: seq, received_at, gate (the early status or null) and
    the kind's typed fields."""
    return parsed.filter(F.col("kind") == kind).select(
        "seq", "received_at", gate_status().alias("gate"), *COMMAND_FIELDS[kind]
    )


def late_requests(write_request: DataFrame) -> DataFrame:
    """Requests received before some request with a lower seq, and by how long (whole
    microseconds after this request the latest earlier-seq request was received)."""
    requests = distinct_requests(write_request).select("seq", "received_at")
    latest = running_aggregate(requests.withColumn("_t", F.col("received_at")), "_t", "seq", "_latest_before",
                               how="max", inclusive=False)
    return latest.filter(F.col("_latest_before") > F.col("received_at")).select(
        "seq", "received_at",
        F.expr("timestampdiff(MICROSECOND, received_at, _latest_before)").cast("long").alias("lateness_us"),
    )
