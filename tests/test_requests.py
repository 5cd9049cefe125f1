"""Access audit and body validation of the request log, on made-up requests."""

from brigade.operators.requests import KINDS, audit_permissions, commands_of, parse_requests, validate_requests
from brigade.plans import writes
from tests.helpers import request, table

WAITER = ("employee", "Waiter", None)
CHEF = ("employee", "chef", None)
SUPER = ("admin", None, "Super")
NORMAL = ("admin", None, "Normal")


def errors_of(spark, rows):
    df = table(spark, "write_request", rows)
    return {r.seq: r.errors for r in validate_requests(df).collect()}


def test_permissions_follow_the_route_policy(spark):
    rows = [
        request(1, "create_order", "{}", actor=SUPER),        # admins never hold employee roles
        request(2, "create_order", "{}", actor=("employee", "WAITER", None)),
        request(3, "create_payment", "{}", actor=WAITER),
        request(4, "create_order", "{}", actor=(None, None, None)),
        request(5, "register_admin", "{}", actor=NORMAL),
        request(6, "register_admin", "{}", actor=SUPER),
        request(7, "create_shift", "{}", actor=NORMAL),
        request(8, "create_shift", "{}", actor=CHEF),
        request(9, "update_inventory", "{}", actor=CHEF),
        request(10, "create_customer", "{}", actor=CHEF),
        request(10, "create_customer", "{}", actor=CHEF),     # an identical repeat counts once
    ]
    got = {r.seq: r.status for r in audit_permissions(table(spark, "write_request", rows)).collect()}
    assert got == {1: 403, 2: 200, 3: 403, 4: 401, 5: 403, 6: 200, 7: 200, 8: 403, 9: 200, 10: 200}


def test_every_failing_field_is_reported(spark):
    # Names, e-mails, usernames and password hashes below are made up for the test.
    rows = [
        request(1, "create_order", '{"customer_id": "12", "employee_id": 3, "items": [{"dish_id": 1, "quantity": 2}]}'),
        request(2, "create_order", '{"customer_id": 0, "items": []}'),
        request(3, "create_order", '{"customer_id": 2.5, "employee_id": "x", "items": [{"dish_id": 1}]}'),
        request(4, "create_order", '{"customer_id": 1, "employee_id": 1, "items": [{"dish_id": 1, "quantity": "two"}]}'),
        request(5, "create_order", '{"customer_id": 1, "employee_id": 1, "items": [{"dish_id": 1, "quantity": 3.0}], "note": "x"}'),
        request(6, "create_payment", '{"order_id": 7, "method": "cash"}'),
        request(7, "create_payment", '{"order_id": 7'),                      # cut off mid-JSON
        request(8, "create_payment", '[1, 2]'),
        request(9, "create_shift", '{"employee_id": 1, "start_time": "2025-01-01T10:00:00", "end_time": "2025-01-01T10:00:00"}'),
        request(10, "create_shift", '{"employee_id": 1, "start_time": "2025-01-01T10:00:00+05:00", "end_time": "2025-01-01T06:00:00Z"}'),
        request(11, "create_reservation", '{"customer_id": 1, "table_id": 1, "reservation_time": "2025-01-01 19:00:00"}'),
        request(12, "create_reservation", '{"customer_id": 1, "table_id": 1, "reservation_time": "2025-13-41T25:00:00"}'),
        request(13, "create_reservation", '{"customer_id": 1, "table_id": 1, "reservation_time": "2025-06-01"}'),
        request(14, "update_table_status", '{"status": "available"}', path_id=" 12 "),
        request(15, "update_table_status", '{"status": "Occupied"}', path_id="12x"),
        request(16, "process_inventory", "{}", path_id="40"),
        request(17, "update_inventory", '{"quantity": -1}', path_id="3"),
        request(18, "update_inventory", '{"quantity": 0}', path_id="3"),
        request(19, "create_customer", '{"name": "", "phone": "0123456789012345", "email": "Ana Lu@post.test"}'),
        request(20, "create_customer", '{"name": "Ana", "phone": "", "email": ""}'),
        request(21, "create_customer", '{"name": "Ana", "phone": null, "email": "ana@post.test"}'),
        request(22, "register_admin", '{"username": "boss", "password_hash": "x1", "access_level": "super"}'),
        request(23, "register_admin", '{"username": "boss", "password_hash": "x1", "access_level": "Super"}'),
        request(24, "create_payment", '{"order_id": 7, "method": true}'),
    ]
    assert errors_of(spark, rows) == {
        2: ["customer_id", "employee_id", "items"],
        3: ["customer_id", "employee_id", "items"],
        4: ["items"],
        6: ["method"],
        7: ["body"],
        8: ["body"],
        9: ["end_time"],
        11: ["reservation_time"],
        12: ["reservation_time"],
        14: ["status"],
        15: ["path_id"],
        17: ["quantity"],
        19: ["email", "name", "phone"],
        22: ["access_level"],
        24: ["method"],
    }


def test_typed_commands(spark):
    rows = [
        request(1, "create_order", '{"customer_id": "12", "employee_id": 3, "items": [{"dish_id": 4, "quantity": 2}, {"dish_id": 4, "quantity": "1"}]}'),
        request(2, "create_shift", '{"employee_id": 1, "start_time": "2025-01-01T10:00:00+05:00", "end_time": "2025-01-01T06:00:00Z"}', actor=SUPER),
        request(3, "update_table_status", '{"status": "Occupied"}', path_id=" 12 "),
    ]
    parsed = parse_requests(table(spark, "write_request", rows))
    order = commands_of(parsed, "create_order").first()
    assert (order.customer_id, order.employee_id, [tuple(i) for i in order["items"]]) == (12, 3, [(4, 2), (4, 1)])
    assert order.gate is None
    shift = commands_of(parsed, "create_shift").first()
    assert str(shift.start_time) == "2025-01-01 05:00:00" and str(shift.end_time) == "2025-01-01 06:00:00"
    status = commands_of(parsed, "update_table_status").first()
    assert (status.path_id, status.new_status) == (12, "Occupied")


def test_body_must_be_one_object_and_numbers_whole(spark):
    rows = [
        request(1, "update_table_status", '{"status": "Occupied"} junk', path_id="1"),
        request(2, "update_table_status", '{"status": "Occupied"}] junk', path_id="1"),
        request(3, "update_table_status", '{"status": "Occupied"}, {}', path_id="1"),
        request(4, "update_table_status", '  {"status": "Occupied"}  ', path_id="1"),
        request(5, "create_payment", '{"order_id": 7.0000001, "method": "Cash"}'),
        request(6, "create_payment", '{"order_id": "7.0000001", "method": "Cash"}'),
        request(7, "create_payment", '{"order_id": 9223372036854775807, "method": "Cash"}'),
        request(8, "create_payment", ""),
        request(9, "create_payment", None),
    ]
    assert errors_of(spark, rows) == {1: ["body"], 2: ["body"], 3: ["body"], 5: ["order_id"], 6: ["order_id"],
                                      8: ["body"], 9: ["body"]}


def test_a_repeated_key_counts_with_its_last_value(spark):
    body = '{"order_id": 0, "method": "Cash", "order_id": 7}'
    log = table(spark, "write_request", [request(1, "create_payment", body)])
    assert [(r["errors"], r["order_id"]) for r in parse_requests(log).collect()] == [([], 7)]


def test_valid_commands_and_rejected_requests_are_written(spark, smallest, scratch):
    target = f"{scratch}/validated"
    returned = writes.validate_requests(spark, smallest, target).count()
    written = {kind: spark.read.parquet(f"{target}/{kind}") for kind in (*KINDS, "rejected")}
    log = spark.read.parquet(f"{smallest}/write_request.parquet")
    assert written["rejected"].count() == returned > 0
    assert sum(df.count() for df in written.values()) == log.select("seq").distinct().count()
    assert dict(written["create_payment"].dtypes)["order_id"] == "bigint"
