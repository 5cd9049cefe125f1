"""The sales document, sign-in lookups and exported orders. Accounts and payments are made up for the test."""

import datetime as dt
import json

from brigade.operators.reports import sales_report
from brigade.plans import documents, writes
from tests.helpers import money, request, table


def test_sales_report_holds_summary_and_methods(spark):
    at = lambda month, day, hour=12: dt.datetime(2025, month, day, hour)
    orders = table(spark, "guest_order", [(1, at(1, 1, 0), 1, 1), (2, at(1, 31, 23), 1, 1), (3, at(2, 1, 0), 1, 1), (4, None, 1, 1), (5, at(1, 5), 1, 1)])
    payments = table(spark, "payment", [(1, 1, money(5), "Cash"), (2, 1, money(2), " card "), (3, 2, money(9), "CARD"), (4, 3, money(50), "Cash"),
                                        (5, 4, money(60), "Cash"), (6, 2, None, None)])
    row = sales_report(orders, payments, "2025-01-01", "2025-01-31").first()
    assert tuple(row["period"]) == (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert tuple(row["summary"]) == (3, money(16))
    assert [tuple(m) for m in row["by_method"]] == [("Card", 2, money(11)), ("Cash", 1, money(5)), (None, 1, money(0))]
    empty = sales_report(orders, payments, "2024-01-01", "2024-01-31").first()
    assert tuple(empty["summary"]) == (0, money(0)) and empty["by_method"] == []


def test_admins_are_found_by_username_without_their_hash(spark, scratch):
    body = lambda name: json.dumps({"username": name, "password_hash": "made-up-hash", "access_level": "Normal"})
    boss = ("admin", None, "Super")
    rows = [request(1, "register_admin", body("Ada"), actor=boss), request(2, "register_admin", body("ada"), actor=boss),
            request(3, "register_admin", body("Bo"), actor=boss), request(4, "register_admin", "{", actor=boss)]
    table(spark, "write_request", rows).write.parquet(f"{scratch}/write_request.parquet")
    found = writes.admins_by_username(spark, scratch)
    assert "password_hash" not in found.columns
    assert sorted((r["name_key"], r["username"]) for r in found.collect()) == [("ada", "Ada"), ("bo", "Bo")]


def test_exported_orders_read_back(spark, smallest, scratch):
    orders = documents.export_order_documents(spark, smallest, f"{scratch}/orders")
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/orders").collect()]
    assert len(lines) == orders.count() and all(line.keys() == set(orders.columns) for line in lines)
    expected = {r["order_id"]: (r["total"], [i["order_item_id"] for i in r["items"]]) for r in orders.collect()}
    assert {x["order_id"]: (money(x["total"]), [i["order_item_id"] for i in x["items"]]) for x in lines} == expected
