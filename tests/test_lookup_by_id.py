"""Documents of the ids asked for. Rows are made up for the test."""

import datetime as dt

from brigade.operators import documents, listings, reports
from brigade.plans import writes
from tests.helpers import money, request, table


def world(spark):
    time = dt.datetime(2025, 2, 1, 12)
    return {
        "guest_order": table(spark, "guest_order", [(1, time, 1, 1), (2, time, 1, 1), (3, None, 9, 1), (4, time, 1, 1)]),
        "order_item": table(spark, "order_item", [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 2, 1), (3, 4, 1, 1)]),
        "menu_dish": table(spark, "menu_dish", [(1, "Soup", money(5), 1, "C", 1, "M", 1, [1]), (2, "Pie", None, 1, "C", 1, "M", 1, None)]),
        "guest": table(spark, "guest", [(1, "Eve", "12", None, None)]),
        "employee": table(spark, "employee", [(1, "Ann", money(1), 1, "Chef", 1)]),
    }


def test_requested_orders(spark, scratch):
    pay = '{"order_id": %s, "method": "Cash"}'
    log = [request(1, "create_payment", pay % 1), request(1, "create_payment", pay % 1), request(2, "create_payment", pay % '"1"'),
           request(3, "process_inventory", "{}", " 2 "), request(4, "process_inventory", "{}", "x"), request(5, "create_payment", '{"order_id": 4}'),
           request(6, "process_inventory", "{}", "3", (None, None, None)), request(7, "process_inventory", "{}", "77"),
           request(8, "update_inventory", '{"quantity": 1}', "4")]
    for name, df in {**world(spark), "write_request": table(spark, "write_request", log)}.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    rows = {r["order_id"]: r for r in writes.open_requested_orders(spark, scratch).collect()}
    assert {n: (r["requests"], r["found"]) for n, r in rows.items()} == {1: (2, True), 2: (1, True), 3: (1, False), 77: (1, False)}
    assert (rows[1]["customer_name"], rows[1]["employee_name"], rows[1]["total"], len(rows[1]["items"])) == ("Eve", "Ann", money(10), 2)
    assert rows[2]["items"] == [] and rows[2]["total"] == money(0) and rows[3]["items"] is None and rows[77]["total"] is None


def test_only_the_ids_asked_for(spark):
    t = world(spark)
    ids = spark.createDataFrame([(1,), (1,), (8,), (None,)], "order_id long")
    detail = documents.order_detail(t["guest_order"], t["order_item"], t["menu_dish"], t["guest"], t["employee"], ids)
    assert [r["order_id"] for r in detail.collect()] == [1]
    totals = reports.order_totals(t["guest_order"], t["order_item"], t["menu_dish"], ids)
    assert [tuple(r) for r in totals.collect()] == [(1, money(10))]
    ingredient = table(spark, "ingredient", [(1, "Salt", 1, "A", None, 4)])
    assert [r["order_item_id"] for r in listings.ingredient_demand(t["order_item"], t["menu_dish"], ingredient, ids).collect()] == [1]
    dishes = documents.dish_detail(t["menu_dish"], ingredient, spark.createDataFrame([(2,), (7,)], "dish_id long"))
    assert [r["dish_id"] for r in dishes.collect()] == [2]
    payment = table(spark, "payment", [(1, 1, money(1), "Cash"), (2, 1, money(2), "Cash")])
    chosen = spark.createDataFrame([(2,), (3,)], "payment_id long")
    assert [r["payment_id"] for r in listings.payment_detail(payment, t["guest_order"], t["guest"], t["employee"], chosen).collect()] == [2]
    someone = spark.createDataFrame([(1,)], "customer_id long")
    assert [len(r["orders"]) for r in documents.customer_history(t["guest"], t["guest_order"], payment, someone).collect()] == [4]
