"""Nested documents: empty children give empty arrays, arrays are ordered, and the
JSON export round-trips with null fields kept."""

import datetime as dt
import json
import os

from brigade.operators import documents as D
from brigade.sources.sinks import write_json_documents
from tests.helpers import money, table


def _menu(spark):
    return table(spark, "menu_dish", [
        (3, "Soup", money(4), 20, "Starters", 2, "Lunch", 1, [2, 9, 2]),
        (1, "Stew", None, 10, "Mains", 1, "Dinner", 1, None),
        (2, "Cake", money(3), 11, "Desserts", 1, "Dinner ", 1, []),
        (4, "Tea", money(1), 10, "Mains (old)", 1, "Dinner", 1, [1]),
    ])


def test_order_detail_keeps_orders_without_lines(spark):
    orders = table(spark, "guest_order", [(1, dt.datetime(2025, 1, 1, 12), 1, 1), (2, None, 1, 1), (3, None, 5, 1)])
    guest = table(spark, "guest", [(1, "A", "1", None, None)])
    employee = table(spark, "employee", [(1, "E", money(1), 2, "Waiter", 1)])
    lines = table(spark, "order_item", [(11, 1, 3, 2), (10, 1, 1, 1), (10, 1, 1, 1), (12, 1, 4, 0), (13, 1, 99, 1)])
    docs = {r.order_id: r for r in D.order_detail(orders, lines, _menu(spark), guest, employee).collect()}
    assert set(docs) == {1, 2}
    assert [i.order_item_id for i in docs[1]["items"]] == [10, 11, 12]
    assert [i.subtotal for i in docs[1]["items"]] == [None, money(8), money(0)]
    assert docs[1].total == money(8)
    assert docs[2]["items"] == [] and docs[2].total == money(0)


def test_menu_tree_and_dish_detail(spark, scratch):
    branch = table(spark, "branch", [(1, "North", "Quay ")])
    ingredient = table(spark, "ingredient", [(1, "Leaf", 7, "Farm", None, 3), (2, "Salt", 8, "Mine", "1", None)])
    menus = {r.menu_id: r for r in D.menu_tree(_menu(spark), branch).collect()}
    assert [c.category_id for c in menus[1].categories] == [10, 11]
    assert [d.dish_id for d in menus[1].categories[0].dishes] == [1, 4]
    assert menus[1].categories[0].category_name == "Mains" and menus[1].menu_name == "Dinner"
    assert menus[2].branch.name == "North"
    dishes = {r.dish_id: r for r in D.dish_detail(_menu(spark), ingredient).collect()}
    assert [i.ingredient_id for i in dishes[3].ingredients] == [2]
    assert dishes[1].ingredients == [] and dishes[2].ingredients == []

    out = os.path.join(scratch, "menus")
    write_json_documents(D.menu_tree(_menu(spark), branch), out)
    docs = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json")
            for line in open(os.path.join(out, f))]
    stew = next(d for m in docs for c in m["categories"] for d in c["dishes"] if d["dish_id"] == 1)
    assert "price" in stew and stew["price"] is None


def test_customer_history_order(spark):
    guest = table(spark, "guest", [(1, "A", None, None, None), (2, "B", None, None, None)])
    t = dt.datetime(2025, 1, 1)
    orders = table(spark, "guest_order", [(1, t, 1, 1), (2, t, 1, 1), (3, None, 1, 1), (4, t + dt.timedelta(1), 1, 1)])
    payment = table(spark, "payment", [(9, 2, money(1), "Cash"), (8, 2, money(1), "Card")])
    hist = {r.customer_id: r for r in D.customer_history(guest, orders, payment).collect()}
    assert [(o.order_id, o.payment_id) for o in hist[1].orders] == [(4, None), (2, 8), (2, 9), (1, None), (3, None)]
    assert hist[2].orders == []
