"""Rows are made up for the test."""

from brigade.operators.database import build_database_tables
from brigade.sources.schemas import STORED_TABLES
from tests.helpers import money, table

ROWS = {
    "branch": [(1, "North", "Oslo"), (2, "South", None)],
    "employee": [(1, "Ann", money(10), 1, "Chef", 1), (2, "Bo", money(0), 1, "Cook", 1), (3, "Cy", None, 2, "chef ", 1), (4, "Di", None, 1, "Chef", 2)],
    "menu_dish": [(1, "Soup", money(5), 1, "Warm", 1, "Lunch", 1, [1, 1, 2, 9, None]), (2, "Cake", money(5), 2, "Sweet", 2, "Dinner", 2, [1]),
                  (3, "Pie", money(0), 1, "Other", 1, "Other", 2, None)],
    "ingredient": [(1, "Salt", 1, "A", "55", 4), (2, "Egg", 2, "B", "55 ", 7), (3, "Milk", 1, "Z", None, -1), (4, "Oil", 1, "A", None, None)],
    "dining_table": [(1, 4, "Available", 1), (2, 4, "taken", 1)],
    "guest": [(1, "Eve", "1", None, None), (2, "x" * 101, None, None, None)],
    "guest_order": [(1, None, 1, 1), (2, None, 2, 1), (3, None, 1, 3)],
    "order_item": [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 2, 1), (3, 2, 1, 1), (4, 1, 1, None)],
    "payment": [(3, 1, money(5), "Cash"), (1, 1, money(0), "Cash"), (2, 1, money(5), "Card"), (4, 8, money(5), "Card")],
    "reservation": [],
    "shift": [],
}


def test_refusals_pass_on_to_what_refers_to_them(spark, scratch):
    counts = build_database_tables({name: table(spark, name, ROWS[name]) for name in STORED_TABLES}, f"{scratch}/database")
    found = {r["table_name"]: (r["candidates"], r["loaded"], r["refused"]) for r in counts.collect()}
    assert found == {
        "role": (2, 1, 1), "branch": (2, 1, 1), "employee": (4, 1, 3), "shift": (0, 0, 0), "customer": (2, 1, 1), "dining_table": (2, 1, 1),
        "reservation": (0, 0, 0), "menu": (2, 1, 1), "menu_category": (2, 1, 1), "menu_dish": (3, 1, 2), "supplier": (2, 1, 1),
        "ingredient": (4, 3, 1), "inventory": (3, 1, 2), "menu_dish_ingredient": (4, 1, 3), "orders": (3, 1, 2), "order_item": (4, 2, 2),
        "payment": (4, 1, 3)}
    reasons = lambda name: {r[0]: [tuple(x) for x in r["reasons"]] for r in spark.read.parquet(f"{scratch}/database/{name}").where("refused = 'true'").collect()}
    assert reasons("branch") == {2: [("location", "not_null")]}
    assert reasons("menu") == {2: [("branch_id", "reference")]} and reasons("menu_category") == {2: [("menu_id", "reference")]}
    assert reasons("menu_dish") == {2: [("category_id", "reference")], 3: [("price", "check")]}
    assert reasons("role") == {2: [("role_name", "unique")]}
    assert reasons("employee") == {2: [("salary", "check")], 3: [("role_id", "reference")], 4: [("branch_id", "reference")]}
    assert reasons("payment") == {1: [("amount", "check")], 3: [("order_id", "unique")], 4: [("order_id", "reference")]}
