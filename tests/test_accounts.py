"""Guests and their contacts are made up for the test."""

import random

from brigade.functions.components import connect
from brigade.operators.accounts import merge_duplicate_customers
from tests.helpers import table


def people(guests):
    """Groups of guests, by a plain union-find over their contacts."""
    lead = {g[0]: g[0] for g in guests}

    def top(n):
        while lead[n] != n:
            n = lead[n]
        return n

    holder = {}
    for n, _, phone, email, _ in guests:
        for kind, value in (("phone", phone), ("email", email)):
            if value and value.strip():
                a, b = sorted((top(n), top(holder.setdefault((kind, value.rstrip(" ").lower()), n))))
                lead[b] = a
    groups = {}
    for n in lead:
        groups.setdefault(top(n), []).append(n)
    return {lowest: sorted(ids) for lowest, ids in groups.items()}


def test_accounts_equal_a_plain_union_find(spark):
    own = random.Random(1)
    chain = [(n, f"Guest {n}", f"p{n // 2}", f"e{(n + 1) // 2}", None) for n in range(1, 60)]  # each shares with the next
    mixed = [(n, f"Guest {n}", own.choice((None, "", "  ", f"x{own.randrange(90)}", f"X{own.randrange(90)} ")),
              own.choice((None, "", f"m{own.randrange(90)}@a.b", f"M{own.randrange(90)}@A.b  ")), None) for n in range(100, 260)]
    guests = [*chain, *mixed, (300, "Same", "x1", None, None), (301, "Same", "x1", None, None)]
    own.shuffle(guests)
    expected, by_id = people(guests), {g[0]: g for g in guests}
    orders = table(spark, "guest_order", [(n, None, n, 1) for n in (*by_id, 999)])
    bookings = table(spark, "reservation", [(1, 59, 1, None), (2, None, 1, None)])
    found, tables = merge_duplicate_customers(table(spark, "guest", guests), orders, bookings)
    rows = {r["customer_id"]: r for r in found.collect()}
    assert {n: r["merged_ids"] for n, r in rows.items()} == expected and len(expected[1]) == 59
    for n, ids in expected.items():
        first = lambda at: next((by_id[i][at] for i in ids if (by_id[i][at] or "").strip()), None)
        assert (rows[n]["name"], rows[n]["phone"], rows[n]["email"]) == (by_id[n][1], first(2), first(3))
    kept = {i: n for n, ids in expected.items() for i in ids} | {999: 999}
    assert {r["order_id"]: r["customer_id"] for r in tables["guest_order"].collect()} == kept
    assert {r["reservation_id"]: r["customer_id"] for r in tables["reservation"].collect()} == {1: 1, 2: None}
    assert tables["guest"].count() == len(expected) and tables["guest"].columns == ["customer_id", "name", "phone", "email", "created_at"]


def test_no_links(spark):
    assert connect(spark.createDataFrame([], "a long, b long")).count() == 0
