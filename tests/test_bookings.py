"""Bookings and tables are made up for the test."""

import datetime as dt
import random

from brigade.operators.bookings import resolve_double_bookings
from brigade.plans import planning
from brigade.sources.schemas import SCHEMAS
from tests.helpers import table

NOON = dt.datetime(2025, 5, 1, 12)


def moves_one_by_one(reservations, tables):
    """The moves that a host would make with one list of bookings, in order of reservation_id."""
    room = {t: (branch, capacity) for t, capacity, _, branch in tables}
    held, extra = set(), []
    for r, _, t, time in sorted(reservations):
        if (t, time) in held:
            extra.append((r, t, time))
        held.add((t, time))
    moves = {}
    for r, t, time in extra:
        free = [(c, other) for other, (branch, c) in room.items()
                if t in room and branch == room[t][0] and c >= room[t][1] and (other, time) not in held]
        moves[r] = min(free)[1] if free else None
        held.add((moves[r], time))
    return moves


def test_moves_equal_those_made_one_by_one(spark):
    draw = random.Random(5)
    tables = [(n, draw.choice([0, 2, 2, 4, 4, 6, 8]), "Available", n % 3) for n in range(1, 31)]
    times = [NOON + dt.timedelta(minutes=15 * n) for n in range(4)]
    popular = [1, 2, 3, 4, 5, 6, 99]
    bookings = [(n, draw.randrange(9), draw.choice(popular if n % 2 else range(1, 33)), draw.choice(times[:2] if n % 3 else times)) for n in range(1, 301)]
    moves, moved = resolve_double_bookings(table(spark, "reservation", bookings), table(spark, "dining_table", tables))
    expected = moves_one_by_one(bookings, tables)
    assert {r["reservation_id"]: r["new_table_id"] for r in moves.collect()} == expected
    assert None in expected.values() and len(set(expected.values())) > 10
    assert sorted(map(tuple, moved.collect())) == [(r, c, expected.get(r) or t, time) for r, c, t, time in bookings]


def test_nothing_to_move(spark):
    tables = table(spark, "dining_table", [(1, 2, None, 1)])
    for bookings in ([], [(1, 1, 1, NOON), (2, 1, 1, NOON + dt.timedelta(hours=1))]):
        moves, moved = resolve_double_bookings(table(spark, "reservation", bookings), tables)
        assert moves.isEmpty() and sorted(map(tuple, moved.collect())) == bookings
    moves, _ = resolve_double_bookings(table(spark, "reservation", [(1, 1, 1, NOON), (2, 1, 1, NOON)]), table(spark, "dining_table", []))
    assert [r["new_table_id"] for r in moves.collect()] == [None]


def test_stored_bookings_are_written_with_their_new_tables(spark, sf001, scratch):
    moves = {r["reservation_id"]: r for r in planning.resolve_double_bookings(spark, sf001, f"{scratch}/out").collect()}
    before = [tuple(r) for r in planning._t(spark, sf001, "reservation")[0].collect()]
    tables = [tuple(r) for r in planning._t(spark, sf001, "dining_table")[0].collect()]
    assert {n: r["new_table_id"] for n, r in moves.items()} == moves_one_by_one(before, tables)
    written = spark.read.schema(SCHEMAS["reservation"]).parquet(f"{scratch}/out/reservation").collect()
    assert len(written) == len(before)
    settled = [(r["table_id"], r["reservation_time"]) for r in written
               if r["reservation_id"] not in moves or moves[r["reservation_id"]]["new_table_id"]]
    assert len(settled) == len(set(settled))
