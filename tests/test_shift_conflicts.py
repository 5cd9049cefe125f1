"""Proposed shifts against stored shifts, compared with checking every pair."""

import os

from brigade.plans import listings
from tests.conftest import data_root


def test_conflicts_equal_all_pairs_check(spark):
    location = os.path.join(data_root(), "sf0.1")
    proposed = listings.proposed_shifts(spark.read.parquet(f"{location}/write_request.parquet")).collect()
    stored = {}
    for s in spark.read.parquet(f"{location}/shift.parquet").collect():
        stored.setdefault(s.employee_id, []).append(s)
    expected = sorted((p.seq, s.shift_id) for p in proposed for s in stored.get(p.employee_id, [])
                      if s.start_time < p.end_time and p.start_time < s.end_time)
    got = sorted((r.seq, r.shift_id) for r in listings.shift_conflicts(spark, location).collect())
    assert got == expected and expected
