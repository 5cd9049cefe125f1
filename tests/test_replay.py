"""The whole-log replay equals handling the requests one at a time, and a replay
stopped at any seq and resumed gives the same outcomes."""

import os
import threading

import pyarrow.parquet as pq
import pytest
from brigade.operators import requests as Rq
from brigade.plans import writes
from brigade.sources.schemas import STORED_TABLES
from tests import models
from tests.conftest import data_root


def test_replay_matches_sequential_model_and_resumes(spark, scratch):
    location = os.path.join(data_root(), "sf0.001")
    full = {(r.seq): (r.status, r.new_id)
            for r in writes.apply_request_log(spark, location, f"{scratch}/full").collect()}

    parsed = Rq.parse_requests(spark.read.parquet(f"{location}/write_request.parquet"))
    kinds = Rq.COMMAND_FIELDS
    by_kind = {k: [r.asDict(recursive=True) for r in Rq.commands_of(parsed, k).collect()] for k in kinds}
    tables = {n: pq.read_table(f"{location}/{n}.parquet").to_pylist() for n in STORED_TABLES}
    expected, stock, status = models.replay(by_kind, tables)
    assert full == expected

    final_stock = {r.ingredient_id: r.stock_quantity for r in spark.read.parquet(f"{scratch}/full/ingredient").collect()}
    assert final_stock == stock
    final_status = {r.table_id: r.status for r in spark.read.parquet(f"{scratch}/full/dining_table").collect()}
    assert final_status == status

    stop = sorted(expected)[len(expected) // 3]
    writes.apply_request_log(spark, location, f"{scratch}/stopped", stop)
    resumed = {r.seq: (r.status, r.new_id)
               for r in writes.resume_log(spark, location, f"{scratch}/stopped", f"{scratch}/resumed").collect()}
    assert resumed == full
