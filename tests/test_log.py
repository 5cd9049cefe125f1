"""The transaction log has one row per admitted command of the five transactional
kinds, carrying that command's outcome."""

from pyspark.sql import functions as F

from brigade.operators import requests as Rq
from brigade.plans import writes


def test_log_rows_follow_outcomes(spark, smallest, scratch):
    log = {r.seq: r for r in writes.transaction_log(spark, smallest).collect()}
    parsed = Rq.parse_requests(spark.read.parquet(f"{smallest}/write_request.parquet"))
    admitted = {r.seq: r.kind for r in parsed.filter(
        (F.col("access_status") == 200) & (F.size("errors") == 0)
        & F.col("kind").isin("create_order", "process_inventory", "create_payment", "create_reservation",
                             "create_shift")).collect()}
    assert set(log) == set(admitted)
    outcomes = {}
    for job, kind in ((writes.place_orders, "create_order"), (writes.settle_payments, "create_payment"),
                      (writes.process_inventory, "process_inventory")):
        outcomes.update({r.seq: r.status for r in job(spark, smallest, f"{scratch}/{kind}").collect()})
    for seq, status in outcomes.items():
        if seq in log:
            row = log[seq]
            assert row.status == status
            assert (row.event, row.level) == (("COMMIT", "info") if status in (200, 201) else ("ROLLBACK", "warn"))
