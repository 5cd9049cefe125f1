"""Results do not depend on the session time zone."""

from brigade.plans import listings, reports, writes


def test_same_results_in_another_session_zone(spark, sf001):
    jobs = (reports.sales_summary, reports.daily_sales_summary, listings.orders_after, listings.shift_conflicts,
            writes.late_requests)
    before = {job.__name__: sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in jobs}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {job.__name__: sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
