"""Physical plans: filters reach the Parquet scan, scans read only the needed columns,
and no job relies on a Cartesian product or a row-at-a-time Python function."""

from brigade.operators.requests import validate_requests
from brigade.plans import documents, listings, reports
from brigade.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(listings.orders_after(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_time), GreaterThan(order_time" in text


def test_period_filter_and_pruned_columns(spark, sf001):
    text = plan_text(reports.sales_summary(spark, sf001))
    assert "GreaterThanOrEqual(order_time" in text
    assert "ReadSchema: struct<order_id:bigint,order_time:timestamp_ntz>" in text


def rejected_requests(spark, location):
    return validate_requests(read_table(spark, location, "write_request"))


def test_no_cartesian_products_or_python_rows(spark, sf001):
    for job in (reports.popular_dishes, reports.inventory_usage, documents.order_detail, documents.menu_tree,
                listings.shift_conflicts, listings.overlapping_stored_shifts, rejected_requests):
        text = plan_text(job(spark, sf001))
        assert "CartesianProduct" not in text and "BatchEvalPython" not in text, job.__name__
