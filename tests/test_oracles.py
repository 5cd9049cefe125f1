"""Every job that has a DuckDB statement returns exactly the statement's rows."""

import pytest

from brigade.plans import listings, planning, quality, reports, writes
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (reports.sales_summary, reports.SALES_SUMMARY_SQL),
    (reports.sales_by_method, reports.SALES_BY_METHOD_SQL),
    (reports.daily_sales_summary, reports.DAILY_SALES_SUMMARY_SQL),
    (reports.popular_dishes, reports.POPULAR_DISHES_SQL),
    (reports.popular_dishes_by_branch, reports.POPULAR_DISHES_BY_BRANCH_SQL),
    (reports.inventory_usage, reports.INVENTORY_USAGE_SQL),
    (reports.order_summary, reports.ORDER_SUMMARY_SQL),
    (reports.order_totals, reports.ORDER_TOTALS_SQL),
    (reports.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
    (reports.unpaid_orders, reports.UNPAID_ORDERS_SQL),
    (reports.branch_sales, reports.BRANCH_SALES_SQL),
    (reports.supplier_reorder_list, reports.SUPPLIER_REORDER_LIST_SQL),
    (reports.table_bookings_by_day, reports.TABLE_BOOKINGS_BY_DAY_SQL),
    (reports.dish_income, reports.DISH_INCOME_SQL),
    (listings.list_orders, listings.LIST_ORDERS_SQL),
    (listings.list_orders_for_customer_day, listings.LIST_ORDERS_FOR_CUSTOMER_DAY_SQL),
    (listings.list_payments, listings.LIST_PAYMENTS_SQL),
    (listings.list_payments_by_method, listings.LIST_PAYMENTS_BY_METHOD_SQL),
    (listings.search_customers, listings.SEARCH_CUSTOMERS_SQL),
    (listings.customer_page_info, listings.CUSTOMER_PAGE_INFO_SQL),
    (listings.list_reservations, listings.LIST_RESERVATIONS_SQL),
    (listings.list_tables, listings.LIST_TABLES_SQL),
    (listings.list_inventory, listings.LIST_INVENTORY_SQL),
    (listings.low_stock, listings.LOW_STOCK_SQL),
    (listings.list_dishes, listings.LIST_DISHES_SQL),
    (listings.list_categories, listings.LIST_CATEGORIES_SQL),
    (listings.list_shifts, listings.LIST_SHIFTS_SQL),
    (listings.list_shifts_for_employee, listings.LIST_SHIFTS_FOR_EMPLOYEE_SQL),
    (listings.orders_after, listings.ORDERS_AFTER_SQL),
    (listings.dishes_by_prefix, listings.DISHES_BY_PREFIX_SQL),
    (listings.customers_by_phone, listings.CUSTOMERS_BY_PHONE_SQL),
    (listings.employees_by_name, listings.EMPLOYEES_BY_NAME_SQL),
    (listings.customer_keys_in_orders, listings.CUSTOMER_KEYS_IN_ORDERS_SQL),
    (listings.dish_keys_in_order_lines, listings.DISH_KEYS_IN_ORDER_LINES_SQL),
    (listings.payment_detail, listings.PAYMENT_DETAIL_SQL),
    (listings.overlapping_stored_shifts, listings.OVERLAPPING_STORED_SHIFTS_SQL),
    (listings.ingredient_demand, listings.INGREDIENT_DEMAND_SQL),
    (listings.reservation_clashes, listings.RESERVATION_CLASHES_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (writes.audit_permissions, writes.AUDIT_PERMISSIONS_SQL),
    (writes.late_requests, writes.LATE_REQUESTS_SQL),
    (planning.dishes_ordered_together, planning.DISHES_ORDERED_TOGETHER_SQL),
    (planning.staffing_by_hour, planning.STAFFING_BY_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, job, sql, folder):
    import os

    from tests.conftest import data_root

    location = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, location).collect(), duckdb_rows(location, sql))
