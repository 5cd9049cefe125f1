"""Listings come back in their documented order."""

from pyspark.sql import functions as F

from brigade.plans import listings, reports


def _keys(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_listing_orders(spark, sf001):
    orders = _keys(listings.list_orders(spark, sf001), "order_time", "order_id")
    non_null = [o for o in orders if o[0] is not None]
    assert non_null == sorted(non_null, key=lambda o: (o[0], o[1]), reverse=True)
    assert all(o[0] is None for o in orders[len(non_null):])

    dishes = _keys(listings.list_dishes(spark, sf001), "category_name", "dish_name", "dish_id")
    assert dishes == sorted(dishes, key=lambda d: (d[0].lower(), d[1].lower(), d[2]))

    stock = _keys(listings.low_stock(spark, sf001), "quantity", "ingredient_id")
    assert stock == sorted(stock) and all(q <= 10 for q, _ in stock)

    top = _keys(reports.popular_dishes(spark, sf001), "total_ordered", "dish_id")
    assert len(top) == 10 and top == sorted(top, key=lambda t: (-t[0], t[1]))

    page = [r.customer_id for r in listings.search_customers(spark, sf001).collect()]
    assert page == sorted(page) and len(page) == 20

    methods = _keys(reports.sales_by_method(spark, sf001), "method_revenue")
    assert methods == sorted(methods, reverse=True)


def test_a_customer_page_is_as_long_as_asked(spark, sf001):
    assert listings.search_customers(spark, sf001, search=None, limit=150).count() == 150
