"""Grouping by keys that seldom repeat takes more tasks, not larger ones, when a table grows."""

import os
from decimal import Decimal

import pytest

from brigade.operators import common, database, listings, quality, reports
from brigade.plans import documents
from brigade.sources.schemas import STORED_TABLES
from tests.helpers import table
from tests.test_plans import plan_text


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 10, raising=False)
    made_up = {"order_item": [(i, i, 1, 1) for i in range(100)]}
    return {name: table(spark, name, made_up.get(name, [])) for name in STORED_TABLES}


def in_ten_parts(df):
    return ", 10), REPARTITION_BY_NUM" in plan_text(df)


def test_order_totals(tables):
    assert in_ten_parts(reports.order_totals(tables["guest_order"], tables["order_item"], tables["menu_dish"]))


@pytest.mark.parametrize("report", [reports.payment_reconciliation, reports.dish_income])
def test_payments(spark, tables, report):
    payment = table(spark, "payment", [(i, i, Decimal(1), "Cash") for i in range(100)])
    assert in_ten_parts(report(tables["guest_order"], table(spark, "order_item", []), tables["menu_dish"], payment))


def test_ingredient_demand(tables):
    assert in_ten_parts(listings.ingredient_demand(tables["order_item"], tables["menu_dish"], tables["ingredient"]))


@pytest.mark.parametrize("nulls_distinct", [True, False])
def test_unique_keys(tables, nulls_distinct):
    assert in_ten_parts(quality.check_unique_keys(tables, nulls_distinct))


def test_database_tables(tables):
    assert in_ten_parts(database.candidates("order_item", tables))


def test_cleaned_tables(tables, scratch):
    quality.clean_tables(tables, f"{scratch}/clean")
    parts = [f for _, _, files in os.walk(f"{scratch}/clean/order_item") for f in files if f.endswith(".parquet")]
    assert len(parts) >= 5


def test_order_documents_are_compressed(spark, smallest, scratch):
    orders = documents.export_order_documents(spark, smallest, f"{scratch}/orders")
    names = [f for f in os.listdir(f"{scratch}/orders") if f.startswith("part-")]
    assert names and all(f.endswith(".json.gz") for f in names)
    assert spark.read.json(f"{scratch}/orders").count() == orders.count()
