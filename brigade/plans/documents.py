"""Nested document jobs over a table folder, and their JSON exports."""

from pyspark.sql import DataFrame, SparkSession

from brigade.operators import documents as D
from brigade.runtime import new_run_folder
from brigade.sources.sinks import write_json_documents
from brigade.sources.tables import read_table


def _t(spark, location, *names):
    return [read_table(spark, location, n) for n in names]


def order_detail(spark: SparkSession, location: str) -> DataFrame:
    """Each order with customer, employee, priced lines and total due."""
    return D.order_detail(*_t(spark, location, "guest_order", "order_item", "menu_dish", "guest", "employee"))


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Each customer's contact details and orders with payments, newest first."""
    return D.customer_history(*_t(spark, location, "guest", "guest_order", "payment"))


def dish_detail(spark: SparkSession, location: str) -> DataFrame:
    """Each dish with its recipe's ingredients and suppliers."""
    return D.dish_detail(*_t(spark, location, "menu_dish", "ingredient"))


def menu_tree(spark: SparkSession, location: str) -> DataFrame:
    """The whole menu hierarchy."""
    return D.menu_tree(*_t(spark, location, "menu_dish", "branch"))


def export_menu_documents(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per menu (nulls kept) to `target`, or to a new folder
    under the shared checkpoint folder, and return the menu documents."""
    docs = menu_tree(spark, location)
    write_json_documents(docs, target or new_run_folder(spark, "menu_documents"))
    return docs


def export_order_documents(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per order (nulls kept, empty item arrays as []) to
    `target`, or to a new folder under the shared checkpoint folder."""
    docs = order_detail(spark, location)
    write_json_documents(docs, target or new_run_folder(spark, "order_documents"), compression="gzip")
    return docs
