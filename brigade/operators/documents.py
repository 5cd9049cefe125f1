"""Nested documents: orders, customer histories, dishes and the menu tree.

Children are aggregated per parent first and then left-joined to the parents, so a
parent without children gets an empty array (never null and never a phantom null
element). Arrays are ordered by id with sort_array on structs whose first field is
the id, or with an explicit comparator where the order is richer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from brigade.operators.common import distinct_lines, only, recipe_bridge


def _empty_if_null(col: str, element_type) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast(ArrayType(element_type, True)))


def order_items(order_item: DataFrame, menu_dish: DataFrame) -> DataFrame:
    """Per order: its distinct lines whose dish exists, with current name and price and
    subtotal = quantity * price, sorted by order_item_id."""
    dishes = menu_dish.select("dish_id", "dish_name", "price")
    lines = distinct_lines(order_item, by_order=True).join(dishes, "dish_id")
    element = F.struct(
        "order_item_id",
        "dish_id",
        "dish_name",
        "price",
        "quantity",
        (F.col("quantity") * F.col("price")).cast("decimal(21,2)").alias("subtotal"),
    )
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_list(element)).alias("items"))


def order_detail(guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame,
                 guest: DataFrame, employee: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each order whose customer and employee exist, with its priced lines and the
    total due (as order_totals gives). With `ids` (order_id), only those orders."""
    guest_order, order_item = only(guest_order, ids, "order_id"), only(order_item, ids, "order_id")
    customers = guest.select(
        "customer_id", F.col("name").alias("customer_name"), F.col("phone").alias("customer_phone")
    )
    employees = employee.select("employee_id", F.col("name").alias("employee_name"))
    items = order_items(order_item, menu_dish)
    element_type = items.schema["items"].dataType.elementType
    # The total due counts lines with a quantity of at least 1 and a price, exactly
    # as order_totals does, but from the lines already gathered for the document.
    due = F.aggregate(
        F.filter("items", lambda x: (x["quantity"] >= 1) & x["subtotal"].isNotNull()),
        F.lit(0).cast("decimal(31,2)"),
        lambda acc, x: (acc + x["subtotal"]).cast("decimal(31,2)"),
    )
    return (
        guest_order.join(customers, "customer_id")
        .join(employees, "employee_id")
        .join(items, "order_id", "left")
        .select(
            "order_id", "order_time", "customer_id", "customer_name", "customer_phone",
            "employee_id", "employee_name",
            _empty_if_null("items", element_type).alias("items"),
            F.coalesce(due, F.lit(0).cast("decimal(31,2)")).alias("total"),
        )
    )


def open_orders(asked: DataFrame, guest_order: DataFrame, order_item: DataFrame, menu_dish: DataFrame,
                guest: DataFrame, employee: DataFrame) -> DataFrame:
    """The documents of the orders asked for, one row per id.

    `asked` has order_id and seq, one row per request for an order. requests counts the distinct
    seqs; found is false, and the document's columns are null, where an id leads to no document.
    """
    counted = asked.groupBy("order_id").agg(F.count_distinct("seq").alias("requests"))
    documents = order_detail(guest_order, order_item, menu_dish, guest, employee, asked).withColumn("found", F.lit(True))
    return counted.join(documents, "order_id", "left").select(
        "order_id", "requests", F.coalesce("found", F.lit(False)).alias("found"), "order_time", "customer_name",
        "customer_phone", "employee_name", "items", "total")


def customer_history(guest: DataFrame, guest_order: DataFrame, payment: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each customer with every order and its payment, newest first: an unpaid order
    appears once with null payment fields, an order paid twice appears twice. With
    `ids` (customer_id), only those customers."""
    guest, guest_order = only(guest, ids, "customer_id"), only(guest_order, ids, "customer_id")
    orders = guest_order.select("order_id", "order_time", "customer_id")
    paid = payment.select("order_id", "payment_id", "amount", "method")
    element = F.struct("order_id", "order_time", "payment_id", "amount", "method")
    history = (
        orders.join(paid, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.collect_list(element).alias("orders"))
    )
    element_type = history.schema["orders"].dataType.elementType

    def newest_first(a, b):
        return (
            F.when(a["order_time"].isNull() & b["order_time"].isNotNull(), 1)
            .when(a["order_time"].isNotNull() & b["order_time"].isNull(), -1)
            .when(a["order_time"] > b["order_time"], -1)
            .when(a["order_time"] < b["order_time"], 1)
            .when(a["order_id"] > b["order_id"], -1)
            .when(a["order_id"] < b["order_id"], 1)
            .when(a["payment_id"].isNull() & b["payment_id"].isNotNull(), 1)
            .when(a["payment_id"].isNotNull() & b["payment_id"].isNull(), -1)
            .when(a["payment_id"] < b["payment_id"], -1)
            .when(a["payment_id"] > b["payment_id"], 1)
            .otherwise(0)
        )

    return guest.join(history, "customer_id", "left").select(
        "customer_id", "name", "phone", "email", "created_at",
        F.array_sort(_empty_if_null("orders", element_type), newest_first).alias("orders"),
    )


def dish_detail(menu_dish: DataFrame, ingredient: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each dish with category, menu and its recipe's ingredients and suppliers, by
    ingredient_id; ids that are not ingredients are left out. With `ids` (dish_id),
    only those dishes."""
    menu_dish = only(menu_dish, ids, "dish_id")
    names = ingredient.select(
        "ingredient_id", F.col("name").alias("ingredient_name"), "supplier_name"
    )
    element = F.struct("ingredient_id", "ingredient_name", "supplier_name")
    recipes = (
        recipe_bridge(menu_dish, ingredient)
        .join(names, "ingredient_id")
        .groupBy("dish_id")
        .agg(F.sort_array(F.collect_list(element)).alias("ingredients"))
    )
    element_type = recipes.schema["ingredients"].dataType.elementType
    return menu_dish.join(recipes, "dish_id", "left").select(
        "dish_id", "dish_name", "price", "category_id", "category_name", "menu_id", "menu_name",
        _empty_if_null("ingredients", element_type).alias("ingredients"),
    )


def menu_tree(menu_dish: DataFrame, branch: DataFrame) -> DataFrame:
    """The menu hierarchy: each menu with its branch, categories by id and each
    category's dishes by id. A level's name comes from its lowest dish_id row."""
    dish = F.struct("dish_id", "dish_name", "price")
    categories = menu_dish.groupBy("menu_id", "category_id").agg(
        F.min(F.struct("dish_id", "category_name")).alias("first"),
        F.sort_array(F.collect_list(dish)).alias("dishes"),
    )
    category = F.struct(
        "category_id", F.col("first.category_name").alias("category_name"), "dishes"
    )
    per_menu = categories.groupBy("menu_id").agg(
        F.sort_array(F.collect_list(category)).alias("categories")
    )
    heads = menu_dish.groupBy("menu_id").agg(
        F.min(F.struct("dish_id", "menu_name", "branch_id")).alias("first")
    ).select("menu_id", "first.menu_name", "first.branch_id")
    branches = branch.select("branch_id", F.col("name").alias("branch_name"))
    return (
        heads.join(branches, "branch_id", "left")
        .join(per_menu, "menu_id")
        .select(
            "menu_id",
            "menu_name",
            F.struct("branch_id", F.col("branch_name").alias("name")).alias("branch"),
            "categories",
        )
    )
