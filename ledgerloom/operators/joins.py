"""The two matching rules every report shares, written as hash-joinable equi-joins.

Order rule: a line belongs to an order when ``order_linked_id = order_id`` and the
stores are equal or either store is NULL. A NULL store therefore matches every
store, so one line can meet several orders; every combination counts.

Product rule: a line with a non-NULL ``product_id`` matches products on
``product_id`` only; a line whose ``product_id`` is NULL matches on a non-NULL
SKU. The same store rule applies. Written literally this is an ``OR`` of two
equalities, which leaves Spark no key to hash on (it would plan a nested loop).
Instead each line gets one tagged key, ``('i', product_id)`` or ``('s', sku)``,
and each product is listed under both of its keys; the equi-join on
``(match_kind, match_value)`` keeps the store test as a residual. A line has a
single key, so no match is counted twice.

Column conventions: line frames carry ``line_store``, ``line_product_id`` and
``line_sku``; order frames carry ``order_store``; product frames carry
``product_row_id`` and ``product_store``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def store_rule(left_store: Column, right_store: Column) -> Column:
    """Stores equal, or either NULL."""
    return (left_store == right_store) | left_store.isNull() | right_store.isNull()


def line_frame(order_detail: DataFrame, *extra: str) -> DataFrame:
    """Order lines with the join columns renamed to the line conventions."""
    return order_detail.select(
        F.col("id").alias("line_id"), "order_linked_id",
        F.col("store_id").alias("line_store"),
        F.col("product_id").alias("line_product_id"),
        F.col("product_sku").alias("line_sku"),
        *extra,
    )


def order_frame(shop_order: DataFrame, *extra: str, paid_only: bool = False) -> DataFrame:
    """Orders with the join columns renamed; optionally only ``payment_status = 'paid'``."""
    orders = shop_order.where(F.col("payment_status") == "paid") if paid_only else shop_order
    return orders.select("order_id", F.col("store_id").alias("order_store"), *extra)


def join_orders(lines: DataFrame, orders: DataFrame, how: str = "inner",
                match_store: bool = True) -> DataFrame:
    """Lines joined to orders by the order rule (equi-join on the id, store test residual)."""
    cond = lines["order_linked_id"] == orders["order_id"]
    if match_store:
        cond = cond & store_rule(lines["line_store"], orders["order_store"])
    return lines.join(orders, cond, how)


def with_line_key(lines: DataFrame) -> DataFrame:
    """Adds the line's single product match key: ``('i', product_id)`` else ``('s', sku)``."""
    kind = (F.when(F.col("line_product_id").isNotNull(), F.lit("i"))
            .when(F.col("line_sku").isNotNull(), F.lit("s")))
    return lines.withColumns({
        "line_match_kind": kind,
        "line_match_value": F.coalesce(F.col("line_product_id"), F.col("line_sku")),
    })


def product_keys(shop_product: DataFrame, *extra: str) -> DataFrame:
    """Each product once per non-NULL key: ``('i', product_id)`` and ``('s', product_sku)``."""
    keyed = shop_product.select(
        F.col("id").alias("product_row_id"),
        F.col("store_id").alias("product_store"),
        *extra,
        F.explode(F.array(
            F.struct(F.lit("i").alias("kind"), F.col("product_id").alias("value")),
            F.struct(F.lit("s").alias("kind"), F.col("product_sku").alias("value")),
        )).alias("key"),
    )
    kept = [c for c in keyed.columns if c != "key"]
    return (keyed.where(F.col("key.value").isNotNull())
            .select(*kept, F.col("key.kind").alias("match_kind"), F.col("key.value").alias("match_value")))


def join_products(lines: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Lines (with :func:`with_line_key`) joined to :func:`product_keys` by the product rule."""
    cond = ((lines["line_match_kind"] == products["match_kind"])
            & (lines["line_match_value"] == products["match_value"])
            & store_rule(lines["line_store"], products["product_store"]))
    return lines.join(products, cond, how)
