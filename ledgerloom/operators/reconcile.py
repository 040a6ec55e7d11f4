"""What the stores report against what is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_code
from ledgerloom.functions.text import is_blank, strip_ws
from ledgerloom.operators.income import owner_products
from ledgerloom.operators.joins import join_orders, join_products, line_frame, with_line_key
from ledgerloom.sources.api import latest_supplied, mapped_orders
from ledgerloom.tables import Tables

TOLERANCE = 0.005
KEY = ["order_id", "store_id"]


def _keyed(df: DataFrame, order_id: str, *columns: str) -> DataFrame:
    keyed = df.select(strip_ws(F.col(order_id)).alias("order_id"), strip_ws(F.col("store_id")).alias("store_id"), *columns)
    return keyed.where(~is_blank(F.col("order_id")) & ~is_blank(F.col("store_id")))


def _apart(a: Column, b: Column) -> Column:
    """Amounts more than the tolerance apart; NULL differs from any value but not from NULL."""
    return F.coalesce(F.abs(a - b) > TOLERANCE, a.isNull() != b.isNull())


def landed_orders(pages: DataFrame, fields: list[str]) -> DataFrame:
    """Each landed order key with the latest non-NULL value of ``fields``."""
    landing = F.struct("fetched_at", "run_id", "page", "source", "pos")
    return latest_supplied(mapped_orders(pages).where(~F.col("blank_key")).withColumn("landing", landing), KEY, fields)


def reconcile_orders(pages: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per trimmed (order_id, store_id) that is landed or stored, with what differs.

    The landed side takes each field's latest non-NULL value, the stored side the newest row.
    All three inputs are combined per key before they meet.
    """
    landed = landed_orders(pages, ["payment_status", "order_total"]).select(
        *KEY, F.col("payment_status").alias("landed_status"), F.col("order_total").alias("landed_total"), F.lit(True).alias("landed"))
    stored = (_keyed(orders, "order_id", "id", "payment_status", "order_total").groupBy(*KEY)
              .agg(F.max_by(F.struct("payment_status", "order_total"), "id").alias("row"))
              .select(*KEY, F.col("row.payment_status").alias("stored_status"), F.col("row.order_total").alias("stored_total"),
                      F.lit(True).alias("stored")))
    totals = (_keyed(lines, "order_linked_id", "total").groupBy(*KEY)
              .agg(F.sum(F.coalesce("total", F.lit(0.0))).alias("lines_total")))
    met = (landed.join(stored, KEY, "full").join(totals, KEY, "left")
           .withColumn("lines_total", F.coalesce("lines_total", F.lit(0.0))))
    is_stored = F.col("stored").isNotNull()
    both = is_stored & F.col("landed").isNotNull()
    return met.select(
        *KEY, "landed_status", "stored_status", "landed_total", "stored_total", "lines_total",
        (~is_stored).alias("missing"),
        (both & ~F.col("landed_status").eqNullSafe(F.col("stored_status"))).alias("status_differs"),
        (both & _apart(F.col("landed_total"), F.col("stored_total"))).alias("total_differs"),
        (is_stored & _apart(F.col("stored_total"), F.col("lines_total"))).alias("lines_differ"))


def sync_income_impact(tables: Tables, pages: DataFrame, created_lines: DataFrame) -> DataFrame:
    """Project income per month before and after the landed pages are applied, where it changes.

    A landed status and time replace those of every stored order with the key, and keys that are not
    stored are added as orders. ``created_lines`` (order_linked_id, store_id, product_sku, total) are the
    lines that applying creates; those of added orders count. Orders carry both states through one join
    with the lines.
    """
    landed = landed_orders(pages, ["payment_status", "order_created_at"]).select(
        F.struct(*KEY).alias("key"), F.col("payment_status").alias("new_status"), F.col("order_created_at").alias("new_at"))
    stored = tables["shop_order"].select("order_id", "store_id", "payment_status", "order_created_at",
                                         F.struct(*[strip_ws(F.col(c)).alias(c) for c in KEY]).alias("key"))
    added = landed.join(stored.select("key"), "key", "left_anti")

    def paid_month(status: Column, at: Column) -> Column:
        return F.when(status == "paid", month_code(at))

    new = paid_month(F.coalesce("new_status", "payment_status"), F.coalesce("new_at", "order_created_at"))
    orders = stored.join(landed, "key", "left").select(
        "order_id", F.col("store_id").alias("order_store"),
        paid_month(F.col("payment_status"), F.col("order_created_at")).alias("month_before"), new.alias("month_after"))
    orders = orders.unionByName(added.select(
        "key.order_id", F.col("key.store_id").alias("order_store"), F.lit(None).cast("string").alias("month_before"),
        paid_month(F.col("new_status"), F.col("new_at")).alias("month_after")))
    lines = line_frame(tables["order_detail"], "total").withColumn("created", F.lit(False))
    own = created_lines.withColumn("key", F.struct(strip_ws(F.col("order_linked_id")).alias("order_id"), strip_ws(F.col("store_id")).alias("store_id")))
    lines = lines.unionByName(own.join(added.select("key"), "key", "left_semi").select(
        F.lit(None).cast("bigint").alias("line_id"), F.col("key.order_id").alias("order_linked_id"), F.col("key.store_id").alias("line_store"),
        F.lit(None).cast("string").alias("line_product_id"), F.col("product_sku").alias("line_sku"), "total", F.lit(True).alias("created")))
    rows = join_orders(join_products(with_line_key(lines), owner_products(tables, "project")),
                       orders.where(F.col("month_before").isNotNull() | F.col("month_after").isNotNull()))
    total, nothing = F.coalesce("total", F.lit(0.0)), F.lit(0.0)
    sides = F.inline(F.array(
        F.struct(F.col("month_before").alias("period"), F.when(F.col("created"), nothing).otherwise(total).alias("before"), nothing.alias("after")),
        F.struct(F.col("month_after").alias("period"), nothing.alias("before"), total.alias("after"))))
    income = (rows.select("owner_id", sides).where(F.col("period").isNotNull()).groupBy(F.col("owner_id").alias("project_id"), "period")
              .agg(F.sum("before").alias("income_before"), F.sum("after").alias("income_after")))
    change = F.col("income_after") - F.col("income_before")
    known = tables["shop_project"].select(F.col("id").alias("project_id"))
    return income.join(known, "project_id", "left_semi").withColumn("change", change).where(F.abs("change") > TOLERANCE)
