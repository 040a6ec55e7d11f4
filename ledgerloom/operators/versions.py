"""Versions of orders: which one counts, and what was known at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank, nonblank

#: ``own_id`` tells apart orders without a whole key, which have no other versions.
VERSION_KEY = ["order_key", "store_key", "own_id"]
ORDER = ["order_id", "store_id"]


def version_key() -> list[Column]:
    """The key that all versions of an order share, from order_id, store_id and id."""
    loose = is_blank(F.col("order_id")) | is_blank(F.col("store_id"))
    return [F.when(~loose, nonblank(F.col("order_id"))).alias("order_key"),
            F.when(~loose, nonblank(F.col("store_id"))).alias("store_key"), F.when(loose, F.col("id")).alias("own_id")]


def newest_versions(orders: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """``fields`` of the highest-id row of each order."""
    rows = orders.select(*version_key(), "id", F.struct(*[c.alias(name) for name, c in fields.items()]).alias("row"))
    return rows.groupBy(*VERSION_KEY).agg(F.max_by("row", "id").alias("row")).select("row.*")


def order_history(reports: DataFrame) -> DataFrame:
    """All versions of each order from reports of its state, without gaps or overlaps.

    ``reports``: order_id, store_id, payment_status, order_total, reported_at and report_id. A report
    replaces the whole state from its time on; of several at one time the highest report_id counts.
    Reports that change nothing start no version. Reports without a whole key or a time are left out.
    The order in which reports arrive, or arrive again, makes no difference.
    """
    keys = [nonblank(F.col(c)).alias(c) for c in ORDER]
    state = F.struct("payment_status", "order_total")
    rows = (reports.select(*keys, "reported_at", "report_id", state.alias("state"))
            .where(F.col("order_id").isNotNull() & F.col("store_id").isNotNull() & F.col("reported_at").isNotNull()))
    by_time = Window.partitionBy(*ORDER).orderBy("reported_at")
    changes = (rows.groupBy(*ORDER, "reported_at").agg(F.max_by("state", "report_id").alias("state"))
               .withColumn("before", F.lag("state").over(by_time)).withColumn("place", F.row_number().over(by_time))
               .where((F.col("place") == 1) | ~F.col("state").eqNullSafe(F.col("before"))))
    return changes.select(*ORDER, F.row_number().over(by_time).cast("bigint").alias("version"), "state.*",
                          F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(by_time).alias("valid_to"))


def orders_as_known(history: DataFrame, at: Column) -> DataFrame:
    """The version of each order that was valid at a time; orders not yet reported are left out."""
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
