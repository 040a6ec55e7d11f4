"""Distinct donors by period from stored sketches, and how many donors return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_code
from ledgerloom.functions.text import nonblank
from ledgerloom.operators.versions import newest_versions

#: 2**14 registers: a relative standard error under 0.9 percent in at most about 16 KB.
SKETCH_SIZE = 14


def donations(orders: DataFrame) -> DataFrame:
    """Paid orders with a donor and a time, newest versions only: donor, store_id, month, total."""
    found = newest_versions(orders, {
        "donor": nonblank(F.col("customer_id")), "store_id": nonblank(F.col("store_id")),
        "month": month_code(F.col("order_created_at")), "total": F.coalesce("order_total", F.lit(0.0)),
        "paid": F.col("payment_status") == "paid"})
    return found.where("paid AND donor IS NOT NULL AND month IS NOT NULL").drop("paid")


def monthly_summaries(given: DataFrame) -> DataFrame:
    """One small row per store and month: the number of donations and a sketch of their donors."""
    return given.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("donations"), F.hll_sketch_agg("donor", F.lit(SKETCH_SIZE)).alias("donors"))


def distinct_donors(summaries: DataFrame) -> DataFrame:
    """Donations and distinct donors per month and whole year (``YYYY00``), by store and for all stores (NULL).

    Sketches of months and stores merge, so a donor counts once per row. Donations without a
    store count only among all stores.
    """
    periods = F.array(F.col("month"), F.concat(F.substring("month", 1, 4), F.lit("00")))
    everywhere = F.struct(F.lit(None).cast("string").alias("store_id"), F.lit(True).alias("all_stores"))
    own = F.when(F.col("store_id").isNotNull(), F.struct("store_id", F.lit(False).alias("all_stores")))
    rows = (summaries.withColumn("period", F.explode(periods))
            .withColumn("place", F.explode(F.array_compact(F.array(everywhere, own)))))
    merged = rows.groupBy("period", "place").agg(F.sum("donations").alias("donations"), F.hll_union_agg("donors").alias("donors"))
    return merged.select("period", "place.store_id", "donations", F.hll_sketch_estimate("donors").cast("double").alias("donors"))


def donor_retention(given: DataFrame) -> DataFrame:
    """Per month of a donor's first donation and month since: how many of them gave, and how much.

    ``given``: rows of :func:`donations`; it is read twice, so pass a written table.
    """
    monthly = given.groupBy("donor", "month").agg(F.sum("total").alias("income"))
    first = given.groupBy("donor").agg(F.min("month").alias("first_month"))
    cells = (monthly.join(first, "donor").groupBy("first_month", "month")
             .agg(F.count(F.lit(1)).alias("returned"), F.sum("income").alias("income")))
    new = cells.where(F.col("month") == F.col("first_month")).select("first_month", F.col("returned").alias("new_donors"))
    latest = given.agg(F.to_date(F.max("month"), "yyyyMM").alias("latest"))
    months = F.posexplode(F.sequence(F.to_date("first_month", "yyyyMM"), F.col("latest"), F.expr("INTERVAL 1 MONTH")))
    every = (new.join(F.broadcast(latest)).select("first_month", "new_donors", months.alias("months_since", "day"))
             .withColumn("month", F.date_format("day", "yyyyMM")))
    returned = F.coalesce("returned", F.lit(0))
    return every.join(cells, ["first_month", "month"], "left").select(
        "first_month", "months_since", "new_donors", returned.alias("returned"),
        (returned / F.col("new_donors") * 100).alias("returned_percent"), F.coalesce("income", F.lit(0.0)).alias("income"))
