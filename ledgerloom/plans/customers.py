"""Jobs about donors, order histories and misspelt product names, over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloom.operators import donors, spelling, versions
from ledgerloom.plans.ingest import write_and_read
from ledgerloom.session import stored, work_dir
from ledgerloom.tables import Tables


def distinct_donors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct donors per store and for all stores, by month and year. Writes one summary per
    store and month under ``out``; the counts come from these summaries alone."""
    target = out or work_dir(spark, "distinct_donors")
    given = donors.donations(Tables(spark, root)["shop_order"])
    return donors.distinct_donors(write_and_read(donors.monthly_summaries(given), f"{target}/donor_summary.parquet"))


def donor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new donors of each month give again in later months, and how much."""
    return donors.donor_retention(stored(donors.donations(Tables(spark, root)["shop_order"]), "donor_retention"))


def order_history(spark: SparkSession, reports: DataFrame, out: str | None = None) -> DataFrame:
    """Every version of each order from reports of its state; writes the history table under ``out``."""
    return write_and_read(versions.order_history(reports), f"{out or work_dir(spark, 'order_history')}/order_history.parquet")


def orders_as_known(spark: SparkSession, out: str, at: Column) -> DataFrame:
    """All orders as known at a time, from the history that :func:`order_history` wrote under ``out``."""
    return versions.orders_as_known(spark.read.parquet(f"{out}/order_history.parquet"), at)


def match_misspelt_products(spark: SparkSession, root: str, typed: DataFrame) -> DataFrame:
    """The catalog product that each typed name of a store means."""
    return spelling.match_misspelt_products(typed, Tables(spark, root)["shop_product"])
