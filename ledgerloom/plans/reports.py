"""Income report jobs over a folder of shop tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import assign, income, trend
from ledgerloom.plans.ingest import write_and_read
from ledgerloom.session import stored, work_dir
from ledgerloom.streaming import store_income
from ledgerloom.tables import Tables

AS_OF = dt.date(2026, 10, 31)


def project_income_report(spark: SparkSession, root: str) -> DataFrame:
    """Per project and month: paid income, orders, products, target, cost, achievement, profit, ROI."""
    return income.project_income_report(Tables(spark, root))


def marketing_income_report(spark: SparkSession, root: str) -> DataFrame:
    """Per marketing account and month: the income measures with channel labels."""
    return income.marketing_income_report(Tables(spark, root))


def period_achievement(spark: SparkSession, root: str) -> DataFrame:
    """Every target row with the paid income of its owner in its month or year."""
    return income.period_achievement(Tables(spark, root))


def report_periods(spark: SparkSession, root: str) -> DataFrame:
    """Distinct periods with paid project income or a project target."""
    return income.report_periods(Tables(spark, root))


def latest_paid_period(spark: SparkSession, root: str) -> str | None:
    """``YYYYMM`` of the latest paid order: the month a dashboard opens on by default.
    One aggregate row comes back to the driver."""
    orders = Tables(spark, root)["shop_order"]
    return (orders.where(F.col("payment_status") == "paid")
            .agg(F.date_format(F.max("order_created_at"), "yyyyMM")).first()[0])


def _one_period(report, spark: SparkSession, root: str, period: str | None) -> DataFrame:
    """``report`` for ``period``, else for the latest paid month; with no paid order at all
    there is no default month and the result is empty."""
    chosen = period or latest_paid_period(spark, root)
    if chosen is None:
        return report(Tables(spark, root)).where(F.lit(False))
    return report(Tables(spark, root), period=chosen)


def project_income_period(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """The project income report for one ``YYYYMM`` month (default: the latest month with a
    paid order), reading only that month's orders and targets. Empty without paid orders."""
    return _one_period(income.project_income_report, spark, root, period)


def marketing_income_period(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    """The marketing income report for one ``YYYYMM`` month (default: the latest month with a
    paid order), reading only that month's orders and targets. Empty without paid orders."""
    return _one_period(income.marketing_income_report, spark, root, period)


def project_income_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each project's income and profit by month, against earlier months and the year so far."""
    return trend.project_income_trend(stored(project_income_report(spark, root), "project_income_trend"))


def live_store_income(spark: SparkSession, root: str, out: str | None = None, orders_path: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Paid income per store and day from the stream of orders, later status changes included.

    Writes the current income table under ``out``, with the state and checkpoint that a later run
    with the same ``out`` resumes from.
    """
    target = out or work_dir(spark, "live_store_income")
    found = store_income.run(spark, orders_path or Tables(spark, root).path("shop_order"), f"{target}/income_state",
                             f"{target}/checkpoint", max_files_per_trigger)
    return write_and_read(found, f"{target}/store_income.parquet")


def suggest_period_targets(spark: SparkSession, root: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Next quarter's monthly targets and costs of every project and marketing account, from its income trend.

    Writes the suggestions and the target table with the created ones under ``out``.
    """
    t = Tables(spark, root)
    recent = income.since(t, trend.month_codes(as_of, -12, 1)[0])
    monthly = None
    for kind, report in (("project", income.project_income_report), ("account", income.marketing_income_report)):
        rows = report(recent).select(F.lit(kind).alias("target_type"), F.col(f"{kind}_id").alias("target_id"),
                                     F.col("period").alias("month"), F.col("total_income").alias("income"))
        monthly = rows if monthly is None else monthly.unionByName(rows)
    target = out or work_dir(spark, "suggest_period_targets")
    found = write_and_read(trend.suggest_targets(monthly, t["period_target"], as_of), f"{target}/suggested_target.parquet")
    assign.apply_targets(t["period_target"], found).write.mode("overwrite").parquet(f"{target}/period_target.parquet")
    return found


def underperforming_projects(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Projects below target in the last full month: since when, and how much income is missing."""
    return trend.underperforming_projects(project_income_report(spark, root), as_of)
