"""Cross tables, subtotals, top-k and saved filters over the income reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import explore, income
from ledgerloom.tables import Tables

AS_OF = dt.datetime(2026, 10, 31)


def project_income_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Year and month by project: income, profit and ROI, with subtotals."""
    return explore.project_income_pivot(income.project_income_report(Tables(spark, root)))


def marketing_income_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Year and month by channel type: income, cost, profit and ROI, with subtotals."""
    return explore.marketing_income_pivot(income.marketing_income_report(Tables(spark, root)))


def report_group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Project income subtotals by year, store and project, and a grand total."""
    return explore.report_group_totals(income.project_income_report(Tables(spark, root)))


def report_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The project-month rows with the highest ROI."""
    return explore.report_top_k(income.project_income_report(Tables(spark, root)), k)


def income_report_filter(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Marketing income rows of the last three months, off-target, on Instagram or Snapchat."""
    report = income.marketing_income_report(Tables(spark, root))
    kept = explore.income_report_filter(report, as_of, recent_months=3, achievement_bands=("behind", "achieved"),
                                        channel_types=("instagram", "snapchat"))
    return kept.select("account_id", "report_period", "channel_type", "achievement_percent", "total_income")
