"""Views over the income reports: cross tables, nested subtotals, top-k and saved filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import kpi
from ledgerloom.operators.quality import top_k_ranked


def _pivot_measures(with_cost_column: bool) -> list:
    income = F.sum("total_income")
    cost = F.sum("cost_amount")
    measures = [income.alias("income")]
    if with_cost_column:
        measures.append(cost.alias("cost"))
    measures += [F.sum("profit").alias("profit"), F.sum("roi").alias("roi_sum"),
                 kpi.roi(income, cost).alias("roi")]
    return measures


def project_income_pivot(report: DataFrame) -> DataFrame:
    """Year and month by project: income, profit, ROI summed as the list view adds it
    (``roi_sum``) and ROI recomputed from the sums (``roi``). Subtotal rows: project NULL
    per (year, month); month NULL per (year, project)."""
    y, m, p = F.col("period_year"), F.col("period_month"), F.col("project_id")
    return (report.groupingSets([[y, m, p], [y, m], [y, p]], y, m, p)
            .agg(*_pivot_measures(False))
            .select("period_year", "period_month", "project_id", "income", "profit", "roi_sum", "roi"))


def marketing_income_pivot(report: DataFrame) -> DataFrame:
    """Year and month by channel type: income, cost, profit, ``roi_sum`` and ``roi``; subtotal
    rows with channel type NULL per (year, month) and month NULL per (year, channel type)."""
    y, m, c = F.col("period_year"), F.col("period_month"), F.col("channel_type")
    return (report.groupingSets([[y, m, c], [y, m], [y, c]], y, m, c)
            .agg(*_pivot_measures(True))
            .select("period_year", "period_month", "channel_type", "income", "cost", "profit", "roi_sum", "roi"))


def report_group_totals(report: DataFrame, dims: tuple[str, ...] = ("period_year", "store_code", "project_id"),
                        measures: tuple[str, ...] = ("total_income", "target_amount", "cost_amount", "profit")
                        ) -> DataFrame:
    """Nested subtotals and a grand total: one row per prefix of ``dims``; ``level`` is the
    number of grouping columns set, so a NULL value in the data is told apart from a subtotal."""
    gid = F.grouping_id(*dims)
    n = len(dims)
    level = F.lit(n)
    for i in range(n):
        level = level - F.shiftright(gid, i).bitwiseAND(1)
    return (report.rollup(*dims)
            .agg(*[F.sum(c).alias(c) for c in measures], F.count(F.lit(1)).alias("row_count"),
                 level.cast("int").alias("level"))
            .select("level", *dims, *measures, "row_count"))


def report_top_k(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` project-month rows with the highest ROI (then newer period, higher income,
    lower project id), ranked 1..k. A distributed per-partition top-k, then a k-row sort."""
    order = [F.col("roi").desc(), F.col("report_period").desc(), F.col("total_income").desc(),
             F.col("project_id").asc()]
    top = report.orderBy(*order).limit(k)
    return top_k_ranked(top, order, ["project_id", "report_period", "roi", "total_income", "profit"])


def months_back(as_of: dt.datetime, months: int) -> str:
    """``YYYYMM`` of the month ``months`` before ``as_of``'s month."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    return f"{index // 12:04d}{index % 12 + 1:02d}"


def income_report_filter(report: DataFrame, as_of: dt.datetime, recent_months: int | None = 3,
                         achievement_bands: tuple[str, ...] = ("behind", "achieved"),
                         positive_profit: bool = False, high_roi: bool = False,
                         channel_types: tuple[str, ...] | None = None,
                         current_year: bool = False) -> DataFrame:
    """The saved income-report filters: OR inside a group, AND between groups.

    Bands: 'achieved' (>= 100), 'near' (70 to < 100), 'behind' (< 70). Rows with a NULL
    period are judged by ``report_period``.
    """
    kept = report
    if recent_months is not None:
        kept = kept.where(F.col("report_period") >= months_back(as_of, recent_months))
    if current_year:
        kept = kept.where(F.substring("report_period", 1, 4) == f"{as_of.year:04d}")
    if achievement_bands:
        kept = kept.where(kpi.achievement_band(F.col("achievement_percent")).isin(*achievement_bands))
    if positive_profit:
        kept = kept.where(F.col("profit") > 0)
    if high_roi:
        kept = kept.where(F.col("roi") > 100)
    if channel_types:
        kept = kept.where(F.col("channel_type").isin(*channel_types))
    return kept
