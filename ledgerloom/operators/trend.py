"""How income develops from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def project_income_trend(report: DataFrame) -> DataFrame:
    """Per project and month, without gaps: income and profit against earlier months and the year so far.

    ``report`` holds monthly rows of the project income report; whole-year and target-only rows
    are left out. Months run from the first to the last one of any project. The report is read
    twice, so pass a written one.
    """
    monthly = (report.where(F.col("report_period").isNotNull() & ~F.col("report_period").endswith("00"))
               .select("project_id", F.col("report_period").alias("month"), "period", "total_income", "cost_amount"))
    known = monthly.where(F.col("period").isNotNull())
    first, last = known.agg(F.min("month"), F.max("month")).first()
    day = [F.to_date(F.lit(month), "yyyyMM") for month in (first, last)]
    months = F.explode(F.sequence(*day, F.expr("INTERVAL 1 MONTH")))
    every = known.select("project_id").distinct().withColumn("day", months).withColumn("month", F.date_format("day", "yyyyMM"))
    income, cost = F.coalesce("total_income", F.lit(0.0)), F.coalesce("cost_amount", F.lit(0.0))
    filled = (every.join(monthly.drop("period"), ["project_id", "month"], "left")
              .select("project_id", "month", "day", income.alias("income"), cost.alias("cost"), (income - cost).alias("profit")))
    order = Window.partitionBy("project_id").orderBy("day")
    year = Window.partitionBy("project_id", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("previous_income")
    change = F.when(before <= 0, F.lit(0.0)).otherwise(F.try_divide(F.col("income") - before, before) * 100)
    return (filled.withColumn("previous_income", F.lag("income").over(order))
            .select("project_id", "month", "income", "cost", "profit", "previous_income", change.alias("change_percent"),
                    F.lag("income", 12).over(order).alias("year_ago_income"),
                    F.avg("income").over(order.rowsBetween(-2, 0)).alias("average_3_months"),
                    F.sum("income").over(year).alias("year_to_date_income"),
                    F.sum("profit").over(year).alias("year_to_date_profit")))


def month_codes(day: dt.date, first: int, count: int) -> list[str]:
    """``count`` month codes, from ``first`` months after the month of ``day``."""
    start = day.year * 12 + day.month - 1 + first
    return [f"{k // 12:04d}{k % 12 + 1:02d}" for k in range(start, start + count)]


def suggest_targets(monthly: DataFrame, existing: DataFrame, as_of: dt.date, growth: float = 0.10, cost_share: float = 0.20) -> DataFrame:
    """Targets for the months of the quarter after ``as_of``, from each owner's income trend plus growth.

    ``monthly``: target_type, target_id, month, income, one row per owner and month. A straight line is
    fitted by least squares through the income of the last twelve full months, missing ones as 0;
    owners without income above 0 in them are left out. A line below 0 gives a target of 0. Rows are
    'skipped' if the target is 0 or ``existing`` has that period and owner, else 'created'.
    """
    months = month_codes(as_of, -12, 12)
    quarter = month_codes(as_of, 3 - (as_of.month - 1) % 3, 3)
    ahead = 3 - (as_of.month - 1) % 3 + 12  # place of the quarter's first month, counted as the fitted ones from 0
    middle, spread = 5.5, 143.0  # mean of the places 0 to 11, and the sum of their squared distances from it
    place = F.array_position(F.array(*map(F.lit, months)), F.col("month")) - 1 - middle
    lines = (monthly.where(F.col("month").isin(months)).groupBy("target_type", "target_id")
             .agg((F.sum("income") / 12).alias("level"), (F.sum(F.col("income") * place) / spread).alias("slope"),
                  F.max("income").alias("best"))
             .where(F.col("best") > 0))
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.lit(ahead + k - middle).alias("at")) for k, p in enumerate(quarter)]))
    value = F.col("level") + F.col("slope") * F.col("next.at")
    target = F.greatest(value * (1 + growth), F.lit(0.0))
    found = lines.withColumn("next", periods).select(F.col("next.period").alias("period"), "target_type", "target_id", target.alias("target"))
    taken = existing.select("period", "target_type", "target_id").distinct().withColumn("taken", F.lit(True))
    skipped = F.col("taken").isNotNull() | (F.col("target") == 0)
    return (found.join(taken, ["period", "target_type", "target_id"], "left")
            .select("period", "target_type", "target_id", "target", (F.col("target") * cost_share).alias("cost"),
                    F.when(skipped, F.lit("skipped")).otherwise(F.lit("created")).alias("action")))


def underperforming_projects(report: DataFrame, as_of: dt.date, enough: float = 70.0) -> DataFrame:
    """Projects below target in the last full month, with how long they have been and the missing income.

    ``report`` holds rows of the project income report. A project is below target in a month with a
    target above 0 of which it achieved under ``enough`` percent. The run of such months that ends in
    the last full month counts back to the first gap.
    """
    last = month_codes(as_of, -1, 1)[0]
    number = F.substring("report_period", 1, 4).cast("int") * 12 + F.substring("report_period", 5, 2).cast("int")
    latest = int(last[:4]) * 12 + int(last[4:])
    below = (report.where(~F.col("report_period").endswith("00") & (F.col("report_period") <= last)
                          & (F.col("target_amount") > 0) & (F.col("achievement_percent") < enough))
             .select("project_id", "project_code", "report_period", "achievement_percent",
                     (F.col("target_amount") - F.col("total_income")).alias("missing"), (latest - number).alias("ago")))
    # In an unbroken run the months ago are 0, 1, 2, ... from the latest month on.
    back = Window.partitionBy("project_id").orderBy("ago")
    run = below.withColumn("place", F.row_number().over(back) - 1).where(F.col("place") == F.col("ago"))
    return (run.groupBy("project_id", "project_code")
            .agg(F.min("report_period").alias("below_since"), F.count(F.lit(1)).alias("months_below"),
                 F.min_by("achievement_percent", "ago").alias("achievement_percent"), F.sum("missing").alias("shortfall")))
