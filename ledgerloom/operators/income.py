"""Paid income against targets: per project or marketing account and month, and per target row.

Income chain: paid orders (``payment_status = 'paid'`` exactly) -> their lines by the
order rule -> catalog products by the product rule -> the product's owners
(``product_section.project_id`` or ``product_account.account_id``). Every matching
combination counts, so a line whose store is NULL can count once per matching
order or product, and a product in several accounts gives each account its full
income (account totals are not additive).

Plan shape: products, relations and owners are joined first (all catalog-sized),
then the lines meet that small side (a broadcast when adaptive execution measures
it small, else a sort-merge join whose skewed partitions are split), then the paid
orders (shuffle join on the order id), then one aggregation with map-side partial
sums. The owner x period grid of the classic formulation is a full outer join of
income and targets on (owner, period) instead of a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import kpi
from ledgerloom.functions.dates import month_code, period_month, period_year, ts_literal
from ledgerloom.operators.joins import (join_orders, join_products, line_frame, order_frame,
                                        product_keys, with_line_key)
from ledgerloom.tables import Tables


def owner_products(tables: Tables, owner: str) -> DataFrame:
    """(product key, product store, product_row_id, owner_id) for one owner kind.

    ``owner``: 'project' (product_section.project_id), 'section' (product_section.section_id)
    or 'account' (product_account.account_id). Relations with a NULL owner drop out.
    """
    if owner == "account":
        rel = tables["product_account"].select(F.col("product_id").alias("rel_product"),
                                               F.col("account_id").alias("owner_id"))
    else:
        column = "project_id" if owner == "project" else "section_id"
        rel = tables["product_section"].select(F.col("product_id").alias("rel_product"),
                                               F.col(column).alias("owner_id"))
    rel = rel.where(F.col("owner_id").isNotNull())
    keys = product_keys(tables["shop_product"])
    return keys.join(rel, keys["product_row_id"] == rel["rel_product"]).drop("rel_product")


def paid_income_rows(tables: Tables, owners: DataFrame, match_store: bool = True, few_orders: bool = False) -> DataFrame:
    """One row per matching (paid order, line, product, owner): owner_id, order_id,
    product_row_id, order_created_at, total. Extra owner columns pass through.

    ``few_orders``: the orders are a small part of all, so they cut down the lines before the
    catalog is joined."""
    lines = with_line_key(line_frame(tables["order_detail"], "total"))
    orders = order_frame(tables["shop_order"], "order_created_at", paid_only=True)
    if few_orders:
        return join_products(join_orders(lines, orders, match_store=match_store), owners)
    return join_orders(join_products(lines, owners), orders, match_store=match_store)


def monthly_income(rows: DataFrame, *owner_cols: str) -> DataFrame:
    """Sum of totals, distinct orders and distinct products per owner and ``YYYYMM``."""
    return (rows.withColumn("period", month_code(F.col("order_created_at")))
            .where(F.col("period").isNotNull())
            .groupBy(*owner_cols, "period")
            .agg(F.sum("total").alias("income"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.countDistinct("product_row_id").alias("product_count")))


def align_income_targets(income: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per (owner, period) having income or a target, without an owner x period grid.

    ``income``: owner_id, period, income, order_count, product_count.
    ``targets``: owner_id, period, target, cost. The result's ``period`` is the income
    side's (NULL for target-only rows); ``report_period`` is never NULL.
    """
    i = income.select(F.col("owner_id").alias("i_owner"), F.col("period").alias("i_period"),
                      "income", "order_count", "product_count")
    t = targets.select(F.col("owner_id").alias("t_owner"), F.col("period").alias("t_period"),
                       "target", "cost")
    both = i.join(t, (i["i_owner"] == t["t_owner"]) & (i["i_period"] == t["t_period"]), "full_outer")
    both = both.where(F.col("income").isNotNull() | F.col("target").isNotNull())
    income_v = F.coalesce(F.col("income"), F.lit(0.0))
    cost_v = F.coalesce(F.col("cost"), F.lit(0.0))
    report_period = F.coalesce(F.col("i_period"), F.col("t_period"))
    return both.select(
        F.coalesce(F.col("i_owner"), F.col("t_owner")).alias("owner_id"),
        F.col("i_period").alias("period"),
        report_period.alias("report_period"),
        period_year(report_period).alias("period_year"),
        period_month(report_period).alias("period_month"),
        income_v.alias("total_income"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("product_count"), F.lit(0)).cast("bigint").alias("product_count"),
        F.coalesce(F.col("target"), F.lit(0.0)).alias("target_amount"),
        cost_v.alias("cost_amount"),
        kpi.achievement_percent(income_v, F.coalesce(F.col("target"), F.lit(0.0))).alias("achievement_percent"),
        kpi.profit(income_v, cost_v).alias("profit"),
        kpi.roi(income_v, cost_v).alias("roi"),
    )


def _targets(tables: Tables, target_type: str) -> DataFrame:
    return (tables["period_target"].where(F.col("target_type") == target_type)
            .select(F.col("target_id").alias("owner_id"), "period", "target", "cost"))


MEASURES = ["period", "report_period", "period_year", "period_month", "total_income", "order_count",
            "product_count", "target_amount", "cost_amount", "achievement_percent", "profit", "roi"]


def for_period(tables: Tables, period: str | None) -> Tables:
    """Tables cut to what a report for one ``YYYYMM`` month can use: orders created in
    that month (literal bounds, so Parquet skips other row groups) and that period's
    targets. Other values, and None, leave the tables whole."""
    if period is None or len(period) != 6 or period.endswith("00") or not period.isdigit():
        return tables
    year, month = int(period[:4]), int(period[4:])
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1)
    orders = tables["shop_order"].where((F.col("order_created_at") >= ts_literal(start))
                                        & (F.col("order_created_at") < ts_literal(end)))
    targets = tables["period_target"].where(F.col("period") == period)
    return tables.with_frames(shop_order=orders, period_target=targets)


def since(tables: Tables, month: str) -> Tables:
    """Tables whose orders were created in ``month`` (``YYYYMM``) or later."""
    start = dt.datetime(int(month[:4]), int(month[4:]), 1)
    return tables.with_frames(shop_order=tables["shop_order"].where(F.col("order_created_at") >= ts_literal(start)))


def _only(report: DataFrame, period: str | None) -> DataFrame:
    return report if period is None else report.where(F.col("report_period") == period)


def project_income_report(tables: Tables, period: str | None = None) -> DataFrame:
    """Per project and month: paid income, distinct orders and products, target, cost,
    achievement, profit and ROI; labelled with the project's smallest Arabic section
    name and its store code. Target-only rows have a NULL ``period``. With ``period``,
    only the rows whose ``report_period`` is that period (read from that month only)."""
    tables = for_period(tables, period)
    rows = paid_income_rows(tables, owner_products(tables, "project"), few_orders=period is not None)
    aligned = align_income_targets(monthly_income(rows, "owner_id"), _targets(tables, "project"))
    sections = (tables["shop_section"].where(F.col("project_id").isNotNull())
                .groupBy(F.col("project_id").alias("sec_project"))
                .agg(F.min("section_name_ar").alias("section_name_ar")))
    stores = tables["shop_store"].select(F.col("id").alias("store_row_id"), "store_code")
    projects = (tables["shop_project"]
                .join(sections, F.col("id") == F.col("sec_project"), "left")
                .join(stores, F.col("store_id") == F.col("store_row_id"), "left")
                .select(F.col("id").alias("project_id"), "project_code", "project_name_ar",
                        "project_name_en", "section_name_ar", "store_code"))
    report = projects.join(aligned, projects["project_id"] == aligned["owner_id"])
    return _only(report.select("project_id", "project_code", "project_name_ar", "project_name_en",
                               "section_name_ar", "store_code", *MEASURES), period)


def marketing_income_report(tables: Tables, period: str | None = None) -> DataFrame:
    """Per marketing account and month: the same measures as the project report, with
    channel labels. A product in several accounts gives each its full income. ``period``
    as in :func:`project_income_report`."""
    tables = for_period(tables, period)
    rows = paid_income_rows(tables, owner_products(tables, "account"), few_orders=period is not None)
    aligned = align_income_targets(monthly_income(rows, "owner_id"), _targets(tables, "account"))
    accounts = tables["mkt_account"].select(
        F.col("id").alias("account_id"), "account_code", F.col("name_ar").alias("account_name_ar"),
        F.col("name_en").alias("account_name_en"), "channel_name_ar", "channel_type")
    report = accounts.join(aligned, accounts["account_id"] == aligned["owner_id"])
    return _only(report.select("account_id", "account_code", "account_name_ar", "account_name_en",
                               "channel_name_ar", "channel_type", *MEASURES), period)


def period_achievement(tables: Tables, match_store: bool = False) -> DataFrame:
    """For every target row, the paid income of its section, project or account in its
    month (``YYYYMM``) or whole year (``YYYY00``), with achievement, variance, profit, ROI.

    Lines meet orders on the order id alone unless ``match_store``. Income is summed per
    owner and month once; each month then also feeds its year, so the range condition
    on order time becomes an equi-join on the period code.
    """
    owners = None
    for kind in ("section", "project", "account"):
        part = owner_products(tables, kind).withColumn("target_type", F.lit(kind))
        owners = part if owners is None else owners.unionByName(part)
    rows = paid_income_rows(tables, owners, match_store=match_store)
    monthly = (rows.withColumn("period", month_code(F.col("order_created_at")))
               .where(F.col("period").isNotNull())
               .groupBy("target_type", "owner_id", "period").agg(F.sum("total").alias("income")))
    rolled = (monthly.withColumn("period", F.explode(F.array(
                  F.col("period"), F.concat(F.substring("period", 1, 4), F.lit("00")))))
              .groupBy("target_type", "owner_id", "period").agg(F.sum("income").alias("actual")))
    targets = tables["period_target"]
    joined = targets.join(
        rolled,
        (targets["target_type"] == rolled["target_type"]) & (targets["target_id"] == rolled["owner_id"])
        & (targets["period"] == rolled["period"]), "left")
    actual = F.coalesce(F.col("actual"), F.lit(0.0))
    cost = F.coalesce(targets["cost"], F.lit(0.0))
    return joined.select(
        targets["id"].alias("target_row_id"), targets["period"], targets["target_type"],
        targets["target_id"], targets["target"], targets["cost"],
        actual.alias("actual_income"),
        kpi.achievement_percent(actual, targets["target"]).alias("achievement_percent"),
        (actual - targets["target"]).alias("variance"),
        kpi.profit(actual, cost).alias("profit"),
        kpi.roi(actual, cost).alias("roi"),
    )


def report_periods(tables: Tables) -> DataFrame:
    """Distinct periods having paid project income or a project target, with flags."""
    rows = paid_income_rows(tables, owner_products(tables, "project"))
    income = (rows.select(month_code(F.col("order_created_at")).alias("period"))
              .where(F.col("period").isNotNull()).distinct().withColumn("has_income", F.lit(True)))
    targets = (tables["period_target"].where(F.col("target_type") == "project")
               .select("period").distinct().withColumn("has_target", F.lit(True)))
    both = income.join(targets, "period", "full_outer")
    return both.select("period", F.coalesce("has_income", F.lit(False)).alias("has_income"),
                       F.coalesce("has_target", F.lit(False)).alias("has_target"))
