"""Audit and data-quality jobs over a folder of shop tables: ``job(spark, root) -> DataFrame``.

The audit clock defaults to 2026-10-31 00:00:00; pass ``as_of`` for another date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit, quality
from ledgerloom.operators.line_report import order_line_report as _line_report
from ledgerloom.plans.ingest import write_and_read
from ledgerloom.session import work_dir
from ledgerloom.tables import Tables

AS_OF = audit.DEFAULT_AS_OF


def _strip(df: DataFrame) -> DataFrame:
    return df.drop("rank_value")


def audit_orphan_details(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Orphan lines grouped by order id, product key, name and store."""
    return _strip(audit.audit_orphan_details(Tables(spark, root), as_of))


def audit_missing_products(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Lines whose product is not in the catalog, by product key, name and store."""
    return _strip(audit.audit_missing_products(Tables(spark, root), as_of))


def audit_no_project(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Catalog products with no section relation."""
    return _strip(audit.audit_no_project(Tables(spark, root), as_of))


def audit_no_marketing(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Catalog products with no marketing account."""
    return _strip(audit.audit_no_marketing(Tables(spark, root), as_of))


def audit_incomplete_assignment(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Catalog products with exactly one kind of relation."""
    return _strip(audit.audit_incomplete_assignment(Tables(spark, root), as_of))


def data_audit(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The five audits in one ranked table."""
    return audit.data_audit(Tables(spark, root), as_of)


def audit_crosstab(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Audit issue counts by type and priority."""
    return audit.audit_crosstab(audit.audit_rows(Tables(spark, root), as_of))


def audit_filter(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The default audit view: high-priority issues with revenue."""
    kept = audit.audit_filter(audit.data_audit(Tables(spark, root), as_of))
    return kept.select("id", "issue_type", "product_sku", "store_id", "total_order_value", "priority")


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line whose order id finds no order under the store rule."""
    return audit.orphan_lines(Tables(spark, root))


def order_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its order, product, section, project and account, all statuses."""
    return _line_report(Tables(spark, root))


def duplicate_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders stored more than once per order id and store."""
    return quality.duplicate_order_report(Tables(spark, root))


PROFILES = [
    ("shop_order", ["order_id", "store_id"]),
    ("shop_order", ["order_id"]),
    ("order_detail", ["order_linked_id", "order_detail_uuid"]),
    ("shop_product", ["product_id", "store_id"]),
]


def duplicate_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate groups and surplus rows for the standard key lists of orders, lines, products."""
    tables = Tables(spark, root)
    out = None
    for table, keys in PROFILES:
        part = quality.duplicate_key_profile(tables[table], keys, table)
        out = part if out is None else out.unionByName(part)
    return out


def constraint_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each order and line row with its ok flag and the first broken constraint.

    Writes the accepted rows of each table under ``out``, and the rejected ones with their
    reason to ``quarantine/``.
    """
    t = Tables(spark, root)
    target = out or work_dir(spark, "constraint_split")
    split = []
    for name, judge in (("shop_order", quality.judged_orders), ("order_detail", quality.judged_lines)):
        # Judged once with all columns, so that neither output has to find its rows again by id.
        rows = write_and_read(judge(t[name]), f"{target}/judged/{name}.parquet")
        rows.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{target}/{name}.parquet")
        rows.where("reason is not null").write.mode("overwrite").parquet(f"{target}/quarantine/{name}.parquet")
        split.append(quality.split_rows(rows, name))
    return split[0].unionByName(split[1])


def required_field_split(spark: SparkSession, root: str) -> DataFrame:
    """Order rows taken as incoming mapped rows: skipped, rejected or accepted."""
    orders = Tables(spark, root)["shop_order"]
    return quality.required_field_split(orders, ["order_id", "store_id"], ["order_id"], ["order_total"])


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """The ten stores with the most order lines."""
    return quality.top_stores(Tables(spark, root)["order_detail"])


def deduplicate_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines without repeats: the oldest per order, name, SKU and store. Writes the line table
    without them under ``out``."""
    target = out or work_dir(spark, "deduplicate_order_lines")
    kept = write_and_read(quality.deduplicate_order_lines(Tables(spark, root)["order_detail"]),
                          f"{target}/order_detail.parquet")
    return kept.select("id", "order_linked_id", "product_name", "product_sku", "store_id", "total")


def deduplicate_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders without repeats: the oldest row per (order_id, store_id). Writes the order table
    without them under ``out``, then the line table without repeated lines."""
    target = out or work_dir(spark, "deduplicate_orders")
    kept = write_and_read(quality.deduplicate_orders(Tables(spark, root)["shop_order"]), f"{target}/shop_order.parquet")
    deduplicate_order_lines(spark, root, target)
    return kept.select("id", "order_id", "store_id", "payment_status", "order_total", "order_created_at")
