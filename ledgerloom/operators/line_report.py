"""Every order line with its order, product, section, project and marketing account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_orders, join_products, line_frame, order_frame, product_keys, with_line_key
from ledgerloom.tables import Tables


def product_dimension(tables: Tables) -> DataFrame:
    """Catalog products under both match keys, left-joined to their section relation,
    section, the section's project, and each marketing account. Catalog-sized."""
    keys = product_keys(tables["shop_product"], F.col("product_name").alias("catalog_name"))
    rel = tables["product_section"].select(F.col("product_id").alias("rel_product"),
                                           F.col("section_id").alias("rel_section"))
    sec = tables["shop_section"].select(F.col("id").alias("sec_id"), "section_name_ar",
                                        F.col("project_id").alias("sec_project"))
    proj = tables["shop_project"].select(F.col("id").alias("proj_id"), "project_name_ar")
    pacc = tables["product_account"].select(F.col("product_id").alias("pa_product"),
                                            F.col("account_id").alias("pa_account"))
    acc = tables["mkt_account"].select(F.col("id").alias("acc_id"), F.col("name_ar").alias("account_name_ar"))
    return (keys.join(rel, keys["product_row_id"] == rel["rel_product"], "left")
            .join(sec, F.col("rel_section") == F.col("sec_id"), "left")
            .join(proj, F.col("sec_project") == F.col("proj_id"), "left")
            .join(pacc, keys["product_row_id"] == F.col("pa_product"), "left")
            .join(acc, F.col("pa_account") == F.col("acc_id"), "left")
            .select("product_row_id", "product_store", "match_kind", "match_value", "catalog_name",
                    "section_name_ar", "project_name_ar", "account_name_ar"))


def order_line_report(tables: Tables) -> DataFrame:
    """All lines, all statuses, one row per matching order x product x account combination,
    with fixed placeholders for missing parts. ``line_id`` repeats across combinations."""
    lines = with_line_key(line_frame(tables["order_detail"], "product_name", "total", "order_detail_uuid"))
    with_products = join_products(lines, product_dimension(tables), how="left")
    orders = order_frame(tables["shop_order"], "order_code", "order_created_at", "customer_name", "order_total",
                         "payment_status", "store_name")
    joined = join_orders(with_products, orders, how="left")
    return joined.select(
        "line_id",
        F.coalesce("order_code", F.lit("N/A")).alias("order_code"),
        F.col("order_created_at").cast("timestamp_ntz").alias("order_created_at"),
        F.coalesce("customer_name", F.lit("Unknown")).alias("customer_name"),
        F.coalesce("catalog_name", "product_name", F.lit("No Product")).alias("product_name"),
        F.coalesce("line_product_id", "line_sku").alias("product_id_char"),
        F.col("line_sku").alias("product_sku"),
        F.coalesce("total", F.lit(0.0)).alias("line_total"),
        F.coalesce("order_total", F.lit(0.0)).alias("order_total"),
        F.coalesce("payment_status", F.lit("Unknown")).alias("payment_status"),
        F.coalesce("store_name", F.lit("Unknown")).alias("store_name"),
        F.coalesce("project_name_ar", F.lit("No Project")).alias("project_name_ar"),
        F.coalesce("section_name_ar", F.lit("No Section")).alias("section_name_ar"),
        "order_detail_uuid",
        F.coalesce("account_name_ar", F.lit("No Account")).alias("marketing_account_name_ar"),
    )
