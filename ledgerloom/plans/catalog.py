"""Catalog hierarchy and target jobs over a folder of shop tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import period_calendar as calendar_frame
from ledgerloom.operators import assign, hierarchy, linking, suggest
from ledgerloom.plans.ingest import write_and_read
from ledgerloom.session import work_dir
from ledgerloom.tables import Tables


def assignment_status(spark: SparkSession, root: str) -> DataFrame:
    """Per product: section relation, marketing account, and complete/partial/none."""
    return hierarchy.assignment_status(Tables(spark, root))


def store_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Section relations whose project belongs to another store than the product."""
    return hierarchy.store_mismatches(Tables(spark, root))


def enrich_relations(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed derived links of relations and products, flagged where they change."""
    return hierarchy.enrich_relations(Tables(spark, root))


def backfill_hierarchy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill unambiguous missing hierarchy links, write the three updated tables under ``out``
    (a fresh folder in the shared work area when not given) and return the fills."""
    fills, updated = hierarchy.backfill_hierarchy(Tables(spark, root))
    target = out or work_dir(spark, "backfill_hierarchy")
    for name, frame in updated.items():
        frame.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return fills


def resolve_target_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each target's object with its external code, flagging unknown objects."""
    return hierarchy.resolve_target_objects(Tables(spark, root))


def period_parts(spark: SparkSession, root: str) -> DataFrame:
    """Target period codes split into year, month, yearly flag and bounds."""
    return hierarchy.period_parts(Tables(spark, root))


def period_calendar(spark: SparkSession, root: str, first_year: int | None = None,
                    as_of: dt.date | None = None, years_ahead: int = 2) -> DataFrame:
    """The period dimension (yearly ``YYYY00`` and monthly ``YYYYMM`` codes with labels) from
    ``first_year`` to ``as_of``'s year plus ``years_ahead``. Unset bounds come from the data:
    the first year is the earliest of order years and target period years, and ``as_of`` is
    the latest order time (so reruns on the same tables give the same calendar). Two
    one-row aggregates come back to the driver."""
    t = Tables(spark, root)
    if first_year is None or as_of is None:
        orders = t["shop_order"].agg(F.min(F.year("order_created_at")).alias("first"),
                                     F.max("order_created_at").alias("last"))
        targets = (t["period_target"].where(F.col("period").rlike("^[0-9]{6}$"))
                   .agg(F.min(F.substring("period", 1, 4).cast("int")).alias("target_first")))
        first, last = orders.first()
        target_first = targets.first()[0]
        today = dt.date.today()
        as_of = as_of or (last.date() if last is not None else today)
        starts = [y for y in (first, target_first) if y is not None]
        first_year = first_year or (min(starts) if starts else as_of.year)
    return calendar_frame(spark, first_year, as_of, years_ahead)


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels for stores, sections, accounts, projects and products."""
    return hierarchy.display_labels(Tables(spark, root))


def dimension_search(spark: SparkSession, root: str, text: str = "ST01") -> DataFrame:
    """Stores, projects and accounts by exact code or Arabic name fragment."""
    return hierarchy.dimension_search(Tables(spark, root), text)


def product_selection(spark: SparkSession, root: str, mode: str = "unassigned", kind: str = "section",
                      store: str | None = None, exclude_used: bool = False) -> DataFrame:
    """Products to assign: all, unassigned or incomplete."""
    return hierarchy.product_selection(Tables(spark, root), mode, kind, store, exclude_used)


def clean_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Every order line's product name with its clean name."""
    return linking.clean_product_names(Tables(spark, root)["order_detail"])


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Name match keys of line and product names."""
    t = Tables(spark, root)
    return linking.normalize_names(t["order_detail"], t["shop_product"])


def trim_join_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both tables with trimmed join keys under ``out``; return changed-row counts."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "trim_join_keys")
    for name, columns in (("shop_order", linking.ORDER_KEY_COLUMNS), ("order_detail", linking.LINE_KEY_COLUMNS)):
        linking.trimmed(t[name], columns).drop("_changed").write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return linking.trim_counts(t["shop_order"], t["order_detail"])


def build_product_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Catalog products implied by the lines; the catalog with them appended is written."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "build_product_catalog")
    candidates = write_and_read(linking.catalog_candidates(t["order_detail"], t["shop_product"]),
                                f"{target}/catalog_candidate.parquet")
    catalog = t["shop_product"].unionByName(linking.new_catalog_rows(t["shop_product"], candidates))
    catalog.write.mode("overwrite").parquet(f"{target}/shop_product.parquet")
    return candidates


def link_lines_to_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Link every line to a product; the linked line table is written under ``out``."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "link_lines_to_products")
    linked = write_and_read(linking.link_lines(t["order_detail"], t["shop_product"]), f"{target}/line_link.parquet")
    linking.linked_table(linked, t["order_detail"].columns).write.mode("overwrite").parquet(
        f"{target}/order_detail.parquet")
    return linking.link_report(linked)


def bulk_assign_section(spark: SparkSession, root: str, request: DataFrame, section_id: int,
                        replace: bool = False, out: str | None = None) -> DataFrame:
    """Assign the requested products (``product_id_int``) to one section.

    The store check runs before anything is written: one product whose store differs
    from the section's project store refuses the whole request (no rows, no write).
    """
    t = Tables(spark, root)
    target = section_store(spark, t, section_id)
    planned, mismatched = assign.bulk_assign_section(request, t["shop_product"], t["product_section"], target,
                                                     section_id, replace)
    if not mismatched.isEmpty():
        return planned.limit(0)
    dest = out or work_dir(spark, "bulk_assign_section")
    written = write_and_read(planned, f"{dest}/section_assignment.parquet")
    assign.apply_section_assignment(t["product_section"], written).write.mode("overwrite").parquet(
        f"{dest}/product_section.parquet")
    return written


def section_store(spark: SparkSession, t: Tables, section_id: int) -> DataFrame:
    return assign.section_store(t["shop_section"], t["shop_project"], t["shop_store"], section_id)


def bulk_assign_marketing(spark: SparkSession, root: str, request: DataFrame, account_id: int,
                          out: str | None = None) -> DataFrame:
    """Add one account to the requested products; created pairs are appended and written."""
    t = Tables(spark, root)
    dest = out or work_dir(spark, "bulk_assign_marketing")
    written = write_and_read(assign.bulk_assign_marketing(request, t["product_account"], account_id),
                             f"{dest}/account_assignment.parquet")
    assign.apply_marketing_assignment(t["product_account"], written).write.mode("overwrite").parquet(
        f"{dest}/product_account.parquet")
    return written


def generate_period_targets(spark: SparkSession, root: str, plans: DataFrame, out: str | None = None) -> DataFrame:
    """Expand target plans into period rows; created rows are appended to the target table."""
    t = Tables(spark, root)
    dest = out or work_dir(spark, "generate_period_targets")
    written = write_and_read(assign.expand_target_plans(plans, t["period_target"]),
                             f"{dest}/target_plan_rows.parquet")
    assign.apply_targets(t["period_target"], written).write.mode("overwrite").parquet(f"{dest}/period_target.parquet")
    return written


def suggest_product_sections(spark: SparkSession, root: str) -> DataFrame:
    """A section for every unassigned product, from products of the same name."""
    return suggest.suggest_product_sections(Tables(spark, root))
