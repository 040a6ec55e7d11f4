"""Bulk edits of the catalog hierarchy and target plans, as set operations.

A request is a DataFrame of product row ids (it may be as large as the catalog), so
each edit is a join of the request with the relation table, never a per-product loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import with_row_number


def section_store(sections: DataFrame, projects: DataFrame, stores: DataFrame, section_id: int) -> DataFrame:
    """One row for ``section_id``: its project and that project's store code."""
    return (sections.where(F.col("id") == section_id).select(F.col("id").alias("section_id"), "project_id")
            .join(projects.select(F.col("id").alias("p_id"), F.col("store_id").alias("p_store")),
                  F.col("project_id") == F.col("p_id"), "left")
            .join(stores.select(F.col("id").alias("st_id"), F.col("store_code").alias("section_store")),
                  F.col("p_store") == F.col("st_id"), "left")
            .select("section_id", "project_id", "section_store"))


def bulk_assign_section(request: DataFrame, products: DataFrame, relations: DataFrame, target: DataFrame,
                        section_id: int, replace: bool = False) -> tuple[DataFrame, DataFrame]:
    """Plan a bulk section assignment.

    ``request`` holds ``product_id_int`` (catalog row ids); ``target`` is the one-row
    frame of :func:`section_store`. Returns (one row per distinct listed product with its
    action, the listed products whose store differs from the section's store). The whole
    request must be refused when the second frame is not empty.
    """
    listed = request.select("product_id_int").distinct()
    with_store = listed.join(products.select(F.col("id").alias("product_id_int"), "store_id"), "product_id_int", "left")
    checked = with_store.withColumn("section_id", F.lit(section_id).cast("bigint")).join(
        F.broadcast(target), "section_id", "left")
    mismatched = checked.where(~F.col("store_id").eqNullSafe(F.col("section_store")) | F.col("store_id").isNull())
    related = relations.select(F.col("product_id").alias("product_id_int")).distinct().withColumn("has_rel", F.lit(True))
    planned = checked.join(related, "product_id_int", "left")
    action = (F.when(F.col("has_rel").isNull(), F.lit("created"))
              .when(F.lit(replace), F.lit("updated")).otherwise(F.lit("skipped")))
    return (planned.select("product_id_int", F.col("section_id").cast("bigint"), F.col("project_id").cast("bigint"),
                           action.alias("action")),
            mismatched.select("product_id_int", "store_id", "section_store"))


def apply_section_assignment(relations: DataFrame, planned: DataFrame) -> DataFrame:
    """The relation table after a planned assignment: new relations appended, replaced ones
    pointed at the new section and project."""
    updates = planned.where(F.col("action") == "updated").select(
        F.col("product_id_int").alias("u_product"), F.col("section_id").alias("u_section"),
        F.col("project_id").alias("u_project"))
    kept = relations.join(updates, relations["product_id"] == updates["u_product"], "left").select(
        "id", "product_id", F.coalesce("u_section", "section_id").alias("section_id"),
        F.coalesce("u_project", "project_id").alias("project_id"))
    base_id = relations.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    created = with_row_number(planned.where(F.col("action") == "created"), [F.col("product_id_int").asc()], name="_n")
    new_rows = created.select((F.lit(base_id) + F.col("_n")).alias("id"), F.col("product_id_int").alias("product_id"),
                              "section_id", "project_id")
    return kept.unionByName(new_rows)


def bulk_assign_marketing(request: DataFrame, relations: DataFrame, account_id: int) -> DataFrame:
    """One row per distinct listed product: 'created' unless (product, account) exists."""
    listed = request.select("product_id_int").distinct()
    pairs = (relations.where(F.col("account_id") == account_id)
             .select(F.col("product_id").alias("product_id_int")).distinct().withColumn("has_pair", F.lit(True)))
    return listed.join(pairs, "product_id_int", "left").select(
        "product_id_int", F.lit(account_id).cast("bigint").alias("account_id"),
        F.when(F.col("has_pair").isNull(), F.lit("created")).otherwise(F.lit("skipped")).alias("action"))


def apply_marketing_assignment(relations: DataFrame, planned: DataFrame) -> DataFrame:
    """The account relation table with the created pairs appended."""
    base_id = relations.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    created = with_row_number(planned.where(F.col("action") == "created"), [F.col("product_id_int").asc()], name="_n")
    return relations.unionByName(created.select((F.lit(base_id) + F.col("_n")).alias("id"),
                                                F.col("product_id_int").alias("product_id"), "account_id"))


DEFAULT_COST_PERCENT = 20.0


def expand_target_plans(plans: DataFrame, existing: DataFrame) -> DataFrame:
    """Yearly and monthly target rows of target plans, skipping periods already present.

    ``plans`` columns: target_type, target_id, year, include_year (bool), months
    (array<int>), amount, split ('even' or 'repeat'), cost_amount (NULL for none) and
    cost_percent (NULL for the default). Each plan with amount > 0 yields one row per
    requested period. With an even split each row gets amount / n, n counting every
    requested period (skipped ones too); cost is the manual amount split the same way,
    else the percentage of the row's target.
    """
    valid = plans.where(F.col("amount") > 0)
    periods = F.concat(
        F.when(F.col("include_year"), F.array(F.format_string("%04d00", F.col("year"))))
        .otherwise(F.array().cast("array<string>")),
        F.transform(F.coalesce(F.col("months"), F.array().cast("array<int>")),
                    lambda m: F.format_string("%04d%02d", F.col("year"), m)))
    rows = valid.select("*", F.size(periods).alias("n"), F.explode(periods).alias("period"))
    share = F.when(F.col("split") == "repeat", F.lit(1.0)).otherwise(F.lit(1.0) / F.col("n"))
    target = F.col("amount") * share
    cost = F.when(F.col("cost_amount").isNotNull(), F.col("cost_amount") * share) \
        .otherwise(target * F.coalesce(F.col("cost_percent"), F.lit(DEFAULT_COST_PERCENT)) / 100.0)
    planned = rows.select("period", "target_type", F.col("target_id").cast("bigint"),
                          target.cast("double").alias("target"), cost.cast("double").alias("cost"))
    present = existing.select(F.col("period").alias("e_period"), F.col("target_type").alias("e_type"),
                              F.col("target_id").alias("e_id")).distinct().withColumn("present", F.lit(True))
    joined = planned.join(present, (F.col("period") == F.col("e_period")) & (F.col("target_type") == F.col("e_type"))
                          & (F.col("target_id") == F.col("e_id")), "left")
    return joined.select("period", "target_type", "target_id", "target", "cost",
                         F.when(F.col("present").isNull(), F.lit("created")).otherwise(F.lit("skipped"))
                         .alias("action"))


def apply_targets(existing: DataFrame, expanded: DataFrame) -> DataFrame:
    """The target table with the created rows appended (new ids after the maximum)."""
    base_id = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    created = with_row_number(expanded.where(F.col("action") == "created"),
                              [F.col("target_type").asc(), F.col("target_id").asc(), F.col("period").asc()], name="_n")
    return existing.unionByName(created.select((F.lit(base_id) + F.col("_n")).alias("id"), "period", "target_type",
                                               "target_id", "target", "cost"))
