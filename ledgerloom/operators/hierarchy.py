"""Catalog hierarchy: product -> section -> project -> store, and product <-> account -> channel.

Relations are small next to the sales facts, but they grow with the catalog, so every
step is a join or an aggregation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import period_bounds, period_month, period_year
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.audit import relation_flags
from ledgerloom.tables import Tables


def assignment_status(tables: Tables) -> DataFrame:
    """Per product: has a section relation, has a marketing account, and complete/partial/none."""
    flags = relation_flags(tables)
    status = (F.when(F.col("has_project") & F.col("has_marketing"), F.lit("complete"))
              .when(F.col("has_project") | F.col("has_marketing"), F.lit("partial"))
              .otherwise(F.lit("none")))
    return flags.select(F.col("product_row_id").alias("product_id_int"), "has_project", "has_marketing",
                        status.alias("status"))


def _relation_projects(tables: Tables) -> DataFrame:
    rel = tables["product_section"]
    sec = tables["shop_section"].select(F.col("id").alias("sec_id"), F.col("project_id").alias("sec_project"))
    return rel.join(sec, rel["section_id"] == sec["sec_id"], "left")


def store_mismatches(tables: Tables) -> DataFrame:
    """Section relations whose project belongs to another store than the product's.

    The relation's project is its section's project, else its own stored copy. A NULL
    product store counts as different; a project without a store never mismatches.
    """
    rel = _relation_projects(tables).withColumn("rel_project", F.coalesce("sec_project", "project_id"))
    projects = tables["shop_project"].select(F.col("id").alias("proj_id"), F.col("store_id").alias("proj_store"))
    stores = tables["shop_store"].select(F.col("id").alias("store_row_id"), "store_code")
    products = tables["shop_product"].select(F.col("id").alias("prod_id"), F.col("store_id").alias("prod_store"))
    joined = (rel.join(projects, F.col("rel_project") == F.col("proj_id"))
              .where(F.col("proj_store").isNotNull())
              .join(stores, F.col("proj_store") == F.col("store_row_id"), "left")
              .join(products, rel["product_id"] == F.col("prod_id"), "left"))
    mismatch = ~F.col("store_code").eqNullSafe(F.col("prod_store")) | F.col("prod_store").isNull()
    return joined.where(mismatch).select(
        rel["id"].alias("relation_id"), rel["product_id"].alias("product_id_int"),
        F.col("rel_project").alias("project_id"), F.col("store_code").alias("project_store_code"),
        F.col("prod_store").alias("product_store_id"))


def _first_relation_section(relations: DataFrame) -> DataFrame:
    """Per product, the section of its lowest-id relation that has a section."""
    return (relations.where(F.col("section_id").isNotNull())
            .groupBy(F.col("product_id").alias("rel_product"))
            .agg(F.min_by("section_id", "id").alias("rel_section")))


_ENRICH_SCHEMA = ["kind", "row_id", "project_id", "store_id", "channel_type", "section_id", "changed"]


def enrich_relations(tables: Tables) -> DataFrame:
    """Recomputed derived links, one row per relation or product, with a NULL-aware changed flag."""
    sec_rel = _relation_projects(tables).select(
        F.lit("section_relation").alias("kind"), F.col("id").alias("row_id"),
        F.col("sec_project").alias("project_id"), F.lit(None).cast("string").alias("store_id"),
        F.lit(None).cast("string").alias("channel_type"), F.col("section_id"),
        (~F.col("sec_project").eqNullSafe(F.col("project_id"))).alias("changed"))
    acc = tables["product_account"]
    products = tables["shop_product"].select(F.col("id").alias("prod_id"), F.col("store_id").alias("prod_store"))
    accounts = tables["mkt_account"].select(F.col("id").alias("acc_id"), "channel_type")
    acc_rel = (acc.join(products, acc["product_id"] == F.col("prod_id"), "left")
               .join(accounts, acc["account_id"] == F.col("acc_id"), "left")
               .select(F.lit("account_relation").alias("kind"), acc["id"].alias("row_id"),
                       F.lit(None).cast("bigint").alias("project_id"), F.col("prod_store").alias("store_id"),
                       "channel_type", F.lit(None).cast("bigint").alias("section_id"),
                       F.lit(None).cast("boolean").alias("changed")))
    first = _first_relation_section(tables["product_section"])
    prod = tables["shop_product"]
    derived = F.coalesce(F.col("rel_section"), prod["section_id"])
    prod_rows = (prod.join(first, prod["id"] == F.col("rel_product"), "left")
                 .select(F.lit("product").alias("kind"), prod["id"].alias("row_id"),
                         F.lit(None).cast("bigint").alias("project_id"), prod["store_id"],
                         F.lit(None).cast("string").alias("channel_type"), derived.alias("section_id"),
                         (~derived.eqNullSafe(prod["section_id"])).alias("changed")))
    return sec_rel.unionByName(acc_rel).unionByName(prod_rows).select(*_ENRICH_SCHEMA)


def backfill_hierarchy(tables: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fill NULL hierarchy links where the answer is unambiguous; set values are left alone.

    1. a section with no project gets the project whose legacy section points to it, if
       exactly one does; 2. a relation with a project but no section gets that project's
       legacy section; 3. a product with no section gets its lowest-id relation's section
       (after step 2). Returns the fills (entity, row_id, column_name, new_value) and the
       three updated tables.
    """
    sections = tables["shop_section"]
    projects = tables["shop_project"]
    legacy = (projects.where(F.col("legacy_section_id").isNotNull())
              .groupBy(F.col("legacy_section_id").alias("leg_section"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("leg_project"))
              .where(F.col("n") == 1).drop("n"))
    sec_join = sections.join(legacy, sections["id"] == legacy["leg_section"], "left")
    sec_fill = F.when(sections["project_id"].isNull(), F.col("leg_project"))
    new_sections = sec_join.select(*[sections[c] for c in sections.columns if c != "project_id"],
                                   F.coalesce(sections["project_id"], sec_fill).alias("project_id")) \
        .select(*sections.columns)
    fills_1 = sec_join.where(sec_fill.isNotNull()).select(
        F.lit("section").alias("entity"), sections["id"].alias("row_id"),
        F.lit("project_id").alias("column_name"), sec_fill.alias("new_value"))

    rel = tables["product_section"]
    proj_leg = projects.select(F.col("id").alias("p_id"), F.col("legacy_section_id").alias("p_legacy"))
    rel_join = rel.join(proj_leg, rel["project_id"] == proj_leg["p_id"], "left")
    rel_fill = F.when(rel["section_id"].isNull() & rel["project_id"].isNotNull(), F.col("p_legacy"))
    new_rel = rel_join.select(*[rel[c] for c in rel.columns if c != "section_id"],
                              F.coalesce(rel["section_id"], rel_fill).alias("section_id")).select(*rel.columns)
    fills_2 = rel_join.where(rel_fill.isNotNull()).select(
        F.lit("relation").alias("entity"), rel["id"].alias("row_id"),
        F.lit("section_id").alias("column_name"), rel_fill.alias("new_value"))

    prod = tables["shop_product"]
    first = _first_relation_section(new_rel)
    prod_join = prod.join(first, prod["id"] == first["rel_product"], "left")
    prod_fill = F.when(prod["section_id"].isNull(), F.col("rel_section"))
    new_prod = prod_join.select(*[prod[c] for c in prod.columns if c != "section_id"],
                                F.coalesce(prod["section_id"], prod_fill).alias("section_id")).select(*prod.columns)
    fills_3 = prod_join.where(prod_fill.isNotNull()).select(
        F.lit("product").alias("entity"), prod["id"].alias("row_id"),
        F.lit("section_id").alias("column_name"), prod_fill.alias("new_value"))
    fills = fills_1.unionByName(fills_2).unionByName(fills_3)
    return fills, {"shop_section": new_sections, "product_section": new_rel, "shop_product": new_prod}


def _dims(tables: Tables) -> DataFrame:
    sec = tables["shop_section"].select(F.lit("section").alias("dim_type"), F.col("id").alias("dim_id"),
                                        F.col("section_code").alias("code"), F.col("section_name_ar").alias("name_ar"))
    proj = tables["shop_project"].select(F.lit("project").alias("dim_type"), F.col("id").alias("dim_id"),
                                         F.col("project_code").alias("code"),
                                         F.col("project_name_ar").alias("name_ar"))
    acc = tables["mkt_account"].select(F.lit("account").alias("dim_type"), F.col("id").alias("dim_id"),
                                       F.col("account_code").alias("code"), F.col("name_ar").alias("name_ar"))
    return sec.unionByName(proj).unionByName(acc)


def resolve_target_objects(tables: Tables) -> DataFrame:
    """Each target's section, project or account with its external code and Arabic name."""
    targets = tables["period_target"]
    dims = _dims(tables).withColumn("found", F.lit(True))
    joined = targets.join(dims, (targets["target_type"] == dims["dim_type"])
                          & (targets["target_id"] == dims["dim_id"]), "left")
    return joined.select(targets["id"], "target_type", "target_id", F.col("code").alias("object_code"),
                         F.col("name_ar").alias("object_name"),
                         F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def period_parts(tables: Tables) -> DataFrame:
    """Year, month, yearly flag, type and ``[start, end)`` dates of each target period."""
    targets = tables["period_target"]
    period = F.col("period")
    start, end = period_bounds(period)
    month = period_month(period)
    return targets.select(
        "id", "period", period_year(period).alias("period_year"), month.alias("period_month"),
        (month == "00").alias("is_yearly"),
        F.when(month == "00", F.lit("yearly")).when(month.isNotNull(), F.lit("monthly")).alias("period_type"),
        start.alias("start_date"), end.alias("end_date"))


def _part(c, placeholder: str):
    return F.when(is_blank(c), F.lit(placeholder)).otherwise(c)


def display_labels(tables: Tables) -> DataFrame:
    """``[code] name`` for stores, sections and accounts; ``[store] [code] name`` for projects
    and products. Blank codes show 'N/A', blank names 'Unnamed'."""
    def bracket(c):
        return F.concat(F.lit("["), _part(c, "N/A"), F.lit("]"))

    def label(*parts):
        return F.concat_ws(" ", *parts)

    stores = tables["shop_store"]
    rows = [
        stores.select(F.lit("store").alias("entity"), F.col("id").alias("row_id"),
                      label(bracket(F.col("store_code")), _part(F.col("store_name_ar"), "Unnamed")).alias("label")),
        tables["shop_section"].select(F.lit("section").alias("entity"), F.col("id").alias("row_id"),
                                      label(bracket(F.col("section_code")),
                                            _part(F.col("section_name_ar"), "Unnamed")).alias("label")),
        tables["mkt_account"].select(F.lit("account").alias("entity"), F.col("id").alias("row_id"),
                                     label(bracket(F.col("account_code")),
                                           _part(F.col("name_ar"), "Unnamed")).alias("label")),
    ]
    proj = tables["shop_project"]
    st = stores.select(F.col("id").alias("st_id"), F.col("store_code").alias("st_code"))
    rows.append(proj.join(st, proj["store_id"] == st["st_id"], "left").select(
        F.lit("project").alias("entity"), proj["id"].alias("row_id"),
        label(bracket(F.col("st_code")), bracket(F.col("project_code")),
              _part(F.col("project_name_ar"), "Unnamed")).alias("label")))
    prod = tables["shop_product"]
    name = F.when(is_blank(F.col("product_name_ar")), F.col("product_name")).otherwise(F.col("product_name_ar"))
    rows.append(prod.select(F.lit("product").alias("entity"), F.col("id").alias("row_id"),
                            label(bracket(F.col("store_id")), bracket(F.col("product_id")),
                                  _part(name, "Unnamed")).alias("label")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def dimension_search(tables: Tables, text: str = "ST01") -> DataFrame:
    """Stores, projects and accounts whose code equals ``text`` or whose Arabic name contains
    it, ignoring case. Blank text matches everything."""
    dims = [
        tables["shop_store"].select(F.lit("store").alias("dimension"), F.col("id").alias("row_id"),
                                    F.col("store_code").alias("code"), F.col("store_name_ar").alias("name_ar")),
        tables["shop_project"].select(F.lit("project").alias("dimension"), F.col("id").alias("row_id"),
                                      F.col("project_code").alias("code"),
                                      F.col("project_name_ar").alias("name_ar")),
        tables["mkt_account"].select(F.lit("account").alias("dimension"), F.col("id").alias("row_id"),
                                     F.col("account_code").alias("code"), F.col("name_ar")),
    ]
    out = dims[0].unionByName(dims[1]).unionByName(dims[2])
    if text is None or text.strip() == "":
        return out
    needle = F.lit(text.lower())
    return out.where((F.lower(F.col("code")) == needle) | F.lower(F.col("name_ar")).contains(needle))


def product_selection(tables: Tables, mode: str = "unassigned", kind: str = "section",
                      store: str | None = None, exclude_used: bool = False) -> DataFrame:
    """Products to assign: 'all', 'unassigned' (no relation of ``kind``) or 'incomplete'
    (status partial or none); optionally one store; optionally without related products."""
    flags = relation_flags(tables)
    has_kind = F.col("has_project") if kind == "section" else F.col("has_marketing")
    prod = tables["shop_product"]
    joined = prod.join(flags, prod["id"] == flags["product_row_id"])
    if mode == "unassigned":
        joined = joined.where(~has_kind)
    elif mode == "incomplete":
        joined = joined.where(~(F.col("has_project") & F.col("has_marketing")))
    elif mode != "all":
        raise ValueError(f"unknown selection mode {mode!r}")
    if store is not None:
        joined = joined.where(prod["store_id"] == store)
    if exclude_used:
        joined = joined.where(~has_kind)
    return joined.select(prod["id"].alias("product_id_int"), prod["product_id"], prod["store_id"])
