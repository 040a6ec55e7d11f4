"""Suggestions that a person confirms before they are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank, name_key
from ledgerloom.tables import Tables


def vote_key(name_ar: Column, name: Column) -> Column:
    """Match key of a product's Arabic name, else its name, without digits; NULL if nothing is left."""
    chosen = F.when(is_blank(name_ar), name).otherwise(name_ar)
    key = name_key(F.regexp_replace(name_key(chosen), r"\p{Nd}", ""))
    return F.when(key != "", key)


def best_sections(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The section with the most votes: one row per name and store, and one per name for sections
    open to every store."""
    best = F.max(F.struct("votes", (-F.col("section_id")).alias("first")))
    in_store = (votes.where("known_store and store_code is not null").groupBy("name", F.col("store_code").alias("store_id"))
                .agg(best.alias("in_store")))
    return in_store, votes.where("known_store is null").groupBy("name").agg(best.alias("anywhere"))


def suggest_product_sections(tables: Tables) -> DataFrame:
    """For every product without a section, the allowed section most products of its name have.

    A section is allowed unless its project belongs to a known store other than the product's.
    The best section is found per name for each store, and per name for sections open to every
    store. So an unassigned product meets two rows at most, however many sections its name has.
    """
    products = tables["shop_product"].select("id", "store_id", vote_key(F.col("product_name_ar"), F.col("product_name")).alias("name"))
    relations = tables["product_section"].select(F.col("product_id").alias("id"), "section_id")
    stores = tables["shop_store"].select(F.col("id").alias("store"), "store_code", F.lit(True).alias("known_store"))
    projects = (tables["shop_project"].select(F.col("id").alias("project_id"), F.col("store_id").alias("store"))
                .join(stores, "store", "left"))
    sections = (tables["shop_section"].select(F.col("id").alias("section_id"), "project_id")
                .join(projects, "project_id", "left").select("section_id", "store_code", "known_store"))
    votes = (products.where("name is not null").join(relations.distinct(), "id")
             .groupBy("name", "section_id").agg(F.count("*").alias("votes")).join(sections, "section_id"))
    in_store, anywhere = best_sections(votes)
    return (products.join(relations, "id", "left_anti").join(in_store, ["name", "store_id"], "left").join(anywhere, "name", "left")
            .groupBy("id").agg(F.max(F.greatest("anywhere", "in_store")).alias("best"))
            .select(F.col("id").alias("product_id_int"), (-F.col("best.first")).alias("section_id"),
                    F.coalesce("best.votes", F.lit(0)).cast("bigint").alias("votes")))
