"""Raw API responses as landed: one row per fetched page or detail body.

``landed_page`` columns: source, kind ('list' or 'detail'), run_id, page, parent_id,
fetched_at, body (JSON text). Bodies are parsed once with ``try_parse_json`` into
Spark's VARIANT type, so truncated JSON, NULL bodies and repeated keys become NULL
instead of failing a task; everything below is JVM-side column work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_wall_clock, wall_clock_ok, written_date
from ledgerloom.functions.text import json_style_key

# Keys that may hold a page's item array, in the order they are tried.
LIST_ROOT_KEYS = ("data", "items", "result", "results", "orders", "products")
# Pagination keys: totals of records and of pages, at the top level or under a wrapper object.
RECORD_KEYS = ("total", "total_count", "totalRecords", "total_records", "count")
PAGE_KEYS = ("last_page", "total_pages", "totalPages", "pages", "page_count")
WRAPPER_KEYS = ("pagination", "meta", "paging", "paginator")
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed(pages: DataFrame) -> DataFrame:
    """Adds ``doc``: the body as a VARIANT, NULL when missing or unparsable. Pages that
    already carry ``doc`` (parsed once and written) are passed through unchanged."""
    if "doc" in pages.columns:
        return pages
    return pages.withColumn("doc", F.try_parse_json(F.col("body")))


def item_array(doc: Column, root_keys=LIST_ROOT_KEYS) -> Column:
    """The page's items: the body itself if it is an array, else the first listed key holding
    an array (even an empty one)."""
    candidates = [F.try_variant_get(doc, "$", "array<variant>")]
    candidates += [F.try_variant_get(doc, f"$.{k}", "array<variant>") for k in root_keys]
    return F.coalesce(*candidates)


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def text_at(v: Column, path: str) -> Column:
    """Value at a JSON path as text (numbers keep their JSON spelling, strings unquoted)."""
    return F.try_variant_get(v, path, "string")


def list_items(pages: DataFrame, root_keys=LIST_ROOT_KEYS) -> DataFrame:
    """One row per object item of every parsable ``kind = 'list'`` page.

    Columns: the page columns (source, run_id, page, fetched_at), ``pos`` (0-based position
    within the page), ``order_id`` (the item's id as text) and ``item`` (VARIANT).
    Non-object elements are dropped; a page landed twice gives its items twice.
    """
    lists = parsed(pages.where(F.col("kind") == "list"))
    exploded = lists.select("source", "run_id", "page", "fetched_at",
                            F.posexplode(item_array(F.col("doc"), root_keys)).alias("pos", "item"))
    return (exploded.where(is_object(F.col("item")))
            .withColumn("order_id", text_at(F.col("item"), "$.id")))


def json_page_items(pages: DataFrame) -> DataFrame:
    """Items of every list page with position, order id and compact JSON text."""
    items = list_items(pages)
    return items.select("source", "run_id", "page", F.col("pos").cast("int").alias("pos"), "order_id",
                        F.to_json(F.col("item")).alias("item_json"))


def detail_items(pages: DataFrame, array_path: str = "order.products", parent_path: str = "order") -> DataFrame:
    """One row per element of the array at ``array_path`` in every parsable detail body,
    paired with the object holding the array (``parent``)."""
    details = parsed(pages.where(F.col("kind") == "detail"))
    parent = F.try_variant_get(F.col("doc"), f"$.{parent_path}", "variant")
    arr = F.try_variant_get(F.col("doc"), f"$.{array_path}", "array<variant>")
    return details.select("source", "run_id", "page", "parent_id", "fetched_at", parent.alias("parent"),
                          F.posexplode(arr).alias("pos", "item"))


def json_detail_items(pages: DataFrame) -> DataFrame:
    """Product lines of every detail body with their parent order's id and store."""
    rows = detail_items(pages)
    item = F.col("item")
    return rows.select("source", "page", F.col("pos").cast("int").alias("pos"),
                       text_at(F.col("parent"), "$.id").alias("parent_order_id"),
                       text_at(F.col("parent"), "$.store_id").alias("parent_store_id"),
                       text_at(item, "$.id").alias("item_id"), text_at(item, "$.name").alias("name"),
                       text_at(item, "$.sku").alias("sku"), text_at(item, "$.total").alias("total"))


def _integer_at(doc: Column, path: str) -> Column:
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(doc, path, "string")
    return (F.when(kind.isin(*_INTEGRAL), F.try_variant_get(doc, path, "bigint"))
            .when((kind == "STRING") & as_text.rlike(r"^-?\d+$"), as_text.try_cast("bigint")))


def _first_integer(doc: Column, keys) -> Column:
    paths = [f"$.{k}" for k in keys] + [f"$.{w}.{k}" for w in WRAPPER_KEYS for k in keys]
    return F.coalesce(*[_integer_at(doc, p) for p in paths])


def page_metadata(pages: DataFrame) -> DataFrame:
    """Total records and total pages of each landed list page.

    Pages fall back to ceil(records / page size), the page size being the number of items on
    page 1 of the run. Bare arrays and unparsable bodies give NULLs.
    """
    lists = parsed(pages.where(F.col("kind") == "list"))
    doc = F.col("doc")
    obj = F.when(is_object(doc), doc)
    meta = lists.select("source", "run_id", "page", "fetched_at",
                        _first_integer(obj, RECORD_KEYS).alias("total_records"),
                        _first_integer(obj, PAGE_KEYS).alias("declared_pages"),
                        F.size(item_array(doc)).alias("n_items"))
    # One page size per run (an aggregate, then a join on the run): a run with very many
    # pages is combined map-side instead of being held whole by one window task.
    sizes = (meta.where((F.col("page") == 1) & (F.col("n_items") > 0))
             .groupBy(F.col("source").alias("_s"), F.col("run_id").alias("_r"))
             .agg(F.max("n_items").alias("page_size")))
    meta = meta.join(sizes, meta["source"].eqNullSafe(sizes["_s"]) & meta["run_id"].eqNullSafe(sizes["_r"]), "left")
    page_size = F.col("page_size")
    fallback = F.when(F.col("total_records").isNotNull() & (page_size > 0),
                      F.ceil(F.col("total_records") / page_size).cast("bigint"))
    return meta.select("source", "run_id", "page", F.coalesce("declared_pages", fallback).alias("total_pages"),
                       "total_records")


def safe_name(c: Column) -> Column:
    """Every run of characters outside ``A-Za-z0-9._-`` becomes one ``_``."""
    return F.regexp_replace(c, "[^A-Za-z0-9._-]+", "_")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Writes every landed row, body byte for byte, partitioned by its safe source name.

    The archive keeps the landed columns, so :func:`list_items` can replay it.
    Returns one row per landed row with its body length in characters.
    """
    archived = pages.withColumn("safe_source", safe_name(F.col("source")))
    archived.write.mode("append").partitionBy("safe_source").parquet(path)
    return archived.select("safe_source", "run_id", "page", "fetched_at",
                           F.length("body").cast("bigint").alias("body_chars"))


def item_created_text(items: DataFrame) -> DataFrame:
    """Adds ``raw``: the item's createdAt, else orderCreatedAt, as text."""
    return items.withColumn("raw", F.coalesce(text_at(F.col("item"), "$.createdAt"),
                                              text_at(F.col("item"), "$.orderCreatedAt")))


def normalize_timestamps(pages: DataFrame) -> DataFrame:
    """The creation time of every list item parsed into wall-clock time, with an ok flag."""
    items = item_created_text(list_items(pages))
    stamp = parse_wall_clock(F.col("raw"))
    return items.select("source", "run_id", "page", F.col("pos").cast("int").alias("pos"), "raw",
                        stamp.alias("parsed"), wall_clock_ok(F.col("raw"), stamp).alias("ok"))


def normalize_dates(pages: DataFrame) -> DataFrame:
    """The creation date of every list item as written, with an ok flag."""
    items = item_created_text(list_items(pages))
    date = written_date(F.col("raw"))
    return items.select("source", "run_id", "page", F.col("pos").cast("int").alias("pos"), "raw",
                        date.alias("parsed"), wall_clock_ok(F.col("raw"), date).alias("ok"))


def item_keys(pages: DataFrame) -> DataFrame:
    """Distinct top-level keys of list items with their snake_case (JSON style) form."""
    items = list_items(pages)
    keys = items.select(F.explode(F.map_keys(F.try_variant_get(F.col("item"), "$", "map<string,variant>")))
                        .alias("raw_key")).distinct()
    return keys.select(F.lit("json").alias("style"), "raw_key", json_style_key(F.col("raw_key")).alias("normalized"))
