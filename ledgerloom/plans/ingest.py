"""Ingestion jobs over a folder of shop tables: landed API pages, uploaded sheets, run logs.

Jobs that change a table write the new state (and the rows they report) under ``out``,
a fresh folder in the shared work area when not given, and return the reported rows
read back from what was written, so the caller never recomputes the merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from ledgerloom.operators import reconcile, sync
from ledgerloom.session import work_dir
from ledgerloom.sources import api, landed, mapping, sheets
from ledgerloom.tables import Tables

ORDER_SYNC_COLUMNS = ["order_id", "store_id", "customer_name", "payment_method_name", "payment_status",
                      "order_total", "order_created_at", "action"]
DETAIL_SYNC_COLUMNS = ["order_linked_id", "order_detail_uuid", "store_id", "product_name", "product_sku", "total",
                       "action"]
EMBEDDED_COLUMNS = ["order_linked_id", "product_name", "product_sku", "total", "quantity", "order_detail_uuid",
                    "store_id", "action"]

# Order columns filled from list items, and the item keys or dotted paths that fill them
# by default; a store whose API names things differently passes its own mapping.
ORDER_ITEM_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("store_id", StringType()),
    StructField("customer_name", StringType()), StructField("payment_method_name", StringType()),
    StructField("payment_status", StringType()), StructField("order_total", DoubleType()),
    StructField("order_created_at", TimestampNTZType()),
])
ORDER_ITEM_MAPPING = {
    "order_id": "id", "store_id": "storeId", "customer_name": "customer.name",
    "payment_method_name": "payment.method.name", "payment_status": "payment.status",
    "order_total": "total", "order_created_at": "createdAt",
}
# Columns filled by automatic mapping: each takes the item key of its name or of which it
# is the snake_case form (``storeId`` -> ``store_id``).
AUTO_ITEM_SCHEMA = StructType([
    StructField("id", StringType()), StructField("store_id", StringType()),
    StructField("status_name", StringType()), StructField("total", DoubleType()),
    StructField("created_at", TimestampNTZType()), StructField("order_created_at", TimestampNTZType()),
])
ITEM_PLACE = ["source", "run_id", "page", "pos"]


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table (lineage cut at the write)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def parse_once(pages: DataFrame, folder: str) -> DataFrame:
    """The landed pages with their bodies parsed (``doc``, VARIANT), written once under
    ``folder`` so that every later step reads parsed pages instead of parsing again."""
    return write_and_read(landed.parsed(pages), f"{folder}/landed_parsed.parquet")


def json_page_items(spark: SparkSession, root: str) -> DataFrame:
    """Order items of every landed list page, with position and compact JSON text."""
    return landed.json_page_items(Tables(spark, root)["landed_page"])


def json_detail_items(spark: SparkSession, root: str) -> DataFrame:
    """Product lines of every landed detail body with their parent order's id and store."""
    return landed.json_detail_items(Tables(spark, root)["landed_page"])


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Total pages and records of every landed list page."""
    return landed.page_metadata(Tables(spark, root)["landed_page"])


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Creation time of every landed list item as wall-clock time, with an ok flag."""
    return landed.normalize_timestamps(Tables(spark, root)["landed_page"])


def normalize_item_keys(spark: SparkSession, root: str) -> DataFrame:
    """Field names of landed items and sheet headers with their mapping keys."""
    t = Tables(spark, root)
    return landed.item_keys(t["landed_page"]).unionByName(sheets.header_keys(t["sheet_upload"]))


def map_fields(spark: SparkSession, root: str, fields: dict | None = None,
               schema: StructType = ORDER_ITEM_SCHEMA) -> DataFrame:
    """Every landed list item mapped to ``schema`` by a configured mapping (keys, dotted
    paths, constants), values coerced to the column types; unmapped or missing values are
    NULL. Default: the order columns from the usual store API keys."""
    items = landed.list_items(Tables(spark, root)["landed_page"])
    return mapping.map_fields(items, fields or ORDER_ITEM_MAPPING, schema, keep=ITEM_PLACE)


def auto_map_fields(spark: SparkSession, root: str, schema: StructType = AUTO_ITEM_SCHEMA) -> DataFrame:
    """Every landed list item mapped to ``schema`` with no configured mapping: a column takes
    the item key of its own name, else the first key whose snake_case form is its name."""
    items = landed.list_items(Tables(spark, root)["landed_page"])
    return mapping.auto_map_fields(items, schema, keep=ITEM_PLACE)


def raw_page_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive every landed row under ``out`` (partitioned by safe source name)."""
    target = out or f"{work_dir(spark, 'raw_page_archive')}/landed_archive"
    return landed.archive_pages(Tables(spark, root)["landed_page"], target)


def replay_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived rows as a landed-page table again (the safe name column dropped)."""
    return spark.read.parquet(path).drop("safe_source")


def sheet_row_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of every uploaded CSV with row numbers and header-to-cell maps."""
    return sheets.sheet_row_staging(Tables(spark, root)["sheet_upload"])


def type_sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every staged sheet cell with trimmed text and a typed value."""
    return sheets.type_sheet_cells(Tables(spark, root)["sheet_upload"])


def sheet_snapshot_merge(spark: SparkSession, root: str, delete_missing: bool = False,
                         out: str | None = None) -> DataFrame:
    """Each sheet source's rows replaced by its latest upload; writes the staged row table."""
    merged = sheets.sheet_snapshot_merge(Tables(spark, root)["sheet_upload"], delete_missing)
    target = out or work_dir(spark, "sheet_snapshot_merge")
    return write_and_read(merged, f"{target}/sheet_row.parquet")


def sheet_product_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert product sheets into the catalog by product id.

    Writes the staged product rows, the rows set aside for a blank key and the merged
    product table under ``out``; returns one row per key with its action.
    """
    t = Tables(spark, root)
    target = out or work_dir(spark, "sheet_product_sync")
    staged = write_and_read(sheets.product_rows(t["sheet_upload"]), f"{target}/sheet_product_row.parquet")
    rows, blank = sheets.split_blank_keys(staged)
    blank.write.mode("overwrite").parquet(f"{target}/sheet_product_rejected.parquet")
    latest = sheets.with_action(sheets.latest_values(rows, ["product_id"]), t["shop_product"])
    sheets.apply_products(t["shop_product"], latest).write.mode("overwrite").parquet(f"{target}/shop_product.parquet")
    return write_and_read(sheets.sheet_product_sync(rows, t["shop_product"]), f"{target}/sheet_product_upsert.parquet")


def mapped_sheet_sync(spark: SparkSession, root: str, out: str | None = None,
                      fields: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Load every uploaded sheet into its target by a configured header mapping.

    Writes the rows set aside for a blank product id, the merged product table and the merged
    table of the other target (``pos_product``) under ``out``; returns one row per target and product id.
    """
    t = Tables(spark, root)
    target = out or work_dir(spark, "mapped_sheet_sync")
    staged = write_and_read(sheets.mapped_sheet_rows(t["sheet_upload"], fields or sheets.SHEET_MAPPING),
                            f"{target}/mapped_sheet_row.parquet")
    rows, blank = sheets.split_blank_keys(staged)
    blank.write.mode("overwrite").parquet(f"{target}/mapped_sheet_rejected.parquet")
    merged = write_and_read(sheets.mapped_sheet_sync(rows, t["shop_product"]), f"{target}/mapped_sheet_upsert.parquet")
    products = merged.where(F.col("target_model") == "product")
    sheets.apply_products(t["shop_product"], products).write.mode("overwrite").parquet(f"{target}/shop_product.parquet")
    merged.where(F.col("target_model") == "pos").select(*sheets.PRODUCT_COLUMNS).write.mode("overwrite").parquet(
        f"{target}/pos_product.parquet")
    return merged.drop("supplied")


def resolve_lookup_names(spark: SparkSession, root: str) -> DataFrame:
    """Store cells of uploaded sheets resolved to store row ids."""
    t = Tables(spark, root)
    return sheets.resolve_lookup_names(t["sheet_upload"], t["shop_store"])


def api_order_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply landed list pages to the order table.

    Writes the merged rows, the next order table, the lines embedded in the items and one
    sync log row per run under ``out``; returns the merged rows.
    """
    t = Tables(spark, root)
    target = out or work_dir(spark, "api_order_sync")
    pages = parse_once(t["landed_page"], target)
    merged = write_and_read(api.api_order_sync(pages, t["shop_order"]), f"{target}/order_merge.parquet")
    api.apply_to_table(t["shop_order"], merged, api.ORDER_COLUMNS).write.mode("overwrite").parquet(
        f"{target}/shop_order.parquet")
    api.embedded_lines(pages).write.mode("overwrite").parquet(f"{target}/embedded_line.parquet")
    sync.sync_run_summary(pages, t["shop_order"]).write.mode("append").parquet(f"{target}/sync_log.parquet")
    return merged.select(*ORDER_SYNC_COLUMNS)


def api_detail_sync(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge landed detail bodies into the line table; writes the merged rows, the next line
    table and one sync log row per detail run (failed bodies counted as errors)."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "api_detail_sync")
    merged = write_and_read(api.api_detail_sync(t["landed_page"], t["order_detail"]),
                            f"{target}/detail_merge.parquet")
    api.apply_to_table(t["order_detail"], merged, api.DETAIL_COLUMNS).write.mode("overwrite").parquet(
        f"{target}/order_detail.parquet")
    sync.detail_run_summary(t["landed_page"], merged).write.mode("append").parquet(f"{target}/sync_log.parquet")
    return merged.select(*DETAIL_SYNC_COLUMNS)


def upsert_embedded_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the line lists embedded in landed items into the line table."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "upsert_embedded_lines")
    merged = write_and_read(api.upsert_embedded_lines(t["landed_page"], t["order_detail"]),
                            f"{target}/embedded_merge.parquet")
    api.apply_embedded(t["order_detail"], merged).write.mode("overwrite").parquet(f"{target}/order_detail.parquet")
    return merged.select(*EMBEDDED_COLUMNS)


def page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per sync run: the last useful page and why the run stopped."""
    t = Tables(spark, root)
    return sync.page_cutoff(t["landed_page"], t["shop_order"])


def sync_run_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One log row per list run; appended to the sync log under ``out``."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "sync_run_summary")
    path = f"{target}/sync_log.parquet"
    sync.sync_run_summary(parse_once(t["landed_page"], target), t["shop_order"]).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def detail_run_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One log row per detail run (lines created and updated, failed bodies, status), from
    the detail merge; appended to the sync log under ``out``."""
    t = Tables(spark, root)
    target = out or work_dir(spark, "detail_run_summary")
    pages = parse_once(t["landed_page"].where(F.col("kind") == "detail"), target)
    merged = write_and_read(api.api_detail_sync(pages, t["order_detail"]), f"{target}/detail_merge.parquet")
    path = f"{target}/sync_log.parquet"
    sync.detail_run_summary(pages, merged).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    """The last state of every API and sheet source."""
    t = Tables(spark, root)
    return sync.sync_status(t["landed_page"], t["sheet_upload"])


def recent_sync_runs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most recent sync runs across all sources."""
    return sync.recent_sync_runs(Tables(spark, root)["landed_page"], 20)


def parents_missing_details(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders with a non-blank id and no order line yet (the detail fetch queue)."""
    t = Tables(spark, root)
    return api.parents_missing_details(t["shop_order"].where(F.col("payment_status") == "paid"), t["order_detail"])


def incremental_api_ingest(spark: SparkSession, root: str, out: str | None = None,
                           pages_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed list pages as a stream, resuming from the checkpoint under ``out``.

    Each micro-batch commits a keyed delta; after the stream has caught up, the merged order
    table is written and the merged rows are returned. Run it again with the same ``out`` to
    pick up newly landed files only, and :func:`compact_order_state` when deltas pile up.
    """
    from ledgerloom.streaming import orders

    t = Tables(spark, root)
    target = out or work_dir(spark, "incremental_api_ingest")
    source = pages_path or t.path("landed_page")
    orders.run_ingest(spark, source, f"{target}/order_state", f"{target}/checkpoint", max_files_per_trigger)
    rows = write_and_read(orders.order_rows(spark, f"{target}/order_state", t["shop_order"]),
                          f"{target}/order_merge.parquet")
    api.apply_to_table(t["shop_order"], rows, api.ORDER_COLUMNS).write.mode("overwrite").parquet(
        f"{target}/shop_order.parquet")
    return rows.select(*ORDER_SYNC_COLUMNS)


def compact_order_state(spark: SparkSession, out: str) -> None:
    """Fold the deltas that :func:`incremental_api_ingest` has written under ``out`` into one."""
    from ledgerloom.streaming import orders

    orders.OrderState(spark, f"{out}/order_state").compact()


def fetch_api_pages(spark: SparkSession, list_plans: DataFrame, detail_parents: DataFrame,
                    out: str | None = None, parallelism: int | None = None, fetch=None) -> DataFrame:
    """Fetch list pages and detail bodies and land them.

    ``list_plans`` and ``detail_parents`` are as in :func:`api.page_requests` and
    :func:`api.detail_requests`. Requests are spread over ``parallelism`` partitions (the
    number of calls the APIs take at once; default the session's parallelism), fetched on
    the executors, and appended to the landed-page table under ``out``, errors included.
    Returns the landed rows of this fetch.
    """
    requests = api.page_requests(list_plans).unionByName(api.detail_requests(detail_parents))
    slots = parallelism or spark.sparkContext.defaultParallelism
    fetched = api.fetch_pages(requests.repartition(slots, "source", "page"), fetch)
    target = out or work_dir(spark, "fetch_api_pages")
    return write_and_read(fetched.select("source", "kind", "run_id", "page", "parent_id", "fetched_at", "body",
                                         "error", "url"), f"{target}/landed_page.parquet", mode="append")


DETAIL_LINE_SCHEMA = StructType([StructField(name, StringType()) for name in (
    "order_linked_id", "store_id", "order_detail_uuid", "product_name", "product_sku", "total", "currency_code")])
DETAIL_LINE_MAPPING = {
    "order_linked_id": "parent:id", "store_id": "parent:store_id", "order_detail_uuid": "id", "product_name": "name",
    "product_sku": "sku", "total": "total", "currency_code": "const:SAR",
}
# A plain decimal number, or how a large or small JSON number is spelled as text.
AMOUNT = r"^[+-]?(\d+\.?\d*|\.\d+)$|^-?\d\.\d+E-?\d+$"


def map_detail_fields(spark: SparkSession, root: str, fields: dict | None = None) -> DataFrame:
    """Landed detail lines as order line columns, by a mapping that also reads the parent order."""
    rows = landed.detail_items(Tables(spark, root)["landed_page"]).where(landed.is_object(F.col("item")))
    mapped = mapping.map_detail_fields(rows, fields or DETAIL_LINE_MAPPING, DETAIL_LINE_SCHEMA, ITEM_PLACE)
    return mapped.withColumns({"pos": F.col("pos").cast("int"),
                               "total": F.when(F.col("total").rlike(AMOUNT), F.col("total").cast("double"))})


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Creation date of every landed list item as written, with an ok flag."""
    return landed.normalize_dates(Tables(spark, root)["landed_page"])


def status_filter(spark: SparkSession, root: str, status: str = "completed") -> DataFrame:
    """Landed list items in one workflow status."""
    items = mapping.status_filter(landed.list_items(Tables(spark, root)["landed_page"]), status)
    return items.select("source", "run_id", "page", F.col("pos").cast("int").alias("pos"), "order_id",
                        landed.text_at(F.col("item"), "$.statusName").alias("status_name"))


def next_fetch_requests(spark: SparkSession, root: str, list_url: Column, detail_url: str) -> DataFrame:
    """The store API requests due next, one URL each."""
    return api.next_requests(Tables(spark, root)["landed_page"], parents_missing_details(spark, root), list_url, detail_url)


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders against stored ones: missing orders, changed statuses, totals that disagree."""
    t = Tables(spark, root)
    return reconcile.reconcile_orders(t["landed_page"], t["shop_order"], t["order_detail"])


def sync_income_impact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What applying the landed order pages would change in each project's monthly income.

    No stored table changes. The pages with a NULL or unparsable body are skipped; their number is
    written under ``out`` as ``skipped_page``.
    """
    t = Tables(spark, root)
    target = out or work_dir(spark, "sync_income_impact")
    pages = parse_once(t["landed_page"].where(F.col("kind") == "list"), target)
    pages.agg(F.count_if(F.col("doc").isNull()).alias("skipped")).write.mode("overwrite").parquet(f"{target}/skipped_page.parquet")
    created = api.upsert_embedded_lines(pages, t["order_detail"]).where(F.col("action") == "created")
    return reconcile.sync_income_impact(t, pages, created)
