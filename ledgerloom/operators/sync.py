"""Run logs of the API and sheet sources: where each paged run stops and what it did.

A run is one (source, run_id) of landed pages. The page walk of a run is sequential in
nature (streaks of empty pages, streaks of pages that only touch known orders), but each
stop rule only needs the state just before a page, so every rule is a window over the
run's pages in page order ("gaps and islands" for the streaks) and the stop is the first
page where any rule fires. That keeps the walk a single sort per run instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank, strip_ws
from ledgerloom.session import cut_lineage, stored
from ledgerloom.sources.api import mapped_orders
from ledgerloom.sources.landed import detail_items, page_metadata, parsed, text_at

# Stop rules of the page walk.
EMPTY_STREAK_STOP = 3       # the third empty or unparsable page in a row ends the run
UPDATE_STREAK_STOP = 3      # the third page in a row with only known orders ends the run ...
UPDATE_STOP_PROGRESS = 0.9  # ... once this share of the known total pages has been walked
BLIND_STREAK_STOP = 20      # where the total is unknown: this many such pages in a row, beyond page 20
PAGE_CAP = 200              # no run walks past this page
# Reasons, in the order the rules are tried on one page.
REASONS = ("repeat", "empty", "update_only", "cap")


def distinct_list_pages(pages: DataFrame) -> DataFrame:
    """One copy per (source, run_id, page) of the list pages, the first landed copy, with
    its parsed ``doc`` (parsed here unless the pages carry it already). The raw body is
    left out: every later step reads ``doc``."""
    lists = parsed(pages.where(F.col("kind") == "list"))
    first = F.min_by(F.struct("fetched_at", "doc"), F.struct("fetched_at", F.col("body").isNull(), "body"))
    return (lists.groupBy("source", "run_id", "page")
            .agg(first.alias("c"))
            .select("source", F.lit("list").alias("kind"), "run_id", "page",
                    F.lit(None).cast("string").alias("parent_id"), F.col("c.fetched_at").alias("fetched_at"),
                    F.col("c.doc").alias("doc")))


def known_order_keys(orders: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Distinct trimmed (order_id, store_id) keys of the order table. With ``only`` (columns
    order_id, store_id), just the keys among those: the order table is semi-joined to the
    keys the pages bring before it is made distinct, so it is scanned but not shuffled."""
    keys = (orders.select(strip_ws(F.col("order_id")).alias("k_order"), strip_ws(F.col("store_id")).alias("k_store"))
            .where((F.col("k_order") != "") & (F.col("k_store") != "")))
    if only is not None:
        wanted = only.select(F.col("order_id").alias("w_order"), F.col("store_id").alias("w_store"))
        keys = keys.join(wanted, (keys["k_order"] == wanted["w_order"]) & (keys["k_store"] == wanted["w_store"]),
                         "left_semi")
    return keys.distinct()


def page_facts(pages: DataFrame, orders: DataFrame, distinct: bool = False) -> DataFrame:
    """Per distinct list page: parse state, item count, a digest of the id set (NULL without
    ids), whether every item is a known order, and the run's known total pages as discovered up to that page.
    ``distinct``: ``pages`` already hold one materialized copy per page (as from
    :func:`distinct_list_pages` behind a checkpoint), so they are used as they are."""
    once = pages if distinct else cut_lineage(distinct_list_pages(pages))
    items = mapped_orders(once)
    known = known_order_keys(orders, only=items.select("order_id", "store_id"))
    flagged = (items.join(known, (items["order_id"] == known["k_order"]) & (items["store_id"] == known["k_store"]),
                          "left")
               .groupBy("source", "run_id", "page")
               .agg(F.count(F.lit(1)).alias("n_items"),
                    F.array_sort(F.collect_set(F.col("order_id"))).alias("ids"),
                    F.bool_and(F.col("k_order").isNotNull()).alias("all_known")))
    meta = page_metadata(once).select("source", "run_id", "page", "total_pages")
    parsable = once.select("source", "run_id", "page", "fetched_at", F.col("doc").isNotNull().alias("parsable"))
    facts = (parsable.join(meta, ["source", "run_id", "page"], "left")
             .join(flagged, ["source", "run_id", "page"], "left")
             .select("source", "run_id", "page", "fetched_at", "parsable", "total_pages",
                     F.coalesce("n_items", F.lit(0)).alias("n_items"),
                     F.when(F.size("ids") > 0, F.sha2(F.to_json("ids"), 256)).alias("ids"),
                     F.coalesce("all_known", F.lit(False)).alias("all_known")))
    walk = Window.partitionBy("source", "run_id").orderBy("page")
    upto = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return facts.withColumn(
        "known_total", F.first(F.when(F.col("total_pages") > 0, F.col("total_pages")), ignorenulls=True).over(upto))


def _island(flag: str, walk: Window) -> F.Column:
    """Island id of consecutive rows with ``flag`` true: the count of false rows so far.

    The streak ending at a true row is then its row number among the true rows of its island.
    """
    upto = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(F.when(~F.col(flag), 1).otherwise(0)).over(upto)


def page_walk(pages: DataFrame, orders: DataFrame, distinct: bool = False) -> DataFrame:
    """Every distinct list page with the stop rule that fires on it (NULL if none)."""
    facts = page_facts(pages, orders, distinct)
    walk = Window.partitionBy("source", "run_id").orderBy("page")
    empty = (F.col("n_items") == 0)
    facts = (facts.withColumn("is_empty", empty)
             .withColumn("is_update_only", ~empty & F.col("all_known"))
             .withColumn("prev_ids", F.lag("ids").over(walk))
             .withColumn("prev_page", F.lag("page").over(walk))
             .withColumn("empty_island", _island("is_empty", walk))
             .withColumn("update_island", _island("is_update_only", walk)))
    in_empty = Window.partitionBy("source", "run_id", "empty_island", "is_empty").orderBy("page")
    in_update = Window.partitionBy("source", "run_id", "update_island", "is_update_only").orderBy("page")
    facts = (facts
             .withColumn("empty_streak", F.when(F.col("is_empty"), F.row_number().over(in_empty)).otherwise(0))
             .withColumn("update_streak",
                         F.when(F.col("is_update_only"), F.row_number().over(in_update)).otherwise(0)))
    total = F.col("known_total")
    reason = (F.when(F.col("ids") == F.col("prev_ids"), F.lit("repeat"))
              .when(F.col("empty_streak") >= EMPTY_STREAK_STOP, F.lit("empty"))
              .when((F.col("update_streak") >= UPDATE_STREAK_STOP) & total.isNotNull()
                    & (F.col("page") / total >= UPDATE_STOP_PROGRESS), F.lit("update_only"))
              .when((F.col("update_streak") >= BLIND_STREAK_STOP) & total.isNull()
                    & (F.col("page") > BLIND_STREAK_STOP), F.lit("update_only"))
              .when(F.col("page") >= PAGE_CAP, F.lit("cap")))
    return facts.withColumn("stop_reason", reason)


def page_cutoff(pages: DataFrame, orders: DataFrame, distinct: bool = False) -> DataFrame:
    """Per run: the last page the walk includes and why it stopped.

    A repeated page is itself excluded (the run ends on the page before it); every other
    rule includes the page it fires on. Without a stop, the run ends at its last page.
    """
    walk = page_walk(pages, orders, distinct)
    first_stop = (walk.where(F.col("stop_reason").isNotNull())
                  .groupBy("source", "run_id")
                  .agg(F.min_by(F.struct("stop_reason", "prev_page"), F.col("page")).alias("s"),
                       F.min("page").alias("stop_page")))
    last = walk.groupBy("source", "run_id").agg(F.max("page").alias("max_page"))
    joined = last.join(first_stop, ["source", "run_id"], "left")
    last_page = (F.when(F.col("s.stop_reason").isNull(), F.col("max_page"))
                 .when(F.col("s.stop_reason") == "repeat", F.col("s.prev_page"))
                 .otherwise(F.col("stop_page")))
    return joined.select("source", "run_id", last_page.cast("bigint").alias("last_page"),
                         F.coalesce(F.col("s.stop_reason"), F.lit("end")).alias("reason"))


def _within_cutoff(once: DataFrame, cut: DataFrame) -> DataFrame:
    return (once.join(cut, ["source", "run_id"])
            .where(F.col("last_page").isNotNull() & (F.col("page") <= F.col("last_page")))
            .drop("last_page", "reason"))


def walked_pages(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct list pages each run's walk includes (up to its cutoff page)."""
    once = cut_lineage(distinct_list_pages(pages))
    return _within_cutoff(once, page_cutoff(once, orders, distinct=True))


def sync_run_summary(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """One log row per list run: created, updated, skipped and failed counts and a status.

    Runs apply in (run_id, source) order, page by page up to the cutoff. A key is known once the order
    table or an earlier page has it, and its items are updates. Of the items that share a new key on
    one page, one is created and the others are skipped, as are items with a blank id. Pages with a
    NULL or unparsable body are errors.
    """
    # The distinct pages are materialized once; the cutoff (one row per run) is
    # materialized too, so the walk is not recomputed for each count below.
    once = cut_lineage(distinct_list_pages(pages))
    walked = _within_cutoff(once, cut_lineage(page_cutoff(once, orders, distinct=True)))
    # The items' keys are counted per page once; everything below reads these few rows.
    items = stored(mapped_orders(walked).groupBy("order_id", "store_id", "source", "run_id", "page")
                   .agg(F.count(F.lit(1)).alias("n")), "sync_run_summary")
    per_page = items.where(~is_blank(F.col("order_id")) & ~is_blank(F.col("store_id")))
    known = known_order_keys(orders, only=per_page.select("order_id", "store_id"))
    place = F.struct("run_id", "source", "page")
    first = (per_page.groupBy("order_id", "store_id").agg(F.min(place).alias("first_page"))
             .join(known, (F.col("order_id") == F.col("k_order")) & (F.col("store_id") == F.col("k_store")), "left")
             .where(F.col("k_order").isNull()).select("order_id", "store_id", "first_page"))
    new = F.col("first_page").isNotNull() & (F.col("first_page") == place)
    counts = (per_page.join(first, ["order_id", "store_id"], "left").groupBy("source", "run_id")
              .agg(F.sum(F.when(new, 1).otherwise(0)).alias("new_keys"),
                   F.sum(F.when(new, F.col("n") - 1).otherwise(0)).alias("repeats"),
                   F.sum(F.when(new, 0).otherwise(F.col("n"))).alias("updated")))
    blank_id = is_blank(F.col("order_id"))
    loose = (items.where(blank_id | is_blank(F.col("store_id"))).groupBy("source", "run_id")
             .agg(F.sum(F.when(blank_id, F.col("n")).otherwise(0)).alias("nameless"),
                  F.sum(F.when(blank_id, 0).otherwise(F.col("n"))).alias("storeless")))
    errors = walked.groupBy("source", "run_id").agg(F.sum(F.when(F.col("doc").isNull(), 1).otherwise(0)).alias("errors"))
    runs = pages.where(F.col("kind") == "list").groupBy("source", "run_id").agg(F.max("fetched_at").alias("sync_datetime"))

    def total(*names: str) -> F.Column:
        return sum((F.coalesce(name, F.lit(0)) for name in names[1:]), F.coalesce(names[0], F.lit(0)))

    out = (runs.join(counts, ["source", "run_id"], "left").join(loose, ["source", "run_id"], "left")
           .join(errors, ["source", "run_id"], "left")
           .select(F.col("source").alias("source_name"), "run_id", "sync_datetime",
                   total("new_keys", "storeless").alias("created"), total("updated").alias("updated"),
                   total("repeats", "nameless").alias("skipped"), total("errors").alias("errors")))
    status = F.when((F.col("errors") > 0) & (F.col("created") + F.col("updated") == 0), F.lit("error")) \
        .otherwise(F.lit("ok"))
    return out.select("source_name", "run_id", "sync_datetime",
                      *[F.col(c).cast("bigint").alias(c) for c in ("created", "updated", "skipped", "errors")],
                      status.alias("sync_status"))


def detail_run_summary(pages: DataFrame, merged: DataFrame) -> DataFrame:
    """One log row per detail run: lines created and updated by its elements, failed
    bodies (NULL or unparsable, skipped by the merge) and a status.

    ``merged`` is the detail merge (one row per key with its action). An element takes the
    action of its (order, detail uuid) key; an element with a blank uuid is created. A run
    is 'error' only when it had failed bodies and wrote nothing.
    """
    details = parsed(pages.where(F.col("kind") == "detail"))
    runs = (details.groupBy("source", "run_id")
            .agg(F.max("fetched_at").alias("sync_datetime"),
                 F.sum(F.when(F.col("doc").isNull(), 1).otherwise(0)).alias("errors")))
    elements = detail_items(details).select(
        "source", "run_id", text_at(F.col("parent"), "$.id").alias("e_order"),
        text_at(F.col("item"), "$.id").alias("e_uuid"))
    actions = (merged.where(~is_blank(F.col("order_detail_uuid")))
               .select(F.col("order_linked_id").alias("m_order"), F.col("order_detail_uuid").alias("m_uuid"),
                       "action"))
    tagged = elements.join(actions, elements["e_order"].eqNullSafe(actions["m_order"])
                           & (elements["e_uuid"] == actions["m_uuid"]), "left")
    action = F.when(is_blank(F.col("e_uuid")), F.lit("created")).otherwise(F.col("action"))
    counts = (tagged.groupBy("source", "run_id")
              .agg(F.sum(F.when(action == "created", 1).otherwise(0)).alias("created"),
                   F.sum(F.when(action == "updated", 1).otherwise(0)).alias("updated")))
    out = runs.join(counts, ["source", "run_id"], "left").select(
        F.col("source").alias("source_name"), "run_id", "sync_datetime",
        F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
        F.lit(0).cast("bigint").alias("skipped"), F.col("errors").cast("bigint").alias("errors"))
    status = F.when((F.col("errors") > 0) & (F.col("created") + F.col("updated") == 0), F.lit("error")) \
        .otherwise(F.lit("ok"))
    return out.withColumn("sync_status", status)


def sync_status(pages: DataFrame, uploads: DataFrame) -> DataFrame:
    """The last state of every API source and every sheet source."""
    per_run = (parsed(pages).groupBy("source", "run_id")
               .agg(F.max("fetched_at").alias("run_time"), F.count(F.lit(1)).alias("n_pages"),
                    F.sum(F.when(F.col("doc").isNull(), 1).otherwise(0)).alias("bad")))
    latest = (per_run.groupBy("source")
              .agg(F.max("run_time").alias("sync_datetime"),
                   F.max_by(F.struct("n_pages", "bad"), F.struct("run_time", "run_id")).alias("last")))
    api = latest.select(
        F.lit("api").alias("source_type"), F.col("source").alias("source_name"), "sync_datetime",
        F.when(F.col("sync_datetime").isNull(), F.lit("none"))
        .when(F.col("last.bad") > 0, F.lit("error")).otherwise(F.lit("ok")).alias("sync_status"),
        F.concat(F.col("last.n_pages").cast("string"), F.lit(" pages")).alias("sync_message"))
    sheets = (uploads.groupBy("source_id")
              .agg(F.max("uploaded_at").alias("sync_datetime"),
                   F.max_by("file_name", F.struct("uploaded_at", "id")).alias("sync_message"))
              .select(F.lit("sheet").alias("source_type"), F.col("source_id").cast("string").alias("source_name"),
                      "sync_datetime",
                      F.when(F.col("sync_datetime").isNull(), F.lit("none")).otherwise(F.lit("ok"))
                      .alias("sync_status"), "sync_message"))
    return api.unionByName(sheets)


def recent_sync_runs(pages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` runs with the latest run time, ranked from 1 (a top-n report)."""
    runs = (pages.groupBy("source", "run_id")
            .agg(F.max("fetched_at").alias("run_time"), F.count(F.lit(1)).alias("page_rows")))
    order = [F.col("run_time").desc_nulls_last(), F.col("run_id").desc(), F.col("source").asc()]
    top = runs.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "source", "run_id", "run_time", F.col("page_rows").cast("bigint"))
