"""Incremental ingestion of landed list pages with Structured Streaming.

Landed pages are read as a file stream; ``foreachBatch`` turns each micro-batch into a
keyed partial state (a delta) written under the batch id, then records the commit. A
batch replayed after a failure overwrites its own delta with the same rows, and only
committed deltas are read, so a stop at any point followed by a restart from the
checkpoint neither loses nor doubles anything.

State per order key (order_id, store_id): for every field a ``struct(landing, value)``
holding the latest landed non-NULL value, plus the first landing. Merging is ``max`` of
the structs, which is associative and commutative: a batch writes only its own delta
(cost grows with the batch, not with the state), deltas merge in any order, and
``compact`` folds them into one version when they pile up. Items with a blank key
part are kept one row per landed item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_ws
from ledgerloom.sources import api
from ledgerloom.streaming.log import DeltaLog, run_to_end

FIELDS = api.ORDER_FIELDS
KEY = ["order_id", "store_id"]


def _field_structs(items: DataFrame) -> DataFrame:
    return items.select(*KEY, "blank_key", "landing",
                        *[F.when(F.col(f).isNotNull(), F.struct(F.col("landing").alias("at"), F.col(f).alias("v")))
                          .alias(f) for f in FIELDS])


def merge_keyed(parts: DataFrame) -> DataFrame:
    """One row per key: the max (latest landed) struct of every field and the first landing."""
    return parts.groupBy(*KEY).agg(*[F.max(f).alias(f) for f in FIELDS],
                                   F.min("first_landing").alias("first_landing"))


def batch_state(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyed state, loose items) of one batch of landed pages."""
    items = _field_structs(api.mapped_orders(pages))
    keyed = merge_keyed(items.where(~F.col("blank_key")).withColumnRenamed("landing", "first_landing"))
    loose = items.where(F.col("blank_key")).drop("blank_key")
    return keyed, loose


class OrderState(DeltaLog):
    """The keyed orders and loose items of all committed batches."""

    merges = {"keyed": merge_keyed, "loose": lambda rows: rows}

    def write_delta(self, pages: DataFrame, batch_id: int) -> None:
        keyed, loose = batch_state(pages.where(F.col("kind") == "list"))
        self.write_part("keyed", batch_id, keyed)
        self.write_part("loose", batch_id, loose)
        self.commit(batch_id)

    def read(self) -> tuple[DataFrame | None, DataFrame | None]:
        keyed = self.read_part("keyed")
        return (None, None) if keyed is None else (merge_keyed(keyed), self.read_part("loose"))


def run_ingest(spark: SparkSession, pages_path: str, state_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Streams every landed file under ``pages_path`` not yet processed into the order state."""
    run_to_end(spark, pages_path, OrderState(spark, state_root).write_delta, checkpoint, max_files_per_trigger)


def order_rows(spark: SparkSession, state_root: str, orders: DataFrame) -> DataFrame:
    """The merged order rows of the latest state, relative to ``orders`` as it was before
    the first batch: supplied values over stored ones, 'updated' for stored keys."""
    keyed, loose = OrderState(spark, state_root).read()
    if keyed is None:
        nothing = spark.createDataFrame([], _landed_schema())
        return api.api_order_sync(nothing, orders).select(*KEY, *FIELDS, "action", "target_id", "first_landing")
    stored = api.first_stored(orders, {"k_order": strip_ws(F.col("order_id")), "k_store": strip_ws(F.col("store_id"))},
                              FIELDS, only=keyed.select(*KEY))
    joined = keyed.join(stored, (keyed["order_id"] == stored["k_order"]) & (keyed["store_id"] == stored["k_store"]),
                        "left")
    merged = joined.select(
        *KEY, *[F.coalesce(F.col(f"{f}.v"), F.col(f"stored_{f}")).alias(f) for f in FIELDS],
        F.when(F.col("stored_id").isNotNull(), F.lit("updated")).otherwise(F.lit("created")).alias("action"),
        F.col("stored_id").alias("target_id"), "first_landing")
    free = loose.select(*KEY, *[F.col(f"{f}.v").alias(f) for f in FIELDS], F.lit("created").alias("action"),
                        F.lit(None).cast("bigint").alias("target_id"), F.col("landing").alias("first_landing"))
    return merged.unionByName(free)


def _landed_schema() -> str:
    return ("source string, kind string, run_id bigint, page bigint, parent_id string, "
            "fetched_at timestamp_ntz, body string")
