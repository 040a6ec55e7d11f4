"""Paid income per store and day, kept current while orders stream in.

Rows with the same trimmed (order_id, store_id) are versions of one order, and the highest id counts.
When a batch brings a newer version, it takes back what the version before it gave and adds its own,
so a refund leaves the income and a changed time moves it to another day. The income is the sum of
these changes. A batch looks up only the orders it brings, and writes only its own changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import nonblank
from ledgerloom.operators.versions import VERSION_KEY, version_key
from ledgerloom.streaming.log import DeltaLog, run_to_end

KEY = VERSION_KEY
MEASURES = ["orders", "paid_orders", "paid_total"]
PLACE = ["store_id", "day"]


def versions(orders: DataFrame) -> DataFrame:
    """The newest version of each order among these rows: its key, ``id`` and ``given``, what it gives to the income."""
    paid = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    # Decimals, so that what is taken back leaves nothing behind.
    total = F.when(paid, F.coalesce(F.col("order_total").try_cast("decimal(28,6)"), F.lit(0))).otherwise(F.lit(0))
    given = F.struct(nonblank(F.col("store_id")).alias("store_id"), F.col("order_created_at").cast("date").alias("day"),
                     F.lit(1).cast("bigint").alias("orders"), paid.cast("bigint").alias("paid_orders"),
                     total.cast("decimal(38,6)").alias("paid_total"))
    return newest(orders.select(*version_key(), "id", given.alias("given")))


def newest(rows: DataFrame) -> DataFrame:
    """The row with the highest id of each key."""
    return rows.groupBy(*KEY).agg(F.max("id").alias("id"), F.max_by("given", "id").alias("given"))


def summed(changes: DataFrame) -> DataFrame:
    """One row per store and day."""
    return changes.groupBy(*PLACE).agg(*[F.sum(m).cast(changes.schema[m].dataType).alias(m) for m in MEASURES])


class IncomeState(DeltaLog):
    """The newest versions of all orders, and the changes they made to the income."""

    merges = {"versions": newest, "changes": summed}

    def write_delta(self, orders: DataFrame, batch_id: int) -> None:
        brought = versions(orders)
        known = self.read_part("versions", before=batch_id)
        same = [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in KEY]
        if known is None:
            changed = brought.withColumn("taken", F.lit(None).cast(brought.schema["given"].dataType))
        else:
            old = newest(known.alias("o").join(brought.alias("n"), same, "left_semi").select(*KEY, "id", "given"))
            changed = (brought.alias("n").join(old.alias("o"), same, "left")
                       .where(F.col("o.id").isNull() | (F.col("n.id") > F.col("o.id")))
                       .select("n.*", F.col("o.given").alias("taken")))
        written = self.write_part("versions", batch_id, changed)
        back = F.struct(*[F.col(f"taken.{c}").alias(c) for c in PLACE], *[(-F.col(f"taken.{m}")).alias(m) for m in MEASURES])
        changes = written.select(F.inline(F.array_compact(F.array("given", F.when(F.col("taken").isNotNull(), back)))))
        self.write_part("changes", batch_id, summed(changes))
        self.commit(batch_id)

    def income(self) -> DataFrame:
        """The current income: store_id, day, orders, paid_orders, paid_total."""
        changes = self.read_part("changes")
        return (summed(changes).where(F.col("orders") > 0)
                .withColumn("paid_total", F.col("paid_total").cast("double")))


def run(spark: SparkSession, orders_path: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the order files not yet processed into the state and returns the current income."""
    state = IncomeState(spark, state_root)
    run_to_end(spark, orders_path, state.write_delta, checkpoint, max_files_per_trigger)
    return state.income()
