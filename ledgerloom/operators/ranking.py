"""Total-order row numbers without funnelling a whole table through one task.

``row_number()`` over a window with no (or a low-cardinality) partition puts every
row in a single task. Here the rows are range-partitioned by the sort key
(Spark samples the key, so ties on a leading column still spread over many
partitions), numbered within their partition as they stand after that sort, cut
from their lineage with a reliable checkpoint so both passes below see the same
partitions, and shifted by the row counts of the earlier partitions. Only one count per partition reaches
a broadcast, so its size is bounded by the partition count, not the data. When numbering restarts per
group, there is one count for each group in each partition. These are written first: Spark then knows
their size and moves the rows themselves only if there are too many groups to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage, stored


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                    group: str | None = None) -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order``.

    With ``group``, numbering restarts at 1 for each value of that column (the
    frame is ordered by ``group`` first). ``order`` must be a total order for the
    numbers to be deterministic.
    """
    full_order = ([F.col(group).asc_nulls_last()] if group else []) + list(order)
    ordered = cut_lineage(df.orderBy(*full_order).withColumn("_rank_id", F.monotonically_increasing_id()))
    # The id holds the partition above 33 bits that hold the row's place in it.
    part, place = F.shiftright("_rank_id", 33), F.col("_rank_id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        # A group's rows stand together, so in each partition they are numbered from its first one.
        runs = (ordered.groupBy(part.alias("_rank_part"), F.col(group).alias("_rank_group"))
                .agg(F.count(F.lit(1)).alias("_rank_n"), F.min(place).alias("_rank_first")))
        earlier = F.coalesce(F.sum("_rank_n").over(before.partitionBy("_rank_group")), F.lit(0))
        offsets = stored(runs.select("_rank_part", "_rank_group", (earlier - F.col("_rank_first")).alias("_rank_offset")), "row_number")
        numbered = ordered.join(offsets, (part == F.col("_rank_part")) & F.col(group).eqNullSafe(F.col("_rank_group")))
    else:
        counts = ordered.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_n"))
        offsets = counts.select("_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
        numbered = ordered.join(F.broadcast(offsets), part == F.col("_rank_part"))
    return (numbered.withColumn(name, F.col("_rank_offset") + place + 1)
            .drop("_rank_id", "_rank_part", "_rank_group", "_rank_offset"))
