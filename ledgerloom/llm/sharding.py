"""Shards of near-equal size that keep documents with like metadata together.

A k-d tree over the metadata is split until every leaf is a shard: the node's widest dimension is
cut at its weighted median, or at the share that the shards on either side need. Medians come from
histograms summed over the cluster, refined digit by digit, so they are exact: a cut may fall
between documents with equal metadata, which then stand by text and id. All work is SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import with_row_number
from ledgerloom.session import stored

#: Bits of a place on a dimension's axis, of the tie-breaking hash below it, and of one digit.
AXIS, TIES, DIGIT = 24, 36, 20
OVERHEAD = 8


def axis(column: Column, kind: str) -> Column:
    """A number that orders the column's values: numbers as they are, texts by their first bytes."""
    if kind != "string":
        return column.cast("double")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")


def split_keys(nodes: DataFrame, dimensions: list[str]) -> DataFrame:
    """Adds ``key``: each row's place along its node's widest dimension, ties broken by ``tie``.

    Widths are shares of the whole table's width, so no unit outweighs another. A missing value
    stands at the low end.
    """
    whole = nodes.agg(*(F.struct(F.min(d), F.max(d)) for d in dimensions)).first()
    total = [max((b - a) if a is not None else 0, 1e-300) for a, b in whole]
    widths = nodes.groupBy("node").agg(*(F.struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(f"_{k}") for k, d in enumerate(dimensions)))
    share = [F.coalesce((F.col(f"_{k}.high") - F.col(f"_{k}.low")) / t, F.lit(0.0)) for k, t in enumerate(total)]
    widest = F.greatest(*share) if len(share) > 1 else share[0]
    chosen = F.coalesce(*(F.when(s == widest, F.struct(F.lit(k).alias("at"), F.col(f"_{k}.low").alias("low"), F.col(f"_{k}.high").alias("high")))
                          for k, s in enumerate(share)))
    met = nodes.join(widths.select("node", chosen.alias("_cut")), "node")
    value = F.coalesce(*(F.when(F.col("_cut.at") == k, F.col(d)) for k, d in enumerate(dimensions)))
    width = F.col("_cut.high") - F.col("_cut.low")
    place = F.when(width > 0, (value - F.col("_cut.low")) / width * ((1 << AXIS) - 1)).otherwise(0.0)
    return met.withColumn("key", F.shiftleft(F.coalesce(place, F.lit(0.0)).cast("bigint"), TIES) + F.col("tie")).drop("_cut")


def cuts(keyed: DataFrame) -> DataFrame:
    """``(node, cut)``: the key at which each node's low side has its share of the size.

    ``keyed`` has ``node``, ``shards``, ``size`` and ``key``. One histogram per digit: the digit in
    which the target falls fixes the cut's next bits.
    """
    found = keyed.groupBy("node", "shards").agg((F.sum("size") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("left"),
                                                F.lit(0).cast("bigint").alias("cut"))
    for low in range(AXIS + TIES - DIGIT, -1, -DIGIT):
        known = found.select("node", F.col("cut").alias("known"))
        inside = keyed.join(known, "node").where(F.shiftright("key", low + DIGIT) == F.col("known"))
        digits = inside.groupBy("node", F.shiftright("key", low).alias("digit")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("digit"))
        reached = digits.withColumn("upto", upto).join(found.select("node", "left"), "node").where(F.col("upto") >= F.col("left"))
        found = stored(reached.groupBy("node", "left").agg(F.min(F.struct("digit", "upto", "size")).alias("first"))
                            .select("node", F.col("first.digit").alias("cut"), (F.col("left") - F.col("first.upto") + F.col("first.size")).alias("left")))
    return found.select("node", "cut")


def shards_by_tree(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, doc_id: str = "doc_id",
                   text: str = "text", dimensions: tuple[str, ...] = ("lang", "source", "n_chars")) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``shards`` defaults to what ``target_bytes`` needs. A document's size is its UTF-8 length plus
    eight. Slots count from 0 in each shard by id. NULL texts have size 8 and checksum 0; repeated
    rows take slots of their own. Equal texts stand side by side where metadata ties.
    """
    kinds = dict(docs.dtypes)
    names = [f"d{k}" for k in range(len(dimensions))]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + OVERHEAD
    tie = (F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 12) - 1)), 24) + F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 24) - 1)))
    nodes = stored(docs.select(F.col(doc_id).alias("doc_id"), size.alias("size"), F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
                                    tie.alias("tie"), *(axis(F.col(d), kinds[d]).alias(n) for n, d in zip(names, dimensions)), F.lit(0).alias("node")))
    if shards is None:
        shards = max(1, math.ceil((nodes.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    nodes = nodes.withColumn("shards", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        keyed = stored(split_keys(nodes, names))
        low = F.floor(F.col("shards") / 2).cast("int")
        right = F.col("key") > F.col("cut")
        nodes = (keyed.join(cuts(keyed.where("shards > 1")), "node", "left")
                 .withColumn("node", F.when(right, F.col("node") + low).otherwise(F.col("node")))
                 .withColumn("shards", F.when(F.col("cut").isNull(), F.col("shards")).when(right, F.col("shards") - low).otherwise(low))
                 .drop("cut", "key"))
    placed = nodes.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))
    numbered = with_row_number(placed, [F.col("doc_id"), F.col("text_crc32")], "slot", group="shard")
    return numbered.withColumn("slot", F.col("slot") - 1)


def documents_shards(spark, folder: str) -> DataFrame:
    """The whole table ``documents`` in 24 shards of near-equal bytes."""
    found = shards_by_tree(spark.read.parquet(f"{folder}/documents.parquet"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
