"""Near-duplicate documents by SimHash fingerprints compared exactly, tile by tile.

Each text becomes 64 majority bits over its hashed word shingles. Two fingerprints link when
few bits differ, and a component holds all documents that links reach.

Fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` blocks of bits, so
only rows that share a block value meet. They are compared in tiles by exclusive-or and bit
counts; a tile pair whose population counts lie further apart than the radius is skipped. Block
values with many fingerprints are dealt out as pairs of parts, one group each. Copies count
once: documents meet their fingerprint's row again only at the end. A group returns a spanning
forest of its links, not every pair, and the forests are joined by star contraction in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import whole_groups
from ledgerloom.session import stored

BITS = 64
SEED = 42
TILE = 512
SLICE = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 values of all word shingles; a text without words gives 0.

    Only A-Z are lower-cased and only ASCII white space parts words. A text of fewer words
    than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SLICE):
        spans = zip(starts[at:min(n, at + SLICE)].tolist(), ends[at:at + SLICE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4,
                     name: str = "fingerprint") -> DataFrame:
    """Adds the SimHash fingerprint as a BIGINT holding the 64 bits."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = [simhash(x, shingle) for x in texts.cast(pa.binary()).fill_null(b"").to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprint(F.col(text)))


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of ``a[k]`` and ``b[k]``; every entry of ``root`` names its tree's least row."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def forest(group: np.ndarray, part: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row the least row that links within its group reach; groups stand together.

    Rows of the same non-negative ``part`` are left to the group that compares that part alone.
    """
    counts = np.bitwise_count(prints).astype(np.int16)
    ends = np.searchsorted(group, group, "right")
    root = np.arange(len(prints))
    for low in range(0, len(prints), TILE):
        high = min(low + TILE, len(prints))
        for left in range(low, int(ends[high - 1]), TILE):
            right = min(left + TILE, int(ends[high - 1]))
            alone = group[low] == group[right - 1]
            if alone and counts[left:right].min() > counts[low:high].max() + radius:
                break  # rows of a group stand by population count, so later tiles are further off
            close = np.bitwise_count(prints[low:high, None] ^ prints[None, left:right]) <= radius
            if not alone:
                close &= group[low:high, None] == group[None, left:right]
            a, b = np.nonzero(close)
            a, b = a + low, b + left
            keep = (a < b) & ((part[a] != part[b]) | (part[a] < 0))
            merge(root, a[keep], b[keep])
    return root


def links(prints: DataFrame, radius: int, most: int = 1 << 15) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits, directly or by steps.

    ``prints`` holds distinct values of ``fingerprint``. A block value with over ``most`` of
    them is compared as pairs of parts, each pair in a group of its own.
    """
    edges = np.linspace(0, BITS, radius + 2).round().astype(int).tolist()
    blocks = [F.struct(F.lit(k).alias("block"),
                       F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
              for k, (low, high) in enumerate(zip(edges, edges[1:]))]
    keyed = prints.select("fingerprint", F.inline(F.array(*blocks)))
    large = (keyed.groupBy("block", "value").count().where(F.col("count") > most)
             .select("block", "value", F.ceil(F.col("count") * 2 / most).cast("int").alias("parts")))
    own = F.when(F.col("parts").isNull(), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    other = F.when(F.col("parts").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (keyed.join(large, ["block", "value"], "left").withColumn("part", own)
             .withColumn("other", F.explode(other))
             .select("block", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     F.when(F.col("part") == F.col("other"), F.lit(-1)).otherwise(F.col("part")).alias("part"),
                     F.bit_count("fingerprint").alias("ones"), "fingerprint"))
    key = ["block", "value", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, key):
            values = table["fingerprint"].to_numpy()
            root = forest(group, table["part"].to_numpy(), values.view(np.uint64), radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], ["a", "b"])

    return (dealt.repartition(*key).sortWithinPartitions(*key, "ones", "fingerprint")
            .mapInArrow(compare, "a bigint, b bigint"))


def stars(edges: DataFrame) -> DataFrame:
    """``(node, centre)`` for every node of the edges ``(a, b)``: its component's least node.

    Alternates two contractions until nothing changes: every node hands its larger neighbours
    to its least neighbour, then its smaller ones. Each needs about log(n) turns.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        for larger in (True, False):
            both = edges.union(edges.select("b", "a")) if larger else edges
            least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
            met = both.join(least, "a")
            handed = met.where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            edges = handed if larger else handed.union(least.select("a", F.col("least").alias("b")))
            edges = edges.where("a <> b").distinct()
        edges = stored(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("centre"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is the smallest id
    that links reach, the document's own included. Texts without words have fingerprint 0 and
    link like any other. Repeated rows stay repeated. An id of NULL is never a component's name
    unless the component has no other.
    """
    found = with_fingerprint(docs.select(F.col(doc_id).alias(doc_id), F.col(text).alias("_text")), "_text", shingle)
    found = stored(found.select(doc_id, "fingerprint"))
    prints = found.groupBy("fingerprint").agg(F.min(doc_id).alias("least"))
    centres = stars(links(prints.select("fingerprint"), radius))
    named = (prints.join(centres, prints["fingerprint"] == centres["node"], "left")
             .select("fingerprint", "least", F.coalesce("centre", "fingerprint").alias("centre")))
    components = named.groupBy("centre").agg(F.min("least").alias("component_id"))
    named = named.join(components, "centre").select("fingerprint", "component_id")
    return (found.join(named, "fingerprint")
            .select(doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                         radius: int = 4) -> DataFrame:
    """The documents that give their component its name, one row each.

    Rows without an id cannot name a component and stay.
    """
    found = near_duplicates(docs, doc_id, text, shingle, radius)
    dropped = found.where(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct()
    kept = docs.join(dropped, doc_id, "left_anti")
    return kept.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]).union(kept.where(F.col(doc_id).isNull()))


def documents_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate components of the whole table ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
