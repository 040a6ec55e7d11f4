"""Benchmark passages inside training documents, found by spaced seeds.

Windows of ``SPAN`` words overlap if at least ``least`` of their words are equal, place by place. To
find them all, the places are dealt into two parts more than words may be exchanged, and a window
is hashed once for every two parts: whatever words are exchanged, two parts stay whole and keep
their hash. Test and training hashes are joined, and then the equal words are counted.

A test text of fewer words is one window of its own length, in which the same share of words may
be exchanged; a text of one or two words is thus found wherever they stand. Words are runs of
letters and digits in lower case, so punctuation and case don't matter.

Items may share passages. An overlap names one item for each distinct test window, and
``passage_items`` lists all items that hold a window, so none is lost and no pairs are multiplied.

Before the join a bit filter built from the test hashes drops nearly all training windows. Its
size is fixed; a larger benchmark only lets more windows through to the join, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import flat, mix, pieces, runs, span_hashes
from ledgerloom.session import stored

SPAN = 12
FILTER_BITS = 1 << 24

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

FACTORS = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word of the texts."""
    data, offsets = flat(pc.utf8_lower(texts.cast(pa.large_string())))
    starts, ends = runs(WORD_BYTES[data], offsets)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    return words, np.repeat(np.arange(len(texts)), np.diff(first))


def exchanged(span: int, least: int) -> int:
    """How many words of a window of ``span`` words may differ."""
    return span * (SPAN - least) // SPAN


def seeds(words: np.ndarray, at: np.ndarray, span: int, least: int) -> Iterator[np.ndarray]:
    """Hashes of the windows that start at ``at``, one array for every two parts of their places."""
    parts = np.zeros((exchanged(span, least) + 2, len(at)), np.uint64)
    for place in range(span):
        parts[place % len(parts)] += words[at + place] * FACTORS[place]
    for k, (a, b) in enumerate(combinations(range(len(parts)), 2)):
        yield mix(parts[a] + parts[b] + mix(np.array([span << 32 | k + 1], np.uint64)))


def seed_hits(docs: DataFrame, text: str, least: int, spans: list[int] | None = None, bits: bytes | None = None) -> DataFrame:
    """``seed``, ``at`` (first word) and ``words`` of each window, beside the other columns.

    Windows have the lengths ``spans`` and must pass the filter ``bits``. Without ``spans`` they have
    ``SPAN`` words, and a shorter text is one window.
    """
    others = [name for name in docs.columns if name != text]
    passes = None if bits is None else docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if passes is None else np.unpackbits(np.frombuffer(passes.value, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for low, high in pieces(batch[text]):
                words, row = word_hashes(batch[text].slice(low, high - low))
                first = np.searchsorted(row, np.arange(high - low + 1))
                for span in spans or range(1, SPAN + 1):
                    at = np.flatnonzero(row[:max(0, len(row) - span + 1)] == row[span - 1:])
                    if spans is None and span < SPAN:
                        at = at[np.diff(first)[row[at]] == span]
                    for seed in seeds(words, at, span, least):
                        hit = np.arange(len(at))
                        if known is not None:
                            hit = np.flatnonzero(known[seed & np.uint64(FILTER_BITS - 1)])
                            hit = hit[known[(seed[hit] >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)]]
                        start = at[hit]
                        held = words[start[:, None] + np.arange(span)].view(np.int64)
                        arrays = [batch[name].take(pa.array(row[start] + low)) for name in others]
                        arrays += [pa.array(seed[hit].view(np.int64)), pa.array(start - first[row[start]]),
                                   pa.ListArray.from_arrays(pa.array(np.arange(len(hit) + 1, dtype=np.int32) * span), pa.array(held.ravel()))]
                        yield pa.RecordBatch.from_arrays(arrays, [*others, "seed", "at", "words"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(find, f"{kinds}, seed bigint, at bigint, words array<bigint>")


def filter_bits(seeds: DataFrame) -> bytes:
    """A bit filter of ``FILTER_BITS`` bits with two set for each seed."""
    low = F.lit(FILTER_BITS - 1)
    places = seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(low), F.shiftright("seed", 32).bitwiseAND(low)))
                         .alias("place"))
    place = F.col("place") + 1  # these bitmaps count from 1
    parts = (places.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    size = 4096
    whole = bytearray(FILTER_BITS // 8)
    for part in parts:
        whole[(part["part"] - 1) * size:part["part"] * size] = part["bits"]
    return bytes(whole)


def overlaps(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", text: str = "text",
             item_id: str = "item_id", item_text: str = "text", least: int = 10) -> DataFrame:
    """One row per document and benchmark item it overlaps: ids, number of windows, first word, passages.

    ``passages`` are the test windows met. One that several items hold alike counts for the smallest
    id here; ``passage_items`` has the others. Repeated rows of a document count as one.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("key")
    hits, met = _met(docs.select(key, F.col(text).alias("text")), tests.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")), least)
    return (hits.select("key", "at", "words").join(met, "words").groupBy("key", "item")
            .agg(F.count_distinct("at").alias("windows"), F.min("at").alias("first_word"), F.array_sort(F.collect_set("passage")).alias("passages"))
            .select(F.col("key.id").alias(doc_id), F.col("item").alias(item_id), "windows", "first_word", "passages"))


def passage_items(tests: DataFrame, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``passage`` and id of every benchmark item that holds it, for all windows of the items."""
    # With all words equal there is one seed a window.
    windows = seed_hits(tests.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")), "text", SPAN)
    return windows.select(F.xxhash64("words").alias("passage"), F.col("item").alias(item_id)).distinct()


def _met(docs: DataFrame, tests: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Document windows that may overlap, and ``(words, passage, item)`` of those that do."""
    held = stored(seed_hits(tests, "text", least).groupBy("seed", "words").agg(F.min("item").alias("item")))
    spans = sorted(r[0] for r in held.select(F.size("words")).distinct().collect())
    hits = stored(seed_hits(docs, "text", least, spans or [SPAN], filter_bits(held)))
    equal = F.size(F.filter(F.zip_with("words", "test", lambda a, b: a == b), lambda same: same))
    # Copies share windows: each distinct window is compared once, then meets its documents again.
    met = (hits.select("seed", "words").distinct()
           .join(held.withColumnRenamed("words", "test"), "seed").withColumn("equal", equal)
           .where(F.size("words") - F.col("equal") <= F.floor(F.size("words") * (SPAN - least) / SPAN))
           .select("words", F.xxhash64("test").alias("passage"), "item").distinct())
    return hits, met


def decontaminate(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_text: str = "text", least: int = 10) -> DataFrame:
    """The documents that overlap no benchmark item; rows without an id are judged by their text."""
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    hits, met = _met(docs.select(key.alias("key"), F.col(text).alias("text")),
                     tests.select(F.lit(0).alias("item"), F.col(item_text).alias("text")), least)
    found = hits.join(met, "words", "left_semi").select(F.col("key").alias("_found")).distinct()
    return docs.join(found, key == found["_found"], "left_anti")


def documents_benchmark_overlaps(spark, folder: str) -> DataFrame:
    """Overlaps of the whole table ``documents`` with the table ``benchmark``."""
    return overlaps(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
