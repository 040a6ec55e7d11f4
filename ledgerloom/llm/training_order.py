"""Token ids written in training order, for sequential and resumable reads.

A keyed Feistel network permutes the numbers ``0 .. n - 1``; a result outside that range is
permuted again until it falls inside, so every document gets a global slot of its own without a
sort or a random column. A range of slots is a shard. Its documents are tokenized in slot order,
each followed by an end token, and cut into records of ``length`` ids, the last one filled up.

A record is ``length`` little-endian unsigned 16-bit ids and one line break, so record ``r`` of a
shard starts at byte ``r * (2 * length + 1)`` and a reader can go on anywhere. Spark's own writer
puts the shards in place, to any file system, and replaces the output of lost tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import default_ranks_path, load_ranks, text_encoder
from ledgerloom.session import work_dir

ROUNDS = 4
LENGTH = 2048
#: Most documents and about the most text in a shard, and the text that a task writes at least
#: once there are more tasks than the session's shuffle partitions.
SHARD_ROWS, SHARD_BYTES, TASK_BYTES = 4096, 64 << 20, 256 << 20
#: More input files than this are joined, not sent to every executor.
FILES_SENT = 100_000


def permuted(number: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``0 .. size - 1`` that ``key`` chooses, applied to each number."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    result = number.astype(np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> np.uint64(half), result[outside] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        result[outside] = left << np.uint64(half) | right
        outside = outside[result[outside] >= size]
    return result.astype(np.int64)


def with_slot(docs: DataFrame, text: str, key: int) -> tuple[DataFrame, int, int]:
    """Adds ``slot`` to rows read from files; returns their number and the bytes of ``text`` too.

    A row's number is its place in its file after the rows of the files before, so numbering
    moves no data and gives the same slot whenever a task is repeated.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = placed.groupBy("file").agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).orderBy("file").collect()
    ahead = np.concatenate([[0], np.cumsum([f["rows"] for f in files])]).astype(int).tolist()
    size = ahead[-1]
    starts = docs.sparkSession.createDataFrame([(f["file"], n) for f, n in zip(files, ahead)], "file string, ahead bigint")
    starts = F.broadcast(starts) if len(files) <= FILES_SENT else starts

    @F.arrow_udf("bigint")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), size, key))

    slotted = placed.join(starts, "file").withColumn("slot", slot(F.col("ahead") + F.col("row")))
    return slotted.select(*(c for c in docs.columns if c != "_metadata"), "slot"), size, sum(f["bytes"] for f in files)


def write_in_order(docs: DataFrame, path: str, ranks: dict[bytes, int], end: int, text: str = "text", key: int = 0,
                   length: int = LENGTH, shard_rows: int = SHARD_ROWS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes the shards below ``path`` and returns ``docs`` without the text, with ``placed``.

    ``placed`` holds each document's global ``slot``, its ``shard`` and its ``place`` there; it replaces
    a column of that name. A shard has ``shard_rows`` documents, or as many fewer as
    keep it near ``shard_bytes`` of text. ``docs`` must come straight from files. ``end`` is an id
    that the vocabulary leaves free. NULL texts are empty and repeated rows are written each. An
    empty table gives no shards.
    """
    if max(ranks.values(), default=0) >= 1 << 16 or not 0 <= end < 1 << 16:
        raise ValueError("ids of 16 bits hold no vocabulary of this size")
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [name for name in docs.columns if name != "_metadata"]
    fields = {name: f"_{k}" for k, name in enumerate(names)}  # the caller's names can't clash with those used here
    plain = docs.select(*(F.col(f"`{name}`").alias(field) for name, field in fields.items()), "_metadata")
    slotted, size, text_bytes = with_slot(plain, fields[text], key)
    shard_rows = max(1, min(shard_rows, shard_bytes * size // max(text_bytes, 1)))
    shard = F.floor(F.col("slot") / shard_rows).cast("int")
    shards = max(1, -(-size // shard_rows))
    # Every task writes a range of neighbouring shards.
    tasks = min(shards, max(-(-text_bytes // TASK_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        rest, current = [], None

        def filled(last: bool) -> pa.RecordBatch:
            nonlocal rest
            ids = np.concatenate(rest)
            if last and len(ids) % length:
                ids = np.append(ids, np.full(-len(ids) % length, end, "<u2"))
            whole = len(ids) // length * length
            rest = [ids[whole:]]
            rows = [r.tobytes() for r in ids[:whole].reshape(-1, length)]
            return pa.RecordBatch.from_arrays([pa.array([current] * len(rows), pa.int32()), pa.array(rows, pa.binary())], ["shard", "record"])

        for batch in batches:
            for own, words in zip(batch["shard"].to_pylist(), batch["text"]):
                if current not in (None, own):
                    yield filled(True)
                    rest = []
                current = own
                rest.append(encoder.encode_to_numpy(words.as_py() or "").astype("<u2"))
                rest.append(np.array([end], "<u2"))
            if rest:
                yield filled(False)
        if rest:
            yield filled(True)

    dealt = slotted.select(shard.alias("shard"), "slot", F.col(fields[text]).alias("text"))
    task = F.floor(F.col("shard").cast("bigint") * tasks / shards).cast("int")
    ordered = dealt.repartitionById(tasks, task).sortWithinPartitions("shard", "slot").select("shard", "text")
    (ordered.mapInArrow(records, "shard int, record binary").select("shard", F.col("record").cast("string"))
     .write.partitionBy("shard").option("lineSep", "\n").option("compression", "none").text(path))
    placed = F.struct("slot", shard.alias("shard"), (F.col("slot") % shard_rows).alias("place"))
    return slotted.select(*(F.col(field).alias(name) for name, field in fields.items() if name not in (text, "placed")), placed.alias("placed"))


def read_shards(spark, path: str, end: int, length: int = LENGTH) -> DataFrame:
    """``(shard, place, start, ids)`` of every document in the shards below ``path``, in slot order.

    ``place`` counts the shard's documents and ``start`` its ids, both from 0. The ids that fill up
    the last record read as empty documents behind the last one.
    """
    stride = 2 * length + 1

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                ids = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)[:, :-1].copy().view("<u2").ravel()
                ends = np.flatnonzero(ids == end)
                starts = np.concatenate([[0], ends[:-1] + 1])
                for low in range(0, len(ends), 1000):
                    part = slice(low, low + 1000)
                    offsets = np.concatenate([[0], np.cumsum(ends[part] - starts[part])]).astype(np.int32)
                    words = np.delete(ids[starts[part][0]:ends[part][-1]], (ends[part][:-1] - starts[part][0]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(ends[part]), pa.int32()), pa.array(np.arange(len(ends))[part]), pa.array(starts[part]),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.astype(np.int32)))], ["shard", "place", "start", "ids"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    named = files.select(F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), "content")
    return named.mapInArrow(documents, "shard int, place bigint, start bigint, ids array<int>")


def documents_in_training_order(spark, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Writes the whole table ``documents`` in training order and lists what the shards hold.

    One row per document: its slot, shard, first id in the shard, number of ids and their checksum.
    """
    ranks = load_ranks(ranks_path or default_ranks_path())
    path, end = work_dir(spark, "training_order"), len(ranks)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "_metadata")
    placed = write_in_order(docs, path, ranks, end).select("doc_id", "placed.*")
    held = read_shards(spark, path, end).select("shard", "place", "start", F.size("ids").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"))
    return placed.join(held, ["shard", "place"]).select("doc_id", "slot", "shard", "start", "n_tokens", "ids_hash")
