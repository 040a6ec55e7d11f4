"""Global answers about distinct words, without a shuffled row for every word of every text.

Documents are dealt into blocks of about ``BLOCK_BYTES`` of text. Each block asks once about each
of its distinct words, packed by word class; a class gathers the questions of all blocks, answers
every distinct word once, and sends each block its answers in the order of its questions. A
frequent word costs one question a block, so no class or block grows with its frequency.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import flat

BLOCK_BYTES = 4 << 20
# Values are too small to be worth handing to other threads, which costs more than packing them.
WRITING = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
READING = pa.ipc.IpcReadOptions(use_threads=False)


def packed(**columns: np.ndarray | pa.Array) -> bytes:
    """Columns as one compressed value; words travel as bytes and lengths, which compress better than offsets."""
    parts = {}
    for name, column in columns.items():
        column = pa.array(column)
        if pa.types.is_binary(column.type):
            data, offsets = flat(column)
            parts[f"{name} bytes"], column = pa.array(data), pa.array(np.diff(offsets).astype(np.uint32))
        parts[name] = column
    if len(set(map(len, parts.values()))) > 1:  # a batch has columns of one length, so each becomes one list
        parts = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in parts.items()}
    batch = pa.RecordBatch.from_pydict(parts)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=WRITING) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> dict[str, pa.Array]:
    """The columns that ``packed`` made the value of."""
    with pa.ipc.open_stream(value, options=READING) as stream:
        batch = stream.read_next_batch()
    columns = {name: x.flatten() if pa.types.is_list(x.type) else x for name, x in zip(batch.schema.names, batch.columns)}
    for name in [name for name in columns if f"{name} bytes" in columns]:
        offsets = np.concatenate([[0], np.cumsum(columns[name].to_numpy())]).astype(np.int32)
        data = columns.pop(f"{name} bytes").to_numpy()
        columns[name] = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return columns


def in_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Adds ``block``; returns the number of blocks too. Any column may tell documents apart."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    names = [F.col(f"`{name}`") for name in docs.columns]
    return docs.withColumn("block", F.pmod(F.xxhash64(*names), F.lit(blocks)).cast("int")), blocks


def by_class(hashes: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts distinct words by class, and the ``classes + 1`` offsets of the classes."""
    own = (hashes % np.uint64(classes)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(classes + 1))


def answers(blocks: DataFrame, classes: int, ask: Callable[[pa.Table], tuple[np.ndarray, dict]],
            answer: Callable[[list[dict[str, pa.Array]]], tuple[list[dict], list[int]]]) -> DataFrame:
    """``(block, class, answer, totals)`` rows for the questions of every block.

    ``ask`` gets a block's rows and returns the hashes of its distinct words, ascending, with the
    columns of the question. ``answer`` gets a class's questions and returns the columns of each
    reply and totals of the class, which stand in one of its rows.
    """

    def questions(table: pa.Table) -> pa.Table:
        hashes, columns = ask(table)
        order, offsets = by_class(hashes, classes)
        columns = {k: pa.array(v).take(pa.array(order)) for k, v in columns.items()}
        filled = np.flatnonzero(np.diff(offsets))
        asked = [packed(**{k: v.slice(offsets[c], offsets[c + 1] - offsets[c]) for k, v in columns.items()})
                 for c in filled]
        return pa.table({"class": pa.array(filled, pa.int32()),
                         "block": pa.array([table["block"][0].as_py()] * len(filled), pa.int32()),
                         "asked": pa.array(asked, pa.binary())})

    def replies(table: pa.Table) -> pa.Table:
        found, totals = answer([unpacked(x.as_buffer()) for x in table["asked"]])
        return pa.table({"block": table["block"], "class": table["class"],
                         "answer": pa.array([packed(**x) for x in found], pa.binary()),
                         "totals": pa.array([totals] + [None] * (len(found) - 1), pa.list_(pa.int64()))})

    asked = blocks.groupBy("block").applyInArrow(questions, "class int, block int, asked binary")
    return asked.groupBy("class").applyInArrow(replies, "block int, class int, answer binary, totals array<bigint>")


def in_order(table: pa.Table) -> list[dict[str, pa.Array]]:
    """A block's answers by class: the order of ``by_class`` over its distinct words."""
    return [unpacked(x.as_buffer()) for x in table.sort_by("class")["answer"]]
