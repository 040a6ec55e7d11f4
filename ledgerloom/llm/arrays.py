"""Texts of Arrow batches as flat numpy arrays, so that whole batches are worked on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multiplier of the rolling word hash; odd numbers have an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

PIECE_BYTES = 2 << 20


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and their ``n + 1`` offsets; NULL is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``most`` bytes each; a longer text is a range of its own."""
    _, starts = flat(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most, "right")) - 1)
        yield row, min(end, len(texts))
        row = end


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct whole numbers, ascending, and each value's place among them; only distinct ones are sorted."""
    coded = pa.array(values).dictionary_encode()
    found = coded.dictionary.to_numpy()
    order = np.argsort(found)
    place = np.empty(len(found), np.int32)
    place[order] = np.arange(len(found), dtype=np.int32)
    return found[order], place.take(coded.indices.to_numpy())


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes = hashes * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grown(powers: np.ndarray, base: np.uint64, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``: equal spans, equal hashes."""
    global _powers, _inverses
    if len(values) >= len(_powers):
        _powers = _grown(_powers, BASE, len(values))
        _inverses = _grown(_inverses, INVERSE, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def runs(member: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true entries; no run goes over an offset in ``breaks``."""
    inside = np.zeros(len(member) + 1, bool)
    inside[1:] = member
    starts = member & ~inside[:-1]
    ends = np.zeros(len(member) + 1, bool)
    ends[1:] = member
    ends[:-1] &= ~member
    ends[0] = False
    cuts = breaks[(breaks > 0) & (breaks < len(member))]
    joined = cuts[member[cuts] & member[cuts - 1]]
    starts[joined] = True
    ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cuts sorted rows into tables of whole groups, each with its rows' group numbers."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        group = _numbers(table, keys)
        done = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if done:
            yield table.slice(0, done).combine_chunks(), group[:done]
        rest = table.slice(done)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), _numbers(rest, keys)


def _numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, bool)
    for key in keys:
        column = table[key].to_numpy()
        change[1:] |= column[1:] != column[:-1]
    return np.cumsum(change)
