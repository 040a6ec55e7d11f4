"""Document fingerprints from a locally consistent parse.

Deterministic coin tossing cuts the bytes of a text into phrases: each symbol is labelled by the
lowest bit in which it differs from the one before, four times over, and phrases start where the
labels have a minimum. Where a phrase starts depends only on a few neighbouring symbols, so equal
passages get equal phrases inside, wherever they stand. A phrase's name is a hash of its symbols;
the names are parsed again, level by level.

The fingerprint keeps, for each of ``bins`` classes of names, 16 bits of the least name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import flat, mix, pieces, span_hashes

LEVELS = 3
BINS = 64
TOSSES = 4
PIECE_BYTES = 1 << 18
ONE = np.uint64(1)


def cut(names: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of the parse: the phrase names and the offsets of each text's phrases."""
    first = np.zeros(len(names) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    # A run of one symbol is a symbol of its own, so neighbours differ from here on.
    fresh = first.copy()
    fresh[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(fresh)
    lengths = np.diff(starts, append=len(names)).astype(np.uint64)
    symbols = np.where(lengths > ONE, mix(names[starts] + lengths * np.uint64(0x9E3779B97F4A7C15)), names[starts])
    offsets, first = np.searchsorted(starts, offsets), first[starts]
    labels = symbols
    for _ in range(TOSSES):
        before = np.concatenate([labels[:1], labels[:-1]])
        differ = np.where(first, ONE, labels ^ before)
        lowest = np.bitwise_count(~differ & (differ - ONE)).astype(np.uint64)
        labels = (lowest << ONE) | ((labels >> lowest) & ONE)
    start = first.copy()
    start[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~first[2:]
    start[1:] &= first[1:] | ~first[:-1]
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(symbols))[:len(starts)]
    return span_hashes(symbols, starts, ends), np.searchsorted(starts, offsets)


def sketches(texts: pa.Array, levels: int = LEVELS, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` 16-bit values per text; 0 marks a class without names."""
    data, offsets = flat(texts)
    names = data.astype(np.uint64)
    for _ in range(levels):
        names, offsets = cut(names, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    least = np.full(len(texts) * bins, np.iinfo(np.uint64).max)
    names = mix(names)
    np.minimum.at(least, row * bins + (names % np.uint64(bins)).astype(np.int64), names)
    kept = np.where(least == np.iinfo(np.uint64).max, 0, 1 + mix(least) % np.uint64(65535))
    return kept.astype(np.uint16).reshape(-1, bins)


def phrase_fingerprint(text: Column | str, levels: int = LEVELS, bins: int = BINS) -> Column:
    """The fingerprint of a text column: four hex digits per class; equal texts, equal fingerprints."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = []
        for low, high in pieces(texts, PIECE_BYTES):
            found += [x.astype(">u2").tobytes().hex() for x in sketches(texts.slice(low, high - low), levels, bins)]
        return pa.array(found, pa.string())

    return fingerprint(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of the classes filled in either fingerprint that hold the same name, 0 to 1.

    It estimates the Jaccard similarity of the phrase sets. Two empty texts are alike.
    """

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        shares = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            if x is None or y is None:
                shares.append(None)
                continue
            x, y = (np.frombuffer(bytes.fromhex(v), ">u2") for v in (x, y))
            filled = np.count_nonzero(x | y)
            shares.append(np.count_nonzero((x == y) & (x > 0)) / filled if filled else 1.0)
        return pa.array(shares, pa.float64())

    return alike(one, other)


def with_phrase_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of every whole text; NULL counts as empty."""
    return docs.withColumn(name, phrase_fingerprint(F.col(text)))
