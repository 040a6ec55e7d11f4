"""Language-model scores by online logistic context mixing.

Texts are read as symbols of five bits: the 30 most frequent bytes of the training texts are one
symbol each, any other byte an escape and its two halves. Every symbol is predicted bit by bit. One predictor per context length looks up how often a one and
a zero followed the context in the training texts. Their log odds are added with weights
that the bit's place in the symbol selects. While a text is read, from its first symbol to its last,
its weights move every few symbols towards what predicted best, and a small map of the mixed odds is
corrected by the bits seen. The sum of the bits' log probabilities is the text's score.

The counts cover all training texts, and every context has its own: the model grows with the
corpus. It stands in no single place; each block of texts asks for the contexts it holds. Beside the
score stands a unigram word score with counts over all training words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import distinct, flat, mix, pieces, runs, span_hashes
from ledgerloom.llm.language import held_out
from ledgerloom.llm.lookups import answers, by_class, in_blocks, in_order
from ledgerloom.session import stored

#: Bits of a symbol, and the symbol that announces the halves of a rare byte.
BITS = 5
ESCAPE = (1 << BITS) - 1
#: Context lengths in symbols.
ORDERS = (5, 3, 2, 1)
#: Where the leaves of each context length start in one shared range of 32 bits.
FIRST_LEAF = {5: 0, 3: 1 << 30, 2: (1 << 30) + (1 << 20), 1: (1 << 30) + (2 << 20)}
PAD = 16
#: Symbols read between two moves of the weights: few at first, doubling up to ``STEP``; later a
#: ``STEP``-th of what has been read.
FIRST_STEP, STEP, LONGEST_STEP = 8, 64, 1024
#: Count that every bit starts with, log odds kept in 1/16, first weight, and learning rates.
PRIOR, SCALE, WEIGHT, RATE, MAP_RATE = 0.4, 16, 0.35, 0.03, 0.05
#: No weight moves further than this at once, so that surprising text can't throw it about.
MOST = 0.3 / SCALE
BUCKETS = 24
LANES = 128
WORD_BYTES = 1 << 19

#: How far each bit of a symbol stands from its lowest one.
SHIFTS = np.arange(BITS, dtype=np.int8)[::-1, None, None]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def alphabet(docs: DataFrame, text: str) -> np.ndarray:
    """The symbol of each byte; ``ESCAPE`` for all but the most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sum((np.bincount(LOWER[flat(batch[text])[0]], minlength=256) for batch in batches), np.zeros(256, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(seen)], ["byte", "times"])

    counted = docs.select(text).mapInArrow(count, "byte bigint, times bigint").groupBy("byte").agg(F.sum("times").alias("times"))
    frequent = [r["byte"] for r in counted.where("times > 0").orderBy(F.desc("times"), "byte").limit(ESCAPE - 1).collect()]
    symbols = np.full(256, ESCAPE, np.uint8)
    symbols[frequent] = np.arange(1, len(frequent) + 1)
    return symbols


def padded(texts: pa.Array, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols with ``PAD`` zeros before each text and after the last; first places and lengths.

    One more zero after each text is its end, which is predicted too. Every text has the same zeros
    around it, so that texts hold the same contexts in whatever order they stand.
    """
    data, offsets = flat(texts)
    data = LOWER[data]
    coded = symbols[data]
    rare = np.flatnonzero(coded == ESCAPE)
    place = np.arange(len(data) + 1)
    more = np.zeros(len(data) + 1, np.int64)
    more[rare + 1] = 2
    place += np.cumsum(more)
    offsets = place[offsets]
    lengths = np.diff(offsets) + 1
    ahead = np.arange(1, len(texts) + 1) * PAD + np.arange(len(texts))
    rows = np.diff(np.searchsorted(place[:-1], offsets))
    place = place[:-1] + np.repeat(ahead, rows)
    whole = np.zeros(offsets[-1] + len(texts) * (PAD + 1) + PAD, np.uint8)
    whole[place] = coded
    whole[place[rare] + 1], whole[place[rare] + 2] = data[rare] >> 4, data[rare] & 15
    return whole, offsets[:-1] + ahead, lengths


def distinct_leaves(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct leaves of all context lengths, ascending; where those of each place stand.

    A leaf is a context with the symbol after it; its number holds ``BITS`` bits for each of them.
    The second array has the number of each place's longest leaf. That leaf ends with the shorter
    ones: the third array has, for each context length, the leaf that each longest leaf ends with.
    """
    longest = whole.astype(np.uint32)
    for back in range(1, max(ORDERS) + 1):
        longest[back:] |= whole[:-back].astype(np.uint32) << np.uint32(BITS * back)
    longest &= np.uint32((1 << BITS * (max(ORDERS) + 1)) - 1)
    # The longest leaves are numbered symbol by symbol, so that their table has one part for each
    # beginning that occurs.
    split = BITS * (max(ORDERS) - 3)
    begun, number = numbered(longest >> np.uint32(split), 1 << BITS * 4)
    while split:
        split -= BITS
        next_symbol = longest >> np.uint32(split) & np.uint32(ESCAPE)
        held, number = numbered(number << BITS | next_symbol.astype(np.int32), len(begun) << BITS)
        begun = begun[held >> BITS] << BITS | held & ESCAPE
    found, ends, known = [begun + FIRST_LEAF[max(ORDERS)]], [np.arange(len(begun))], len(begun)
    for order in ORDERS[1:]:
        size = 1 << BITS * (order + 1)
        own, end = numbered(begun & size - 1, size)
        found.append(own + FIRST_LEAF[order])
        ends.append(end + known)
        known += len(own)
    return np.concatenate(found).astype(np.uint32), number, np.stack(ends)


def numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and each value's number among them; all are below ``size``."""
    if size > 16 * len(values):  # a table would be mostly empty
        return np.unique(values, return_inverse=True)
    there = np.zeros(size, bool)
    there[values] = True
    distinct = np.flatnonzero(there)
    number = np.zeros(size, np.int32)
    number[distinct] = np.arange(len(distinct), dtype=np.int32)
    return distinct, number.take(values)


def context_classes(leaves: np.ndarray) -> np.ndarray:
    """Hashes that keep all leaves of a context in one class."""
    return mix((leaves >> np.uint32(BITS)).astype(np.uint64) + np.uint64(1))


def log_odds(leaves: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log odds of a one for each bit on the way to each of the ascending ``leaves``, as signed bytes."""
    odds = np.zeros((BITS, len(leaves)), np.int8)
    for depth in range(BITS if len(leaves) else 0):
        node = leaves >> np.uint32(BITS - depth)
        fresh = np.ones(len(node), bool)
        fresh[1:] = node[1:] != node[:-1]
        first = np.flatnonzero(fresh)
        one = leaves >> np.uint32(BITS - 1 - depth) & np.uint32(1)
        ones, both = np.add.reduceat(times * one, first), np.add.reduceat(times, first)
        each = np.log((ones + PRIOR) / (both - ones + PRIOR)) * SCALE
        odds[depth] = np.clip(np.round(each), -127, 127).astype(np.int8)[np.cumsum(fresh) - 1]
    return odds


def context_odds(blocks: DataFrame, classes: int, text: str, symbols: np.ndarray) -> DataFrame:
    """Answers with the ``log_odds`` of every leaf of every block, counted over all learned texts."""

    def ask(rows: pa.Table) -> tuple[np.ndarray, dict]:
        whole, starts, lengths = padded(rows[text].combine_chunks(), symbols)
        leaves, longest, ends = distinct_leaves(whole)
        taught = rows["learned"].to_numpy()
        starts, lengths = starts[taught], lengths[taught]
        read = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        longest_times = np.bincount(longest[read], minlength=ends.shape[1])
        times = sum(np.bincount(own, longest_times, len(leaves)) for own in ends)
        return context_classes(leaves), {"leaf": leaves, "times": times.astype(np.uint32)}

    def answer(asked: list[dict[str, pa.Array]]) -> tuple[list[dict], list[int]]:
        leaves, leaf = distinct(np.concatenate([x["leaf"].to_numpy() for x in asked]))
        times = np.bincount(leaf, np.concatenate([x["times"].to_numpy() for x in asked]), len(leaves))
        odds = log_odds(leaves, times)
        ends = np.cumsum([len(x["leaf"]) for x in asked])
        return [{"odds": odds[:, x].ravel()} for x in np.split(leaf, ends[:-1])], []

    return answers(blocks, classes, ask, answer)


def mixed_scores(texts: pa.Array, symbols: np.ndarray, replies: list[dict[str, pa.Array]], classes: int) -> np.ndarray:
    """Log10 probability of each text. Texts are read side by side, each with weights of its own."""
    whole, starts, lengths = padded(texts, symbols)
    leaves, longest, ends = distinct_leaves(whole)
    order, _ = by_class(context_classes(leaves), classes)
    odds = np.zeros((len(leaves), 8), np.int8)
    odds[order, :BITS] = np.concatenate([x["odds"].to_numpy().reshape(BITS, -1) for x in replies], axis=1).T
    odds = odds.view(np.uint64).ravel().take(ends.T)
    order = np.argsort(-lengths, kind="stable")
    total = np.zeros(len(texts))
    for low in range(0, len(texts), LANES):
        lanes = order[low:low + LANES]
        total[lanes] = _read(whole, starts[lanes], lengths[lanes], longest, odds)
    return total / math.log(10)


def _read(whole: np.ndarray, starts: np.ndarray, lengths: np.ndarray, longest: np.ndarray, odds_of: np.ndarray) -> np.ndarray:
    """Natural log probabilities of texts that stand by falling length.

    ``longest`` has the number of each place's longest leaf, and ``odds_of`` a row for each of these:
    for every context length the log odds of the leaf it ends with, a byte for each bit in one number.
    """
    total = np.zeros(len(starts))
    weights = np.full((BITS, len(ORDERS), len(starts)), WEIGHT / SCALE, np.float32)
    refined = np.zeros((len(starts), BUCKETS), np.float32)
    middle = np.arange(len(starts), dtype=np.float32)[:, None] * BUCKETS + BUCKETS // 2
    at, step = 0, FIRST_STEP
    while at < lengths[0]:
        n = int(np.searchsorted(-lengths, -at))
        live = at + np.arange(step) < lengths[:n, None]
        places = np.minimum(starts[:n, None] + at + np.arange(step), len(whole) - 1)
        held = odds_of.take(longest.take(places), axis=0).view(np.int8).reshape(n, step, len(ORDERS), 8)
        inputs = np.empty((BITS, len(ORDERS), n, step), np.float32)
        for depth in range(BITS):
            inputs[depth] = held[..., depth].transpose(2, 0, 1)
        # One for each bit that is set, else minus one.
        sign = ((whole.take(places).view(np.int8) >> SHIFTS & 1) * 2 - 1).astype(np.float32)
        odds = np.einsum("bki,bkij->bij", weights[:, :, :n], inputs)
        np.clip(odds, -11, 11, out=odds)
        bucket = (np.rint(odds) + middle[:n]).astype(np.intp)
        # No bucket is outside; "clip" only saves the copy that numpy's check for it makes.
        final = np.clip(odds + refined.ravel().take(bucket, mode="clip"), -16, 16) * sign
        chance = 1 / (1 + np.exp(-final))
        missed, wrong = sign / (1 + np.exp(odds * sign)), (1 - chance) * sign
        logs = np.log(chance.prod(0))
        if not live.all():
            missed, wrong, logs = missed * live, wrong * live, logs * live
        total[:n] += logs.sum(1, dtype=np.float64)
        pace = min(1, STEP / step)  # a longer step moves no further than one of STEP symbols
        move = pace * RATE / SCALE**2 * np.einsum("bij,bkij->bki", missed, inputs)
        weights[:, :, :n] += move / (1 + np.abs(move).sum(1, keepdims=True) / MOST)
        refined[:n] += pace * MAP_RATE * np.bincount(bucket.ravel(), wrong.ravel(), n * BUCKETS).reshape(n, BUCKETS)
        at += step
        step = min(max(min(STEP, at), at // STEP), LONGEST_STEP)
    return total


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word between ASCII white space, with A-Z in lower case."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for low, high in pieces(texts, WORD_BYTES):
        data, offsets = flat(texts.slice(low, high - low))
        data = LOWER[data]
        starts, ends = runs(~BLANK[data], offsets)
        rows = np.diff(np.searchsorted(starts, offsets))
        found.append((span_hashes(data, starts, ends), np.repeat(np.arange(low, high), rows)))
    return tuple(map(np.concatenate, zip(*found)))


def score(docs: DataFrame, learned: Column, text: str = "text") -> DataFrame:
    """All rows of ``docs`` without their text, and their scores under what ``learned`` rows teach.

    ``n_tokens`` counts the words and one end; ``n_known`` those seen in training; ``train_tokens``
    all training tokens. ``base_score`` is the unigram log10 probability with one added to every
    count, ``score`` that of the context mixing model, and ``bits_per_byte`` the same as a size after
    compression (NULL for empty texts). NULL counts as empty. Words are told apart
    by 64-bit hashes.
    """
    docs = docs.withColumn("_learned", learned)
    fields = [f"_{k}" for k in range(len(docs.columns) - 1)]
    own = fields[docs.columns.index(text)]
    plain = docs.toDF(*fields, "learned")
    taught = plain.where("learned")
    symbols = alphabet(taught, own)
    blocks, classes = in_blocks(plain, own)

    def ask(rows: pa.Table) -> tuple[np.ndarray, dict]:
        words, row = word_spans(rows[own].combine_chunks())
        asked, word = distinct(words)
        taught = rows["learned"].to_numpy()[row]
        return asked, {"word": asked, "times": np.bincount(word[taught], minlength=len(asked))}

    def answer(asked: list[dict[str, pa.Array]]) -> tuple[list[dict], list[int]]:
        words, word = distinct(np.concatenate([x["word"].to_numpy() for x in asked]))
        times = np.bincount(word, np.concatenate([x["times"].to_numpy() for x in asked]), len(words)).astype(np.int64)
        ends = np.cumsum([len(x["word"]) for x in asked])
        return [{"times": times[x]} for x in np.split(word, ends[:-1])], [int(times.sum()), int(np.count_nonzero(times))]

    found = stored(answers(blocks, classes, ask, answer))
    seen, distinct_words = found.agg(F.sum(F.col("totals")[0]), F.sum(F.col("totals")[1])).first()
    texts = taught.count()
    train_tokens = (seen or 0) + texts
    size = math.log10(train_tokens + (distinct_words or 0) + (texts > 0) + 1)
    end = math.log10(texts + 1)

    replied = found.union(context_odds(blocks, classes, own, symbols).withColumn("class", F.col("class") + classes))

    def assemble(rows: pa.Table, replies: pa.Table) -> pa.Table:
        texts = rows[own].combine_chunks()
        words, row = word_spans(texts)
        asked, word = distinct(words)
        order, _ = by_class(asked, classes)
        times = np.zeros(len(asked), np.int64)
        times[order] = np.concatenate([np.zeros(0, np.int64), *(x["times"].to_numpy() for x in in_order(replies.filter(pc.less(replies["class"], classes))))])
        times = times[word]
        tokens = np.bincount(row, minlength=len(rows)) + 1
        logs = np.bincount(row, np.log10(times + 1), len(rows)) + end - tokens * size
        known = np.bincount(row[times > 0], minlength=len(rows)) + int(end > 0)
        scores = mixed_scores(texts, symbols, in_order(replies.filter(pc.greater_equal(replies["class"], classes))), classes)
        size_of = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        bits = pa.array(-scores * math.log2(10) / np.maximum(size_of, 1), mask=size_of == 0)
        return pa.table([*(rows[f] for f in fields if f != own), pa.array(tokens), pa.array(known), pa.array(logs), pa.array(scores), bits],
                        [*(f for f in fields if f != own), "n_tokens", "n_known", "base_score", "score", "bits_per_byte"])

    kept = [(f, x) for f, x in zip(fields, docs.schema) if f != own]
    schema = "".join(f"{f} {x.dataType.simpleString()}, " for f, x in kept)
    scored = (blocks.groupBy("block").cogroup(replied.groupBy("block"))
              .applyInArrow(assemble, f"{schema}n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"))
    return scored.select(*(F.col(f).alias(x.name) for f, x in kept), "n_tokens", "n_known",
                         F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def documents_model_scores(spark, folder: str) -> DataFrame:
    """Scores of the whole table ``documents``, learned from those whose id isn't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept_out = held_out("doc_id", 7)
    return score(docs, ~kept_out).select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                                "base_score", "score", "bits_per_byte")
