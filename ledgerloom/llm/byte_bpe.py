"""Byte-level BPE token ids of whole texts, encoding each distinct word once.

Texts are split into pre-tokens by the usual byte-level BPE pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The distinct pre-tokens are shuffled and encoded once each by the rank file. The answer names a
word's tokens by their lengths, which give the ids at every place where the word stands.
Decoding looks up each id in the token-byte table.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import unicodedata

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.llm.arrays import flat, pieces, span_hashes
from ledgerloom.llm.lookups import answers, by_class, in_blocks, in_order

PIECE_BYTES = 1 << 19
#: Text in one block; larger blocks ask less often about the same word and take more memory.
BLOCK_BYTES = 6 << 20
DECODED_ROWS = 500
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode white space.
SPACES = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
#: Endings that stand as pre-tokens of their own after an apostrophe.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@functools.cache
def kinds() -> np.ndarray:
    """Letter, number, space or other for every code point."""
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    table = np.zeros(0x110000, np.uint8)
    table[np.array(first) == "L"] = LETTER
    table[np.array(first) == "N"] = NUMBER
    table[[ord(c) for c in SPACES]] = SPACE
    return table


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets where the pre-tokens of the texts start; each ends where the next starts."""
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = kinds()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[np.searchsorted(at, offsets)] = True
    first[-1] = True
    start = first.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    # The last white space before other characters stands apart; a blank joins what follows it.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
    start[last] = True
    start[last[chars[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero(start[:-1] & (chars == ord("'")))
    for ending in ENDINGS:
        found = quotes[quotes + len(ending) < len(chars)]
        for k, letter in enumerate(ending, 1):
            found = found[(chars[found + k] == ord(letter)) & ~first[found + k]]
        start[found + 1] = False
        start[found + 1 + len(ending)] = True
    return at[np.flatnonzero(start[:-1])]


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def load_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file on the driver; its size is the vocabulary's."""
    with open(path, "rb") as file:
        return read_ranks(file.readlines())


#: The split pattern that ``pre_tokens`` follows.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(1)
def text_encoder(vocabulary: Broadcast) -> tiktoken.Encoding:
    """The encoder of whole texts, kept for the worker's next tasks."""
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})


@functools.lru_cache(1)
def word_encoder(vocabulary: Broadcast) -> tiktoken.Encoding:
    """The encoder of single pre-tokens, kept for the worker's next tasks."""
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=vocabulary.value, special_tokens={})


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def words_of(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of all pre-tokens in the texts' bytes, and each text's first one."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    firsts, ahead, words = [], 0, 0
    for low, high in pieces(texts, PIECE_BYTES):
        data, offsets = flat(texts.slice(low, high - low))
        starts = pre_tokens(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        found.append((starts + ahead, ends + ahead, span_hashes(data, starts, ends)))
        firsts.append(np.searchsorted(starts, offsets[:-1]) + words)
        ahead, words = ahead + len(data), words + len(starts)
    return *map(np.concatenate, zip(*found)), np.concatenate([*firsts, [words]])


def token_lists(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray,
                ranks: dict[bytes, int]) -> pa.ListArray:
    """The token ids of the words ``data[start:end]``, whose tokens have these ``lengths`` one after another."""
    whole = data.tobytes()
    joined = b"".join([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
    cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    at = cuts.tolist()
    ids = np.fromiter((ranks[joined[a:b]] for a, b in zip(at, at[1:])), np.int32, len(lengths))
    firsts = np.searchsorted(cuts, np.concatenate([[0], np.cumsum(ends - starts)]))
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(ids))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "ids") -> DataFrame:
    """Adds ``name``, the token ids of each whole text as ``array<int>``; NULL counts as empty.

    The ids are those of the vocabulary's own encoder without special tokens. All other columns
    and repeated rows stay as they are.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = [f"_{k}" for k in range(len(docs.columns))]
    own = fields[docs.columns.index(text)]
    blocks, classes = in_blocks(docs.toDF(*fields), own, BLOCK_BYTES)

    def ask(table: pa.Table) -> tuple[np.ndarray, dict]:
        texts = table[own].combine_chunks()
        starts, ends, words, _ = words_of(texts)
        hashes, places = np.unique(words, return_index=True)
        whole = flat(texts)[0].tobytes()
        return hashes, {"word": pa.array([whole[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())], pa.binary())}

    def answer(asked: list[dict[str, pa.Array]]) -> tuple[list[dict], list[int]]:
        encoder = word_encoder(vocabulary)
        known: dict[bytes, list[int]] = {}
        replies = []
        for question in asked:
            found = []
            for word in question["word"].to_pylist():
                lengths = known.get(word)
                if lengths is None:
                    tokens = encoder.decode_tokens_bytes(encoder._encode_single_piece(word))
                    lengths = known[word] = [len(token) for token in tokens]
                found += lengths
            replies.append({"length": np.array(found, np.uint16)})
        return replies, [len(known)]

    def assemble(table: pa.Table, replies: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # of the block before
        texts = table[own].combine_chunks()
        starts, ends, words, firsts = words_of(texts)
        hashes, places, word = np.unique(words, return_index=True, return_inverse=True)
        order, _ = by_class(hashes, classes)
        starts, ends = starts[places[order]], ends[places[order]]
        lengths = np.concatenate([np.zeros(0, np.int64), *(x["length"].to_numpy() for x in in_order(replies))])
        lists = token_lists(flat(texts)[0], starts, ends, lengths, vocabulary.value)
        place = np.empty(len(hashes), np.int64)
        place[order] = np.arange(len(order))
        ids = lists.take(pa.array(place[word]))
        rows = ids.offsets.to_numpy()[firsts]
        whole = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), ids.flatten().cast(pa.int32()))
        return pa.table([*(table[f] for f in fields), whole], [*fields, "ids"])

    schema = ", ".join(f"{f} {x.dataType.simpleString()}" for f, x in zip(fields, docs.schema))
    found = (blocks.groupBy("block").cogroup(answers(blocks, classes, ask, answer).groupBy("block"))
             .applyInArrow(assemble, f"{schema}, ids array<int>"))
    return found.toDF(*docs.columns, name)


def decoded(ids: str, ranks: dict[bytes, int]):
    """The bytes of a column of token ids; NULL decodes to nothing."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # of the batch before
        known = pa.array(tokens, pa.large_binary())
        found = [pa.array([], pa.binary())]
        for row in range(0, len(lists), DECODED_ROWS):
            part = lists.slice(row, DECODED_ROWS)
            ends = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())])
            data, starts = flat(known.take(part.flatten()))
            found.append(pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(starts[ends]), pa.py_buffer(data)]).cast(pa.binary()))
        return pa.concat_arrays(found)

    return decode(ids)


@F.arrow_udf(StringType())
def ids_sha256(lists: pa.Array) -> pa.Array:
    """Hex digest of each row's ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4")).hexdigest() for x in lists], pa.string())


@F.arrow_udf(StringType())
def bytes_sha256(values: pa.Array) -> pa.Array:
    """Hex digest of each value. Unlike Spark's own, it takes the bytes in the worker that made them."""
    return pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in values], pa.string())


def documents_token_ids(spark, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of the whole table ``documents``, with digests of the ids and of the decoded text.

    The rank file defaults to the multilingual one in the folder that TOKENIZER_DIR names.
    """
    ranks = load_ranks(ranks_path or default_ranks_path())
    found = encode(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), ranks)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_sha256("ids").alias("ids_sha256"),
                        bytes_sha256(decoded("ids", ranks)).alias("decoded_sha256"))
