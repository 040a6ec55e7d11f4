"""Alignment of two tokenizers' tokens, with corpus-wide counts of the pairs that meet.

Both tokenizers see every text, a blank ahead of it. An as-of join per batch, keyed by document, finds
for each token's first byte the other side's token that covers it; both directions together give all
pairs of overlapping tokens. Where tokens of both sides end at the same byte, a group ends.

How many documents hold a pair is counted over the whole corpus. Documents lie in blocks of about
``BLOCK_BYTES`` of text, and each block asks once about each of its distinct pairs, in a row of its
own, so a pair that stands everywhere costs one row a block.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import flat, pieces
from ledgerloom.llm.byte_bpe import PATTERN
from ledgerloom.session import stored

PIECE_BYTES = 1 << 19
BLOCK_BYTES = 6 << 20
#: Longer texts are tokenized in parts of about this many characters.
PART_CHARS = 1 << 19
#: A blank between other characters: tokens of both sides end before it.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: White space that is too long for the quicker of two equal encoders.
LONG_SPACE = re.compile(r"\s{2000}")
ALIGNMENT = ("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, "
             "pairs: array<bigint>, times: array<int>, block: bigint>")


def byte_characters() -> dict[str, int]:
    """The characters that stand for the bytes 0 to 255 in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + k): byte for k, byte in enumerate(other)}


class Side:
    """One tokenizer: ids of a text part that follows a blank, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(token) for token in tokens], np.int64)

    def ids(self, text: str) -> np.ndarray:
        """The token ids of a blank and the text."""
        return np.concatenate([np.array(self.encode(part), np.int64) for part in parts(text)])


def parts(text: str) -> Iterator[str]:
    """Cuts a long text at single blanks, which go: each part follows a blank, as the text does."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := BETWEEN.search(text, start + PART_CHARS)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


@functools.lru_cache(1)
def sides(files: Broadcast) -> tuple[Side, Side]:
    """Both tokenizers, kept for the worker's next tasks."""
    byte_level, piece_model = files.value
    a = tokenizers.Tokenizer.from_str(byte_level)
    a.encode_special_tokens = True
    a.no_padding()
    a.no_truncation()
    table = byte_characters()
    ranks = {bytes(table[c] for c in token): k for token, k in a.get_vocab(with_added_tokens=False).items()}
    quick = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    a_tokens = [b""] * a.get_vocab_size()
    for token, k in ranks.items():
        a_tokens[k] = token

    def encode_a(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        return quick.encode_ordinary(" " + text)

    b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    b_tokens = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
                for k in range(b.vocab_size())]
    return (Side(encode_a, a_tokens),
            Side(lambda text: b.encode(text, num_threads=1), b_tokens))


def tokens_of(texts: list[bytes], ids: list[np.ndarray], side: Side) -> tuple[pd.DataFrame, np.ndarray]:
    """The tokens with document, id, first byte and end, texts lying end to end; and which texts they spell."""
    counts = np.array([len(row) for row in ids])
    ids = np.concatenate(ids)
    sizes = side.sizes[ids]
    ends = np.append(0, np.cumsum(sizes))
    cuts = ends[np.append(0, np.cumsum(counts))]
    spelt = flat(side.tokens.take(pa.array(ids)))[0].tobytes()
    equal = np.array([spelt[a:b] == text for text, a, b in zip(texts, cuts.tolist(), cuts[1:].tolist())])
    starts = np.append(0, np.cumsum([len(text) for text in texts]))[:-1]
    document = np.repeat(np.arange(len(texts)), counts)
    ends = ends[1:] + (starts - cuts[:-1])[document]
    return pd.DataFrame({"document": document, "id": ids, "start": ends - sizes, "end": ends}), equal


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of overlapping tokens as columns ``document``, ``id_a`` and ``id_b``."""
    columns = ["document", "id_a", "id_b"]
    covering_b = pd.merge_asof(a, b, on="start", by="document", suffixes=("_a", "_b"))
    covering_a = pd.merge_asof(b, a.assign(first=a["start"]), on="start", by="document", suffixes=("_b", "_a"))
    # Tokens that start together were found from the first side already.
    return pd.concat([covering_b[columns], covering_a.loc[covering_a["first"] < covering_a["start"], columns]])


def in_lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def joined(tokens: pd.DataFrame, ends: np.ndarray) -> pa.Array:
    """The ids of each group, commas between them; groups end at the bytes ``ends``."""
    counts = np.diff(np.searchsorted(tokens["end"], ends, "right"), prepend=0)
    return pc.binary_join(in_lists(pa.array(tokens["id"]).cast(pa.string()), counts), ",")


def aligned(texts: list[str], sides: tuple[Side, Side]) -> dict[str, pa.Array]:
    """The alignment of each text, by field."""
    source = [(" " + text).encode() for text in texts]
    (a, a_spells), (b, b_spells) = [tokens_of(source, [side.ids(text) for text in texts], side) for side in sides]
    good = a_spells & b_spells
    a, b = a[good[a["document"]]], b[good[b["document"]]]

    def count(documents: np.ndarray) -> np.ndarray:
        return np.bincount(documents, minlength=len(texts))

    ends, at, _ = np.intersect1d(a["end"], b["end"], assume_unique=True, return_indices=True)
    n_groups = count(a["document"].to_numpy()[at])
    groups = pc.binary_join_element_wise(joined(a, ends), joined(b, ends), "|")
    links = overlaps(a, b)
    # One number for document and pair sorts and counts them at once.
    a_size, b_size = (len(side.sizes) for side in sides)
    keys, times = np.unique((links["document"].to_numpy() * a_size + links["id_a"]) * b_size + links["id_b"], return_counts=True)
    document, pair = np.divmod(keys, a_size * b_size)
    pairs = (pair // b_size << 32) + pair % b_size
    distinct = count(document)
    return {"n_a": pa.array(count(a["document"])), "n_b": pa.array(count(b["document"])), "n_groups": pa.array(n_groups),
            "n_links": pa.array(count(links["document"])), "groups": pc.binary_join(in_lists(groups, n_groups), ";"),
            "pairs": in_lists(pa.array(pairs), distinct), "times": in_lists(pa.array(times, pa.int32()), distinct)}


def align(docs: DataFrame, byte_level_path: str, piece_model_path: str, text: str = "text", name: str = "alignment") -> DataFrame:
    """Adds ``name``, a struct that aligns the tokens of a byte-level vocabulary (a) with those of a piece model (b).

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of each side, groups, and overlapping pairs of tokens;
    * ``groups``: the ids of all groups in order, as in ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``, ``times``: distinct overlapping pairs, ``a * 2**32 + b``, and how often each occurs;
    * ``block``: number of the document's block, for ``with_pair_counts``.

    The byte-level vocabulary must number its tokens in the order of their merges and split texts by
    ``byte_bpe.PATTERN``. Special strings inside texts are plain text. NULL and empty texts have no tokens, nor have texts
    that one of the sides doesn't spell back byte by byte. All rows and other columns stay as they are.
    """
    with open(byte_level_path, encoding="utf-8") as a_file, open(piece_model_path, "rb") as b_file:
        files = docs.sparkSession.sparkContext.broadcast((a_file.read(), b_file.read()))
    fields = [f"_{k}" for k in range(len(docs.columns))]
    own = docs.columns.index(text)

    def with_alignment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for low, high in pieces(batch[own], PIECE_BYTES):
                part = batch.slice(low, high - low)
                found = aligned([text or "" for text in part[own].to_pylist()], sides(files))
                found["block"] = pa.array([first + seen // BLOCK_BYTES] * len(part), pa.int64())
                seen += len(flat(part[own])[0])
                struct = pa.StructArray.from_arrays(list(found.values()), list(found))
                yield pa.RecordBatch.from_arrays([*part.columns, struct], [*fields, "alignment"])

    schema = ", ".join(f"{f} {x.dataType.simpleString()}" for f, x in zip(fields, docs.schema))
    return docs.toDF(*fields).mapInArrow(with_alignment, f"{schema}, alignment {ALIGNMENT}").toDF(*docs.columns, name)


def with_pair_counts(docs: DataFrame, alignment: str = "alignment", name: str = "counts") -> DataFrame:
    """Adds ``name``, what the number of documents that hold each pair says about a document's links.

    * ``n_best``: links whose pair is held by most documents among all pairs of its ``a`` token, ties included;
    * ``count_sum``: sum over the links of the number of documents that hold the pair.

    Every row counts as a document. All rows and other columns stay as they are.
    """
    names, fields = docs.columns, [f"_{k}" for k in range(len(docs.columns))]
    own = fields[names.index(alignment)]
    docs = stored(docs.toDF(*fields).withColumn("block", F.col(f"{own}.block")), "aligned_tokens")
    asked = docs.select(F.col("block").alias("asking"), F.explode(f"{own}.pairs").alias("pair")).groupBy("asking", "pair").count()
    counts = asked.groupBy("pair").agg(F.sum("count").alias("held")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("held").alias("most"))
    scored = counts.join(most, "a").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))
    answers = asked.select("asking", "pair").join(scored, "pair")

    def assemble(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = table[own].combine_chunks()
        counts = found.field("pairs").value_lengths().to_numpy()
        pairs, times = (found.field(x).flatten().to_numpy() for x in ("pairs", "times"))
        answers = answers.sort_by("pair")
        at = np.searchsorted(answers["pair"].to_numpy(), pairs)
        ends = np.cumsum(counts)
        sums = [np.append(0, np.cumsum(times * answers[x].to_numpy()[at])) for x in ("best", "held")]
        struct = pa.StructArray.from_arrays([pa.array(x[ends] - x[ends - counts], pa.int64()) for x in sums], ["n_best", "count_sum"])
        return pa.table([*(table[f] for f in fields), struct], [*fields, "counts"])

    schema = ", ".join(f"{f} {x.dataType.simpleString()}" for f, x in zip(fields, docs.schema))
    return (docs.groupBy("block").cogroup(answers.groupBy("asking"))
            .applyInArrow(assemble, f"{schema}, counts struct<n_best: bigint, count_sum: bigint>").toDF(*names, name))


def documents_token_alignment(spark: SparkSession, folder: str, tokenizers_folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every text of ``documents``.

    The files lie in ``tokenizers_folder``, by default the folder that TOKENIZER_DIR names.
    """
    files = tokenizers_folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = align(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    groups = F.col("alignment.groups")
    digest = F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = with_pair_counts(found.select("doc_id", F.col("alignment").withField("groups", digest).alias("alignment")))
    return found.select("doc_id", *(f"alignment.{x}" for x in ("n_a", "n_b", "n_groups", "n_links")), "counts.*",
                        F.col("alignment.groups").alias("groups_sha256"))
