"""Token counts of whole texts under a piece vocabulary, without making token ids.

A word starts as its characters. The adjacent pair whose joined piece ranks first is merged until no
pair forms a piece: a heap holds the pairs, a linked list the symbols. The count is what is left, a
character that the vocabulary lacks counting as its bytes. Words are counted one by one, as no piece
goes on past the white space after a word; a worker remembers the counts of words it has met.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands for a blank in pieces.
BLANK = "▁"
#: Words remembered by a worker, and the longest of them, which bound its memory.
KNOWN_WORDS = 1 << 19
KNOWN_CHARS = 40
#: Tokens that fit into the context of the model to be trained.
CONTEXT_TOKENS = 4096


def read_pieces(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """The pieces that merging can form with their ranks; the lowest rank merges first."""
    ids = range(model.vocab_size())
    return {model.id_to_piece(i): -model.get_score(i) for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def symbols_left(word: str, ranks: dict[str, float]) -> int:
    """Number of symbols of ``word`` once no adjacent pair can be merged."""
    size = len(word)
    # The symbol that starts at k ends at ends[k], where the next one starts; 0 marks a merged one.
    ends = list(range(1, size + 1))
    before = list(range(-1, size))
    pairs = [(rank, k, k + 2) for k in range(size - 1) if (rank := ranks.get(word[k:k + 2])) is not None]
    heapify(pairs)
    merges = 0
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue  # one of the two has been merged with another symbol
        ends[start], ends[middle], before[end] = end, 0, start
        merges += 1
        for first, last in ((before[start], end), (start, ends[end] if end < size else -1)):
            if first >= 0 and last >= 0 and (rank := ranks.get(word[first:last])) is not None:
                heappush(pairs, (rank, first, last))
    spelt = sum(len(c.encode()) - 1 for k, c in enumerate(word) if c not in ranks and ends[k] == k + 1)
    return size - merges + spelt


def word_pattern(ranks: dict[str, float]) -> str:
    """What texts can be cut into without cutting a piece: words, and ASCII characters that join no others."""
    longer = [piece for piece in ranks if len(piece) > 1]
    if any(BLANK in piece.lstrip(BLANK) for piece in longer):
        return ".+"
    alone = re.escape("".join(map(chr, range(128))).translate(dict.fromkeys(map(ord, set("".join(longer))))))
    return f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+|[{alone}]+" if alone else f"{BLANK}*[^{BLANK}]+|{BLANK}+"


@functools.lru_cache(1)
def counter(model: Broadcast) -> Callable[[str | None], int]:
    """Counts the tokens of a text; kept for the worker's next tasks."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    ranks = read_pieces(pieces)
    words = re.compile(word_pattern(ranks), re.DOTALL)

    @functools.lru_cache(KNOWN_WORDS)
    def known(word: str) -> int:
        return symbols_left(word, ranks)

    def count(text: str | None) -> int:
        found = (match[0] for match in words.finditer(pieces.normalize(text or "")))
        return sum(known(word) if len(word) <= KNOWN_CHARS else symbols_left(word, ranks) for word in found)

    return count


def default_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def n_tokens(text: str | Column, spark: SparkSession, model_path: str | None = None) -> Column:
    """Number of tokens of each whole text as ``bigint``; NULL and empty texts have none.

    Equals the number of ids that the model's own library gives without begin and end marks.
    Special strings inside a text are plain text. The model must merge pairs and spell unknown
    characters in bytes, and have no symbols that users defined.
    """
    with open(model_path or default_model_path(), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counted = counter(model)
        return pa.array([counted(text.as_py()) for text in texts], pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, text: str = "text", model_path: str | None = None,
                      limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit``, replacing columns of these names.

    Rows, repeated ones included, stay as they are.
    """
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"),
        "n_tokens": n_tokens(text, docs.sparkSession, model_path),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def documents_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every text in ``documents``, and whether it exceeds a model's context.

    The model defaults to the piece model in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, model_path=model_path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
