import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import PATTERN, decoded, default_ranks_path, load_ranks
from ledgerloom.llm.training_order import documents_in_training_order, permuted, read_shards, write_in_order
from ledgerloom.session import work_dir


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1000, 4097])
def test_slots_are_a_permutation(size):
    slots = permuted(np.arange(size), size, 7)
    assert sorted(slots.tolist()) == list(range(size))
    assert size < 100 or (slots != permuted(np.arange(size), size, 8)).any() and (slots != np.arange(size)).mean() > 0.9


def test_shards_give_the_texts_back_in_slot_order(spark, documents):
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = ["", None, "é 😀 words\n\n", "long text " * 3000, *(f"text {i} \n" * (i % 7) for i in range(100))]
    source, path = work_dir(spark, "order_in"), work_dir(spark, "order_out")
    documents([*enumerate(texts), (None, "no id"), (3, texts[3])]).withColumnRenamed("lang", "slot_").repartition(3).write.parquet(source)
    placed = write_in_order(spark.read.parquet(source).select("*", "_metadata"), path, ranks, len(ranks), length=64, shard_rows=10)
    assert placed.columns == ["doc_id", "slot_", "source", "n_chars", "placed"]
    order = {r.placed.slot: r.doc_id for r in placed.collect()}
    assert sorted(order) == list(range(len(texts) + 2))
    held = read_shards(spark, path, len(ranks), 64).withColumn("text", decoded("ids", ranks)).where((F.col("place") < 10)).collect()
    found = {r.shard * 10 + r.place: bytes(r.text).decode() for r in held}
    for slot, doc_id in order.items():
        assert found[slot] == ("no id" if doc_id is None else texts[doc_id] or "")
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.startswith("part")]
    assert len(sizes) == 11 and all(size % 129 == 0 for size in sizes)


def test_columns_of_any_name_stay_and_large_texts_get_more_shards(spark, documents):
    ranks = {bytes([b]): b for b in range(256)}
    source, path = work_dir(spark, "order_in"), work_dir(spark, "order_out")
    rows = [(i, "x" * 1000, f"l{i}", f"s{i}") for i in range(40)]
    documents(rows).toDF("doc_id", "row", "slot", "shard", "file").write.parquet(source)
    placed = write_in_order(spark.read.parquet(source).select("*", "_metadata"), path, ranks, 256, text="row", length=64, shard_bytes=8000).collect()
    assert {(r.doc_id, r.slot, r.shard, r.file) for r in placed} == {(i, f"l{i}", f"s{i}", 1000) for i in range(40)}
    assert sorted((r.placed.shard, r.placed.place) for r in placed) == [(i, k) for i in range(5) for k in range(8)]
    held = read_shards(spark, path, 256, 64).where(F.size("ids") > 0).collect()
    assert sorted((r.shard, r.place, len(r.ids)) for r in held) == [(i, k, 1000) for i in range(5) for k in range(8)]


def test_empty_table(spark, documents):
    source, path = work_dir(spark, "order_in"), work_dir(spark, "order_out")
    documents([]).write.parquet(source)
    assert write_in_order(spark.read.parquet(source).select("*", "_metadata"), path, {b"a": 0}, 1).count() == 0
    assert read_shards(spark, path, 1).count() == 0


def test_whole_table_reads_back_with_every_token(spark, sf001):
    found = documents_in_training_order(spark, sf001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    encoder = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=load_ranks(default_ranks_path()), special_tokens={})
    assert sorted(r.slot for r in found) == list(range(len(texts)))
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(encoder.encode_ordinary(t)) for i, t in texts.items()}
