import random
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.sharding import documents_shards, shards_by_tree


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_even_and_slots_have_no_gaps(documents, shards):
    rng = random.Random(shards)
    rows = [(i, "é" * rng.randrange(60), rng.choice(["de", "en", None]), f"s{rng.randrange(3)}") for i in range(3000)]
    rows += [(5000 + i, "one copied text", "en", "s1") for i in range(1500)] + [(9000, None), (None, "x"), (None, "x"), rows[0]]
    found = shards_by_tree(documents(rows).withColumnRenamed("n_chars", "node"), shards, dimensions=("lang", "source", "node")).collect()
    assert len(found) == len(rows)
    sizes, slots = {}, {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for r in found:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(shards))
    assert max(sizes.values()) - min(sizes.values()) < 150 * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_like_metadata_stays_together(documents):
    rows = [(i, "same size", ["aa", "zz"][i % 2], "s0") for i in range(400)]
    found = shards_by_tree(documents(rows), 2).select("shard", (F.col("doc_id") % 2).alias("lang")).distinct()
    assert found.count() == 2


def test_target_bytes_and_empty_table(documents):
    rows = [(i, "x" * 92) for i in range(100)]
    assert shards_by_tree(documents(rows), target_bytes=2600).select("shard").distinct().count() == 4
    assert shards_by_tree(documents([]), 3).count() == 0


def test_whole_table(spark, sf001):
    sizes = [r[1] for r in documents_shards(spark, sf001).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 24 and max(sizes) < 1.6 * sum(sizes) / 24
