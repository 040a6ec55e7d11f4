import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm.phrases import cut, likeness, sketches, with_phrase_fingerprint


def phrases_of(text, levels=1):
    names, offsets = np.frombuffer(text, np.uint8).astype(np.uint64), np.array([0, len(text)])
    for _ in range(levels):
        names, offsets = cut(names, offsets)
    return names.tolist()


def test_equal_passages_share_interior_phrases_at_any_offset():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 105, 4000, np.uint8).tobytes()
    for levels in (1, 2, 3):
        alone = phrases_of(passage, levels)
        inner = ",".join(map(str, alone[6:-6]))
        for ahead in (b"x", b"other words", passage[:777]):
            assert inner in ",".join(map(str, phrases_of(ahead + passage + b"end", levels)))
        assert len(alone) < 4000 / 2**levels


def test_texts_of_a_batch_do_not_touch():
    texts = ["abcabc", None, "", "a", "aaaa", "ab" * 5000, "é", "abcabc", "ü" * 70000, "a\0b"]
    together = sketches(pa.array(texts))
    for text, row in zip(texts, together):
        assert (sketches(pa.array([text]))[0] == row).all()
    assert (together[0] == together[7]).all() and not together[1].any() and not together[2].any()
    assert together[3].any() and sketches(pa.array([], pa.string())).shape == (0, 64)


def test_likeness_follows_the_shared_part(documents):
    rng = np.random.default_rng(4)
    text, other = ("".join(map(chr, rng.integers(97, 122, 20000))) for _ in range(2))
    docs = with_phrase_fingerprint(documents([(1, text), (2, text[:15000] + other[:5000]), (3, other), (4, None), (5, "")]))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    found = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness("a.fingerprint", "b.fingerprint")).collect()}
    assert found[1, 1] == found[4, 5] == 1 and found[1, 3] < 0.1 and found[1, 4] == 0
    assert 0.4 < found[1, 2] < 0.8
