import random
import re

from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import SPAN, decontaminate, overlaps, passage_items


def plain_overlaps(docs, tests, least=10):
    """Every window pair compared by its equal words; a short passage is one window."""
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    found = set()
    for i, text in docs:
        for item, passage in tests:
            a, b = words(text), words(passage)
            span = min(SPAN, len(b))
            for p in range(len(a) - span + 1 if b else 0):
                for q in range(len(b) - span + 1):
                    same = [a[p + k] == b[q + k] for k in range(span)]
                    if (span - sum(same)) * SPAN <= span * (SPAN - least):
                        found.add((i, item))
    return found


def test_overlaps_match_comparing_all_windows(spark, documents):
    rng = random.Random(2)
    word = lambda: rng.choice("äbcdefgh") + str(rng.randrange(40))
    tests = [(k, " ".join(word() for _ in range(20))) for k in range(5)] + [(8, None), (9, "too short")]
    rows = []
    for i in range(60):
        passage = tests[i % 5][1].split()
        for _ in range(i // 10):
            passage[rng.randrange(20)] = "other"
        start = rng.randrange(6)
        rows.append((i, " ".join([word() for _ in range(rng.randrange(30))] + passage[start:] + [word()]).upper()))
    rows += [(None, tests[0][1]), (None, "clean words"), (70, None), (71, ""), (0, rows[0][1]), (72, tests[1][1].replace(" ", ", "))]
    docs = documents(rows).withColumnRenamed("lang", "seed").withColumnRenamed("source", "item")
    benchmark = spark.createDataFrame(tests, "item_id bigint, text string")
    found = overlaps(docs, benchmark).collect()
    expected = plain_overlaps(rows, tests)
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert 20 < len(expected) < 60
    assert all(r.windows >= 1 and r.first_word >= 0 for r in found)
    kept = sorted((r.doc_id, r.text or "") for r in decontaminate(docs, benchmark).collect() if r.doc_id is not None)
    assert kept == sorted((i, t or "") for i, t in rows if i is not None and i not in {d for d, _ in expected})
    assert decontaminate(docs, benchmark).where("doc_id is null").count() == 1
    assert overlaps(documents([]), benchmark).count() == 0
    assert decontaminate(docs, benchmark.limit(0)).count() == len(rows)


def test_any_two_exchanged_words_and_short_items_are_found(documents, spark):
    words = [f"w{k}" for k in range(SPAN)]
    rows = []
    for a in range(SPAN):
        for b in range(a):
            rows.append((len(rows), " ".join("other" if k in (a, b) else w for k, w in enumerate(words))))
    pairs = len(rows)
    short = ["one", "two words", "six words are in this item", "seven words of which one is different"]
    rows += [(pairs + k, f"before {text} after") for k, text in enumerate(short)]
    rows += [(100, "seven words of which none is different"), (101, "two other words"), (102, "six words are in that item"), (103, "...")]
    tests = [(0, " ".join(words)), *((k + 1, text) for k, text in enumerate(short)), (9, "!")]
    found = {(r.doc_id, r.item_id) for r in overlaps(documents(rows), spark.createDataFrame(tests, "item_id bigint, text string")).collect()}
    assert found == plain_overlaps(rows, tests)
    assert found >= {(i, 0) for i in range(pairs)} | {(pairs + k, k + 1) for k in range(len(short))} | {(100, 4)}


def test_items_that_share_a_passage_are_all_reachable(documents, spark):
    shared = " ".join(f"w{k}" for k in range(SPAN + 3))
    tests = [(1, f"{shared} one end"), (2, f"another start {shared}"), (3, shared.replace("w7", "other")), (4, "short item"), (5, "Short item!")]
    rows = [(1, shared), (2, f"{shared} a short item"), (3, "clean words"), (4, shared.replace("w7", "other"))]
    benchmark = spark.createDataFrame(tests, "item_id bigint, text string")
    found = overlaps(documents(rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 3), (2, 1), (2, 3), (2, 4), (4, 1), (4, 3)}
    reached = found.select("doc_id", F.explode("passages").alias("passage")).join(passage_items(benchmark), "passage")
    assert {(r.doc_id, r.item_id) for r in reached.collect()} == plain_overlaps(rows, tests)
