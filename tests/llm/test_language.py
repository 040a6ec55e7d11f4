import random

from pyspark.sql import functions as F

from ledgerloom.llm.language import documents_language, fit, identify, predict

SYLLABLES = {"aa": ["ba", "la", "ta", "no"], "bb": ["kri", "sto", "no", "ü"], "cc": ["ba", "kri", "wou", "é"]}


def test_held_out_documents_get_their_language(documents):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(4, 60))]
        rows.append((i, " ".join(words).upper() if i % 9 == 0 else " ".join(words), lang))
    rows += [(700, None, "aa"), (701, "", "aa"), (702, "12 ... !", "bb"), (None, "balata nono", None), (5, rows[5][1], None),
             (703, "kristo " * 100000, None)]
    docs = documents(rows).withColumnRenamed("source", "score")
    found = identify(docs).select("doc_id", "lang", "predicted.*").toDF("doc_id", "lang", "guess", "points").collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].guess for i in (700, 701, 702, 703, None)] == ["und", "und", "und", "bb", "aa"]
    right = [r.lang == r.guess for r in found if r.lang and (r.doc_id or 0) < 600]
    assert sum(right) > 0.97 * len(right)
    assert all(0 <= r.points <= 1 for r in found)


def test_without_labels_no_language_is_known(documents):
    docs = documents([(1, "some text"), (2, None)])
    assert {r[0] for r in docs.select(predict(docs, fit(docs))["lang"]).collect()} == {"und"}
    assert identify(documents([])).count() == 0


def test_accuracy_on_held_out_documents(spark, sf001):
    found = documents_language(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    share = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.95
