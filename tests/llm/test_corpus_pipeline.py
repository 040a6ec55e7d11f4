from corpus_pipeline import in_a_language


def test_documents_with_letters_stay_without_any_label(spark, documents):
    docs = documents([(1, "some text"), (2, None), (3, "12 ... !"), (4, "ещё текст")])
    kept = in_a_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_only_documents_without_a_letter_go_when_some_have_labels(spark, documents):
    docs = documents([*((i, "some text", "en") for i in range(20)), (30, "other words"), (31, None), (32, "12 ... !")])
    assert {r.doc_id for r in in_a_language(spark, docs, "").collect()} == {*range(20), 30}
