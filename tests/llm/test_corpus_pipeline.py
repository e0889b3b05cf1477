import corpus_pipeline


def test_one_row_of_each_group_stays(spark, documents):
    base = " ".join(f"word{k % 37}x{k}" for k in range(400))
    other = " ".join(f"term{k % 41}y{k}" for k in range(400))
    rows = [(4, base), (2, base), (2, base), (None, base), (7, other), (7, other), (7, "a third text"),
            (None, "only without id"), (None, "only without id"), (None, "another without id")]
    kept = corpus_pipeline.distinct_documents(spark, documents(rows), "")
    assert kept.columns == documents([]).columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        {(2, base), (7, other), (7, "a third text"), (None, "only without id"),
         (None, "another without id")}, key=str)


def test_documents_stay_when_no_language_is_labelled(spark, documents):
    rows = [(1, "plain words"), (2, "\u0434\u0430"), (3, "12 + 3 = 15"), (4, ""), (5, None), (6, "\u4e2d")]
    kept = corpus_pipeline.known_language(spark, documents(rows), "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [
        (k, text, None) for k, text in rows if k in (1, 2, 6)]
