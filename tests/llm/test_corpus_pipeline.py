"""Steps of the corpus pipeline on repeated rows and rows without an id."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long"


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(90)) for name in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (3, text["b"]), (2, text["b"]), (None, text["b"]), (None, text["c"]), (None, text["d"]), (None, text["d"]), (4, None), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], COLUMNS).repartition(3)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    want = [(1, text["a"]), (2, text["b"]), (None, text["c"]), (None, text["d"]), (4, None), (5, None)]
    by_text = lambda pairs: sorted(pairs, key=str)
    assert by_text((r.doc_id, r.text) for r in kept.collect()) == by_text(want)
    cut = corpus_pipeline.remove_repeated_passages(spark, kept, "")
    assert by_text((r.doc_id, r.text or None) for r in cut.collect()) == by_text(want)
