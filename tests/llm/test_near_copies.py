"""The near-copy stage on rows whose ids repeat or are missing. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, small):
    text = {k: " ".join(f"{k}{i}" for i in range(20)) for k in "abcde"}
    rows = [(1, text["a"]), (None, text["a"]), (None, text["b"]),  # only the first row without an id is a copy
            (2, text["c"]), (3, text["c"]), (3, text["d"]),  # id 3 stands on a copy and on a text of its own
            (4, text["e"]), (4, text["e"]), (5, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    marked = table.selectExpr("*", "doc_id row_key", "'x' row_key_0")
    assert corpus_pipeline.drop_near_copies(spark, marked, small).where("row_key_0 = 'x' and row_key <=> doc_id").count() == 7
    kept = corpus_pipeline.drop_near_copies(spark, table, small)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text["a"]), (None, text["b"]), (2, text["c"]), (3, text["d"]), (4, text["e"]), (5, None), (5, "")], key=str)
