from collections import Counter

from corpus_pipeline import drop_contaminated, drop_near_copies

A, B, C = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")


def _left(frame):
    return Counter((row.doc_id, row.text) for row in frame.collect())


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, A), (1, B), (2, A), (2, C), (2, C), (None, A), (None, B)], "doc_id long, text string")
    assert _left(drop_near_copies(spark, docs, "")) == Counter([(1, A), (1, B), (2, C)])
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert _left(drop_contaminated(spark, docs, str(tmp_path))) == Counter([(1, B), (2, C), (2, C), (None, B)])
