"""Properties of labelling jobs whose result plain SQL does not state."""

import pandas as pd

from pseudolabel.plans import count_jobs, forest_jobs, variant_jobs


def test_fallback_without_pool_is_supervised(spark, small_dir):
    out = variant_jobs.supervised_fallback(spark, small_dir).toPandas()
    holdout = pd.read_parquet(f"{small_dir}/holdout.parquet")
    assert set(out["dataset"]) == set(holdout["dataset"])
    assert (out["rounds"] == 0).all() and (out["added"] == 0).all()
    sizes = holdout.drop_duplicates("sample_id").groupby("dataset").size()
    for row in out.itertuples():
        assert row.labelled == sizes[row.dataset]
        assert 0.0 <= row.train_accuracy <= 1.0


def test_resumed_run_equals_plain_run(spark, small_dir):
    plain = count_jobs.self_train_table(spark, small_dir).toPandas()
    first = variant_jobs.resume_self_training(spark, small_dir).toPandas()
    # the second call finds every round committed and only reads the written state
    again = variant_jobs.resume_self_training(spark, small_dir).toPandas()
    key = ["sample_id"]
    for other in (first, again):
        a = plain.sort_values(key).reset_index(drop=True)
        b = other[plain.columns].sort_values(key).reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_index_labels_mark_only_pseudo_rows(spark, small_dir):
    out = variant_jobs.self_train_index_labels(spark, small_dir).toPandas()
    given = out[out["origin"] == "given"]
    assert not given["mismatch"].any()
    assert (given["label"] == given["decoded"]).all()
    pseudo = out[out["origin"] == "pseudo"]
    assert (pseudo["mismatch"] == (pseudo["label"] != pseudo["decoded"])).all()
    assert out["sample_id"].is_unique


def test_feature_removal_starts_from_the_whole_pool(spark, small_dir):
    hist = variant_jobs.self_train_remove_by_features(spark, small_dir).toPandas()
    start = hist[hist["round"] == 0]
    plain = count_jobs.self_train_history(spark, small_dir).toPandas()
    plain_start = plain[plain["round"] == 0].set_index("dataset")
    for row in start.itertuples():
        assert row.pool == plain_start.loc[row.dataset, "pool"]
        assert row.labelled == plain_start.loc[row.dataset, "labelled"]
    # the labelled set only grows, by exactly what each round adds
    for _, g in hist.sort_values("round").groupby("dataset"):
        assert (g["labelled"].diff().dropna() == g["added"].iloc[1:].values).all()


def test_forest_scores_every_pool_row_once(spark, small_dir):
    out = forest_jobs.rf_pool_scores(spark, small_dir).toPandas()
    assert out["sample_id"].is_unique
    classes = pd.read_parquet(f"{small_dir}/datasets.parquet").set_index("dataset")["classes"]
    for ds, g in out.groupby("dataset"):
        k = len(classes[ds])
        assert (g["confidence"] <= 1.0 + 1e-12).all()
        assert (g["confidence"] >= 1.0 / k - 1e-12).all()
        assert set(g["pred_label"]) <= set(classes[ds])
