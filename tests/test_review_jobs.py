"""Work lists for people who label, compared with plain Python."""

import math
from collections import Counter, defaultdict

from pseudolabel.plans import count_jobs, review_jobs
from pseudolabel.plans.inputs import Inputs


def test_ranks_have_no_gaps_across_ranges(spark):
    rows = [(i, "a" if i % 3 else "b", float(i * 7 % 50)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, name string, score double").repartition(5)
    found = {row.id: row["rank"] for row in review_jobs.ranked_within(table, "name", ["score", "id"]).collect()}
    for name in "ab":
        ordered = sorted((score, i) for i, n, score in rows if n == name)
        assert [found[i] for _, i in ordered] == list(range(1, len(ordered) + 1))


def test_every_pooled_sample_is_in_one_request(spark, small_dir):
    requests = review_jobs.label_requests(spark, small_dir).collect()
    pooled = Counter(row.dataset for row in count_jobs.self_train_table(spark, small_dir).where("origin = 'pool'").collect())
    by_dataset = defaultdict(list)
    for row in requests:
        assert 1 >= row.confidence >= row.runner_up > 0 and row.confidence + row.runner_up <= 1 + 1e-9
        by_dataset[row.dataset].append(row)
    assert {name: sum(row.pool_rows for row in rows) for name, rows in by_dataset.items()} == dict(pooled)
    for rows in by_dataset.values():
        rows.sort(key=lambda row: row["rank"])
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        leads = [row.confidence - row.runner_up for row in rows]
        assert leads == sorted(leads)


def test_suspect_labels_are_those_the_other_folds_contradict(spark, small_dir):
    clean = Inputs(spark, small_dir).clean.select("dataset", "sample_id", "label", "labelled", "feat_idx", "feat_val").collect()
    values, given, expected = defaultdict(set), defaultdict(list), {}
    for row in clean:
        for index, value in zip(row.feat_idx, row.feat_val):
            values[row.dataset, index].add(value)
        if row.labelled:
            given[row.dataset].append(row)
    for dataset, rows in given.items():
        for fold in range(5):
            taught = [row for row in rows if row.sample_id % 5 != fold]
            sizes = Counter(row.label for row in taught)
            held = Counter((row.label, entry) for row in taught for entry in zip(row.feat_idx, row.feat_val))
            for row in rows if len(sizes) > 1 else []:
                if row.sample_id % 5 == fold:
                    score = {label: math.log(n / len(taught)) + sum(
                        math.log((held[label, entry] + 1) / (n + len(values[dataset, entry[0]]))) for entry in zip(row.feat_idx, row.feat_val)
                    ) for label, n in sizes.items()}
                    best = max(score, key=score.get)
                    confidence = 1 / sum(math.exp(s - score[best]) for s in score.values())
                    if confidence > 0.975 and best != row.label:
                        expected[row.sample_id] = (best, round(confidence, 6))
    found = {row.sample_id: (row.pred_label, round(row.confidence, 6)) for row in review_jobs.suspect_labels(spark, small_dir).collect()}
    assert found == expected and expected
