"""Every job whose result plain SQL can state agrees with that SQL, on clean and odd tables."""

import pytest

from pseudolabel.plans import count_jobs, count_jobs_sql, feature_jobs, feature_jobs_sql, prep_jobs
from pseudolabel.sources import samples_sql, svm_lines_sql

from sqlcheck import assert_same, duck

CASES = [
    (prep_jobs.clean_samples, samples_sql.CLEAN_SAMPLES_SQL),
    (prep_jobs.sample_quarantine, samples_sql.SAMPLE_QUARANTINE_SQL),
    (prep_jobs.split_pools, samples_sql.SPLIT_POOLS_SQL),
    (prep_jobs.mix_pools, samples_sql.MIX_POOLS_SQL),
    (prep_jobs.label_index, samples_sql.LABEL_INDEX_SQL),
    (prep_jobs.label_state_counts, samples_sql.LABEL_STATE_COUNTS_SQL),
    (prep_jobs.label_coding_audit, samples_sql.LABEL_CODING_AUDIT_SQL),
    (prep_jobs.feature_long_table, samples_sql.FEATURE_LONG_TABLE_SQL),
    (prep_jobs.parse_svm_lines, svm_lines_sql.PARSE_SVM_LINES_SQL),
    (prep_jobs.svm_line_quarantine, svm_lines_sql.SVM_LINE_QUARANTINE_SQL),
    (feature_jobs.feature_view_check, feature_jobs_sql.FEATURE_VIEW_CHECK_SQL),
    (feature_jobs.view_range_slice, feature_jobs_sql.VIEW_RANGE_SLICE_SQL),
    (feature_jobs.view_list_slice, feature_jobs_sql.VIEW_LIST_SLICE_SQL),
    (feature_jobs.category_index, feature_jobs_sql.CATEGORY_INDEX_SQL),
    (feature_jobs.lineitem_category_codes, feature_jobs_sql.LINEITEM_CATEGORY_CODES_SQL),
    (feature_jobs.duplicate_vector_groups, feature_jobs_sql.DUPLICATE_VECTOR_GROUPS_SQL),
    (count_jobs.count_model_counts, count_jobs_sql.COUNT_MODEL_COUNTS_SQL),
    (count_jobs.count_scores, count_jobs_sql.COUNT_SCORES_SQL),
    (count_jobs.confidence_argmax, count_jobs_sql.CONFIDENCE_ARGMAX_SQL),
    (count_jobs.reliable_rows, count_jobs_sql.RELIABLE_ROWS_SQL),
    (count_jobs.kept_rows, count_jobs_sql.KEPT_ROWS_SQL),
    (count_jobs.uniform_scores, count_jobs_sql.UNIFORM_SCORES_SQL),
    (count_jobs.holdout_predictions_count, count_jobs_sql.HOLDOUT_PREDICTIONS_COUNT_SQL),
    (count_jobs.holdout_accuracy, count_jobs_sql.HOLDOUT_ACCURACY_SQL),
]
IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(sql, small_dir))


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(sql, odd_dir))
