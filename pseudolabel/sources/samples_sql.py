"""Reference SQL (DuckDB dialect) for the sample preparation jobs.

Each constant states one job's result in plain SQL over the input tables registered
as views under their own names; tests run them in DuckDB and compare with the Spark
jobs of ``pseudolabel.sources.samples``.
"""

# Distinct samples with their validation reason (NULL when clean).
VALIDATED_CTE = """
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id) AS _rn FROM samples
  ) WHERE _rn = 1
),
j AS (
  SELECT s.*, d.classes, d.sentinel, d.dataset IS NOT NULL AS known
  FROM s LEFT JOIN datasets d ON s.dataset = d.dataset
),
v AS (
  SELECT *,
    CASE
      WHEN NOT known THEN 'unknown_dataset'
      WHEN feat_idx IS NULL OR feat_val IS NULL THEN 'null_vector'
      WHEN len(feat_idx) <> len(feat_val) THEN 'length_mismatch'
      WHEN len(list_filter(feat_idx, lambda i: i < 0 OR i >= num_features)) > 0 THEN 'index_out_of_range'
      WHEN len(list_distinct(feat_idx)) <> len(feat_idx) THEN 'repeated_index'
      WHEN label IS NOT NULL AND NOT isnan(label)
           AND NOT coalesce(label = sentinel, false)
           AND NOT list_contains(classes, CASE WHEN label = 0 THEN 0.0 ELSE label END) THEN 'bad_label'
    END AS reason
  FROM j
)"""

# Clean rows: canonical vectors (sorted, no zeros) and labels (NULL when unlabelled).
CLEAN_CTE = (
    VALIDATED_CTE
    + """,
ok AS (SELECT * FROM v WHERE reason IS NULL),
ent AS (
  SELECT sample_id, unnest(feat_idx) AS i, unnest(feat_val) AS x FROM ok
),
vec AS (
  SELECT sample_id, list(i ORDER BY i) AS feat_idx, list(x ORDER BY i) AS feat_val
  FROM ent WHERE x <> 0 GROUP BY sample_id
),
clean AS (
  SELECT ok.sample_id, ok.dataset, ok.source,
    CASE WHEN ok.label IS NULL OR isnan(ok.label) OR coalesce(ok.label = ok.sentinel, false) THEN NULL
         WHEN ok.label = 0 THEN 0.0 ELSE ok.label END AS label,
    coalesce(vec.feat_idx, []::INT[]) AS feat_idx,
    coalesce(vec.feat_val, []::DOUBLE[]) AS feat_val,
    ok.num_features, ok.created_at, ok.loaded_at
  FROM ok LEFT JOIN vec ON ok.sample_id = vec.sample_id
)"""
)

CLEAN_SAMPLES_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT sample_id, dataset, source, label, label IS NOT NULL AS labelled, feat_idx, feat_val,
       num_features, created_at, loaded_at
FROM clean"""
)

SAMPLE_QUARANTINE_SQL = (
    "WITH " + VALIDATED_CTE + "\nSELECT sample_id, dataset, reason FROM v WHERE reason IS NOT NULL"
)

SPLIT_POOLS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT sample_id, dataset, CASE WHEN label IS NULL THEN 'pool' ELSE 'labelled' END AS role, label
FROM clean"""
)

LABEL_STATE_COUNTS_SQL = (
    "WITH " + CLEAN_CTE + "\nSELECT dataset, label, count(*) AS rows FROM clean GROUP BY dataset, label"
)

LABEL_INDEX_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT dataset, label,
  CAST(row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, label) - 1 AS INT) AS label_index,
  count(*) AS rows
FROM clean WHERE label IS NOT NULL GROUP BY dataset, label"""
)

LABEL_CODING_AUDIT_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT sample_id, dataset, label, row_number() OVER (PARTITION BY sample_id) AS _rn FROM samples
  ) WHERE _rn = 1
)
SELECT s.dataset,
  CASE
    WHEN d.dataset IS NULL THEN 'other'
    WHEN s.label IS NULL THEN 'null'
    WHEN isnan(s.label) THEN 'nan'
    WHEN CAST(s.label AS VARCHAR) = '-0.0' THEN 'negative_zero'
    WHEN coalesce(s.label = d.sentinel, false) THEN 'sentinel'
    WHEN list_contains(d.classes, s.label) AND s.label < 0 THEN 'negative_class'
    WHEN list_contains(d.classes, s.label) THEN 'class'
    ELSE 'other'
  END AS kind,
  count(*) AS rows
FROM s LEFT JOIN datasets d ON s.dataset = d.dataset
GROUP BY ALL"""

FEATURE_LONG_TABLE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT sample_id, dataset, unnest(feat_idx) AS feat_index, unnest(feat_val) AS value FROM clean"""
)

MIX_POOLS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT sample_id, dataset, label, true AS is_labelled, feat_idx, feat_val FROM holdout
UNION ALL
SELECT c.sample_id, c.dataset, d.sentinel AS label, false AS is_labelled, c.feat_idx, c.feat_val
FROM clean c JOIN datasets d ON c.dataset = d.dataset
WHERE c.label IS NULL"""
)
