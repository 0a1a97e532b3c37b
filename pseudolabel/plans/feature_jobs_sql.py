"""Reference SQL (DuckDB dialect) for the feature jobs of ``feature_jobs``."""

from pseudolabel.sources.samples_sql import CLEAN_CTE

_VIEW_CHECK_CTE = """
vc AS (
  SELECT v.view_id, v.dataset, v.range_from, v.range_to, v.indices, d.num_features AS n,
    d.dataset IS NOT NULL AS known,
    CASE WHEN v.range_from IS NOT NULL AND v.range_to IS NOT NULL AND v.indices IS NULL THEN 'range'
         WHEN v.indices IS NOT NULL AND v.range_from IS NULL AND v.range_to IS NULL THEN 'list'
         ELSE 'none' END AS kind
  FROM feature_views v LEFT JOIN datasets d ON v.dataset = d.dataset
),
vr AS (
  SELECT *,
    CASE WHEN NOT known THEN 'unknown_dataset'
         WHEN kind = 'none' THEN 'no_definition'
         WHEN (kind = 'range' AND range_to <= range_from) OR (kind = 'list' AND len(indices) = 0) THEN 'empty'
         WHEN (kind = 'range' AND (range_from < 0 OR range_to > n))
           OR (kind = 'list' AND len(list_filter(indices, lambda i: i < 0 OR i >= n)) > 0) THEN 'out_of_range'
    END AS reason
  FROM vc
)"""

FEATURE_VIEW_CHECK_SQL = (
    "WITH "
    + _VIEW_CHECK_CTE
    + """
SELECT view_id, dataset, kind,
  CASE WHEN reason IS NULL THEN CAST(CASE WHEN kind = 'range' THEN range_to - range_from ELSE len(indices) END AS INT) END AS size,
  CASE WHEN kind = 'list' THEN len(list_distinct(indices)) <> len(indices) ELSE false END AS repeats,
  reason IS NULL AS valid, reason
FROM vr"""
)

VIEW_RANGE_SLICE_SQL = (
    "WITH "
    + CLEAN_CTE
    + ","
    + _VIEW_CHECK_CTE
    + """,
fe AS (SELECT dataset, sample_id, unnest(feat_idx) AS i, unnest(feat_val) AS x FROM clean)
SELECT fe.sample_id, vr.view_id, CAST(fe.i - vr.range_from AS INT) AS pos, fe.x AS value
FROM fe JOIN vr ON vr.dataset = fe.dataset AND vr.reason IS NULL AND vr.kind = 'range'
WHERE fe.i >= vr.range_from AND fe.i < vr.range_to"""
)

VIEW_LIST_SLICE_SQL = (
    "WITH "
    + CLEAN_CTE
    + ","
    + _VIEW_CHECK_CTE
    + """,
fe AS (SELECT dataset, sample_id, unnest(feat_idx) AS i, unnest(feat_val) AS x FROM clean),
pos AS (
  SELECT view_id, dataset, CAST(generate_subscripts(indices, 1) - 1 AS INT) AS pos, unnest(indices) AS i
  FROM vr WHERE reason IS NULL AND kind = 'list'
)
SELECT fe.sample_id, pos.view_id, pos.pos, fe.x AS value
FROM fe JOIN pos ON pos.dataset = fe.dataset AND pos.i = fe.i"""
)


def _category_sql(m: int) -> str:
    return (
        "WITH "
        + CLEAN_CTE
        + f""",
rows AS (SELECT dataset, count(*) AS r FROM clean GROUP BY dataset),
feats AS (
  SELECT d.dataset, CAST(unnest(range(d.num_features)) AS INT) AS feat_index
  FROM datasets d JOIN rows USING (dataset)
),
fe AS (SELECT dataset, unnest(feat_idx) AS feat_index, unnest(feat_val) AS value FROM clean),
held AS (SELECT dataset, feat_index, count(*) AS h FROM fe GROUP BY ALL),
vals AS (
  SELECT DISTINCT dataset, feat_index, value FROM fe
  UNION
  SELECT f.dataset, f.feat_index, 0.0 AS value
  FROM feats f JOIN rows USING (dataset) LEFT JOIN held h USING (dataset, feat_index)
  WHERE coalesce(h.h, 0) < rows.r
),
small AS (SELECT dataset, feat_index FROM vals GROUP BY ALL HAVING count(*) <= {m})
SELECT v.dataset, v.feat_index, v.value,
  CAST(row_number() OVER (PARTITION BY v.dataset, v.feat_index ORDER BY (v.value <> 0)::INT, v.value) - 1 AS INT) AS code
FROM vals v JOIN small USING (dataset, feat_index)"""
    )


CATEGORY_INDEX_SQL = _category_sql(5)

LINEITEM_CATEGORY_CODES_SQL = """
WITH vals AS (
  SELECT DISTINCT 'l_linenumber' AS feature, CAST(l_linenumber AS DOUBLE) AS value FROM lineitem WHERE l_linenumber IS NOT NULL
  UNION SELECT DISTINCT 'l_discount', CAST(l_discount AS DOUBLE) FROM lineitem WHERE l_discount IS NOT NULL
  UNION SELECT DISTINCT 'l_tax', CAST(l_tax AS DOUBLE) FROM lineitem WHERE l_tax IS NOT NULL
),
small AS (SELECT feature FROM vals GROUP BY feature HAVING count(*) <= 10)
SELECT feature, value,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY (value <> 0)::INT, value) - 1 AS INT) AS code
FROM vals JOIN small USING (feature)"""

DUPLICATE_VECTOR_GROUPS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """,
g AS (
  SELECT dataset, feat_idx, feat_val, count(*) AS group_size, count(label) AS labelled_rows,
    CAST(count(DISTINCT label) AS INT) AS distinct_labels
  FROM clean GROUP BY dataset, feat_idx, feat_val HAVING count(*) >= 2
)
SELECT c.sample_id, c.dataset, g.group_size, g.labelled_rows, g.distinct_labels
FROM clean c JOIN g ON c.dataset = g.dataset AND c.feat_idx = g.feat_idx AND c.feat_val = g.feat_val"""
)
