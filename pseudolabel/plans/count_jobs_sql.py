"""Reference SQL (DuckDB dialect) for the count-learner jobs of ``count_jobs``.

Scores are computed in plain doubles here; the Spark jobs sum fixed-point terms, so
tests compare scores and confidences with a tolerance and labels exactly.
"""

from pseudolabel.sources.samples_sql import CLEAN_CTE

# Labelled and pool rows, dictionary, eligible datasets, entries.
_BASE = (
    CLEAN_CTE
    + """,
dict AS (
  SELECT dataset, label, count(*) AS n,
    row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, label) - 1 AS label_index
  FROM clean WHERE label IS NOT NULL GROUP BY dataset, label
),
elig AS (SELECT dataset FROM dict GROUP BY dataset HAVING count(*) >= 2),
L AS (SELECT c.* FROM clean c JOIN elig USING (dataset) WHERE c.label IS NOT NULL),
P AS (SELECT c.* FROM clean c JOIN elig USING (dataset) WHERE c.label IS NULL),
tot AS (SELECT dataset, sum(n) AS total FROM dict GROUP BY dataset),
lent AS (SELECT dataset, label, unnest(feat_idx) AS i, unnest(feat_val) AS x FROM L),
m AS (SELECT dataset, label, i, x, count(*) AS m FROM lent GROUP BY ALL)"""
)


def _scores_cte(scored: str, scope: str) -> str:
    """CTE ``sc(dataset, sample_id, label, label_index, score)`` for rows ``scored``."""
    return f""",
scope_ent AS (SELECT dataset, unnest(feat_idx) AS i, unnest(feat_val) AS x FROM ({scope})),
K AS (SELECT dataset, i, count(DISTINCT x) AS k FROM scope_ent GROUP BY ALL),
R AS ({scored}),
rent AS (SELECT dataset, sample_id, unnest(feat_idx) AS i, unnest(feat_val) AS x FROM R),
terms AS (
  SELECT rent.dataset, rent.sample_id, d.label,
    ln((coalesce(m.m, 0) + 1) / (d.n + coalesce(K.k, 1))) AS t
  FROM rent JOIN dict d ON d.dataset = rent.dataset
  LEFT JOIN K ON K.dataset = rent.dataset AND K.i = rent.i
  LEFT JOIN m ON m.dataset = rent.dataset AND m.label = d.label AND m.i = rent.i AND m.x = rent.x
),
tsum AS (SELECT dataset, sample_id, label, sum(t) AS t FROM terms GROUP BY ALL),
sc AS (
  SELECT R.dataset, R.sample_id, d.label, d.label_index,
    ln(d.n / tot.total) + coalesce(tsum.t, 0) AS score
  FROM R JOIN dict d ON d.dataset = R.dataset JOIN tot ON tot.dataset = R.dataset
  LEFT JOIN tsum ON tsum.dataset = R.dataset AND tsum.sample_id = R.sample_id AND tsum.label = d.label
),
best AS (
  SELECT dataset, sample_id, max(score) AS best FROM sc GROUP BY ALL
),
pred AS (
  SELECT sc.dataset, sc.sample_id,
    first(sc.label ORDER BY sc.score DESC, sc.label_index) AS pred_label,
    first(sc.label_index ORDER BY sc.score DESC, sc.label_index) AS pred_index,
    1 / sum(exp(sc.score - b.best)) AS confidence
  FROM sc JOIN best b ON b.dataset = sc.dataset AND b.sample_id = sc.sample_id
  GROUP BY ALL
)"""


_POOL_SCORES = _BASE + _scores_cte(
    "SELECT dataset, sample_id, feat_idx, feat_val FROM P",
    "SELECT dataset, feat_idx, feat_val FROM L UNION ALL SELECT dataset, feat_idx, feat_val FROM P",
)

COUNT_SCORES_SQL = "WITH " + _POOL_SCORES + "\nSELECT sample_id, dataset, label, score FROM sc"

CONFIDENCE_ARGMAX_SQL = (
    "WITH " + _POOL_SCORES + "\nSELECT sample_id, dataset, pred_label, pred_index, confidence FROM pred"
)

RELIABLE_ROWS_SQL = (
    "WITH "
    + _POOL_SCORES
    + "\nSELECT sample_id, dataset, pred_label AS pseudo_label, confidence FROM pred WHERE confidence > 0.975"
)

KEPT_ROWS_SQL = (
    "WITH " + _POOL_SCORES + "\nSELECT sample_id, dataset, confidence FROM pred WHERE confidence <= 0.975"
)

COUNT_MODEL_COUNTS_SQL = (
    "WITH "
    + _BASE
    + """
SELECT dataset, label, NULL::INT AS feat_index, NULL::DOUBLE AS value, n AS rows FROM dict
UNION ALL
SELECT dataset, label, i AS feat_index, x AS value, m AS rows FROM m"""
)

UNIFORM_SCORES_SQL = (
    "WITH "
    + _BASE
    + """
SELECT P.sample_id, P.dataset, d.label AS pred_label, 1.0 / k.k AS confidence, 1.0 / k.k > 0.975 AS reliable
FROM P JOIN dict d ON d.dataset = P.dataset AND d.label_index = 0
JOIN (SELECT dataset, count(*) AS k FROM dict GROUP BY dataset) k ON k.dataset = P.dataset"""
)

_HOLDOUT_SCORES = _BASE + _scores_cte(
    "SELECT h.dataset, h.sample_id, h.feat_idx, h.feat_val FROM holdout h JOIN elig USING (dataset)",
    "SELECT dataset, feat_idx, feat_val FROM clean UNION ALL SELECT dataset, feat_idx, feat_val FROM holdout",
)

HOLDOUT_PREDICTIONS_COUNT_SQL = (
    "WITH "
    + _HOLDOUT_SCORES
    + """
SELECT h.sample_id, h.dataset, h.label, pred.pred_label, pred.confidence,
  pred.pred_label = h.label AS correct
FROM pred JOIN holdout h ON h.sample_id = pred.sample_id AND h.dataset = pred.dataset"""
)

HOLDOUT_ACCURACY_SQL = (
    "WITH "
    + _HOLDOUT_SCORES
    + """,
g AS (
  SELECT h.dataset, pred.pred_label = h.label AS correct
  FROM pred JOIN holdout h ON h.sample_id = pred.sample_id AND h.dataset = pred.dataset
)
SELECT dataset, count(*) AS rows, sum(correct::BIGINT) AS correct,
  sum(correct::BIGINT) / count(*) AS accuracy, 1 - sum(correct::BIGINT) / count(*) AS test_error
FROM g GROUP BY dataset"""
)
