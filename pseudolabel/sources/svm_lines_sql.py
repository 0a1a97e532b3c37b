"""Reference SQL (DuckDB dialect) for parsing libSVM lines.

Each constant states one job's result in plain SQL over the input tables registered
as views under their own names; tests compare them with ``pseudolabel.sources.svm_lines``.
"""

# Distinct non-empty lines, split into tokens, with the first reason each fails.
VALIDATED_LINES_CTE = r"""
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id) AS _rn FROM svm_lines
  ) WHERE _rn = 1
),
b AS (
  SELECT line_id, file_name, line_no,
    regexp_replace(regexp_replace(line, '(?s)#.*', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body
  FROM d
),
t AS (
  SELECT *, split_part(file_name, '/', 1) AS ds, regexp_split_to_array(body, '[ \t]+') AS tok
  FROM b WHERE body <> ''
),
j AS (
  SELECT t.*, x.num_features, x.classes, x.sentinel, x.dataset IS NOT NULL AS known,
    tok[1] AS head, tok[2:] AS pairs, TRY_CAST(tok[1] AS DOUBLE) AS lab
  FROM t LEFT JOIN datasets x ON x.dataset = t.ds
),
r AS (
  SELECT *,
    CASE
      WHEN NOT known THEN 'unknown_dataset'
      WHEN head IS NULL
        OR NOT regexp_full_match(head, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?[Nn][Aa][Nn]')
        OR NOT (isnan(lab) OR coalesce(lab = sentinel, false)
                OR list_contains(classes, CASE WHEN lab = 0 THEN 0.0 ELSE lab END)) THEN 'bad_label'
      WHEN len(list_filter(pairs, lambda p: NOT regexp_full_match(
             p, '[+-]?[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0 THEN 'bad_pair'
      WHEN len(list_filter(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS BIGINT) IS NULL
             OR TRY_CAST(split_part(p, ':', 1) AS BIGINT) < 1
             OR TRY_CAST(split_part(p, ':', 1) AS BIGINT) > num_features)) > 0 THEN 'index_out_of_range'
      WHEN len(list_distinct(list_transform(pairs, lambda p: CAST(split_part(p, ':', 1) AS BIGINT))))
           < len(pairs) THEN 'repeated_index'
    END AS reason
  FROM j
)
"""

# Parsed rows: label NULL for NaN or the sentinel, 0-based ascending indices, no zero values.
PARSE_SVM_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTE},
e AS (
  SELECT *, list_sort(list_filter(list_transform(pairs, lambda p: {{
      'i': CAST(split_part(p, ':', 1) AS INTEGER) - 1,
      'v': CAST(split_part(p, ':', 2) AS DOUBLE)}}), lambda x: x.v <> 0)) AS ent
  FROM r WHERE reason IS NULL
)
SELECT line_id, ds AS dataset, file_name, line_no,
  CASE WHEN isnan(lab) OR coalesce(lab = sentinel, false) THEN NULL
       WHEN lab = 0 THEN 0.0 ELSE lab END AS label,
  list_transform(ent, lambda x: x.i) AS feat_idx,
  list_transform(ent, lambda x: x.v) AS feat_val
FROM e
"""

# Lines that fail, with the first reason that applies.
SVM_LINE_QUARANTINE_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT line_id, file_name, line_no, reason FROM r WHERE reason IS NOT NULL
"""
