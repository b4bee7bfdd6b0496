"""DuckDB statements of the model inputs and rule-based metrics, used to test the Spark plans.

They restate the exact split (seeded MD5 rank within class against largest-remainder quotas),
the stratified folds, the date cut, the wind rule's accuracy, confusion counts and ROC AUC, and
the exact nearest neighbour.
"""

from __future__ import annotations

from dustcast.functions.labels import FEATURES, TARGET_SQL
from dustcast.plans.training import training_sql

_FEATS = ", ".join(FEATURES)
_NOT_NULL = " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)

_DATASET_BODY = f"""
SELECT * FROM (
  WITH lab AS (SELECT sample_id, fecha, {_FEATS}, {TARGET_SQL} AS target FROM training WHERE {_NOT_NULL}),
  sizes AS (SELECT target, count(*) AS n FROM lab GROUP BY target),
  base AS (SELECT target, n, (3 * n) // 10 AS b, (3 * n) % 10 AS rem FROM sizes),
  quota AS (
    SELECT target, b + CASE WHEN row_number() OVER (ORDER BY rem DESC, n DESC, target)
                     <= (SELECT (3 * sum(n) + 9) // 10 FROM sizes) - (SELECT sum(b) FROM base) THEN 1 ELSE 0 END AS q
    FROM base),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY md5('42:' || CAST(sample_id AS VARCHAR)), sample_id) AS r
             FROM lab)
  SELECT sample_id, {_FEATS}, target, CASE WHEN r <= q THEN 'test' ELSE 'train' END AS split
  FROM ranked JOIN quota USING (target))
"""

PREPARE_DATASET_SQL = training_sql(_DATASET_BODY)

POSITIVE_RATE_BY_SPLIT_SQL = training_sql(
    f"SELECT split, count(*) AS n, CAST(sum(target) AS BIGINT) AS positives, sum(target) / count(*) AS rate "
    f"FROM ({_DATASET_BODY}) GROUP BY split")

ACCURACY_SQL = training_sql(
    f"SELECT split, count(*) AS n, avg(CASE WHEN (CASE WHEN wind_speed_avg >= 12 THEN 1 ELSE 0 END) = target "
    f"THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({_DATASET_BODY}) GROUP BY split")

STRATIFIED_FOLDS_SQL = training_sql(f"""
SELECT sample_id, target, CAST(CASE WHEN r <= big * (base + 1) THEN (r - 1) // (base + 1) + 1
       ELSE big + (r - big * (base + 1) - 1) // greatest(base, 1) + 1 END AS INTEGER) AS fold
FROM (
  SELECT sample_id, target,
         row_number() OVER (PARTITION BY target ORDER BY md5('42-folds:' || CAST(sample_id AS VARCHAR)), sample_id) AS r,
         count(*) OVER (PARTITION BY target) // 10 AS base,
         count(*) OVER (PARTITION BY target) % 10 AS big
  FROM ({_DATASET_BODY}) WHERE split = 'train')
""")

_CUT = f"""
SELECT sample_id, {_FEATS}, {TARGET_SQL} AS target,
       CASE WHEN fecha < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split
FROM training WHERE {_NOT_NULL}
"""

CONFUSION_MATRIX_SQL = training_sql(f"""
SELECT g.target, g.prediction, count(c.sample_id) AS n
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(target, prediction)) g
LEFT JOIN (SELECT sample_id, target, CASE WHEN wind_speed_avg >= 12 THEN 1 ELSE 0 END AS prediction
           FROM ({_CUT}) WHERE split = 'test') c USING (target, prediction)
GROUP BY ALL
""")

ROC_AUC_SQL = training_sql(f"""
SELECT * FROM (WITH t AS (SELECT target, CAST(wind_speed_avg AS DOUBLE) AS s FROM ({_CUT}) WHERE split = 'test'),
p AS (SELECT s FROM t WHERE target = 1), q AS (SELECT s FROM t WHERE target = 0)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM q) > 0 THEN
         (SELECT sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END) FROM p, q)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) END AS auc,
       (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg)
""")

_DIST = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)

KNN_CLASSIFY_SQL = training_sql(f"""
SELECT * FROM (WITH c AS ({_CUT}),
tr AS (SELECT * FROM c WHERE split = 'train'), te AS (SELECT * FROM c WHERE split = 'test')
SELECT a.sample_id, arg_min(b.sample_id, ({_DIST}, b.sample_id)) AS neighbour_id,
       sqrt(min({_DIST})) AS distance,
       CAST(arg_min(b.target, ({_DIST}, b.sample_id)) AS INTEGER) AS prediction
FROM te a, tr b GROUP BY a.sample_id)
""")
