"""Result SQL (DuckDB dialect) stating what the churn evaluation jobs return, used to test them."""

CONFUSION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn
FROM scored_examples
"""

CONFUSION_MATRIX_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored_examples
),
m AS (SELECT 1.0::DOUBLE AS actual, tp AS pos, fn AS neg FROM c
      UNION ALL SELECT 0.0::DOUBLE, fp, tn FROM c)
SELECT actual, pos::BIGINT AS pred_pos, neg::BIGINT AS pred_neg,
       CASE WHEN pos + neg > 0 THEN pos::DOUBLE / (pos + neg) END AS rate_pos,
       CASE WHEN pos + neg > 0 THEN neg::DOUBLE / (pos + neg) END AS rate_neg
FROM m
"""

METRICS_PER_GROUP = """
  count(*)::BIGINT AS n_rows,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction)::DOUBLE / count(*) END AS accuracy,
  CASE WHEN count(*) FILTER (WHERE prediction = 1) > 0
       THEN count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE / count(*) FILTER (WHERE prediction = 1)
       ELSE 0 END AS precision,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0
       THEN count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE / count(*) FILTER (WHERE label = 1)
       ELSE 0 END AS recall
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH m AS (SELECT {METRICS_PER_GROUP} FROM scored_examples
           WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
"""

METRICS_BY_MODEL_VERSION_SQL = f"""
WITH m AS (SELECT model_version, {METRICS_PER_GROUP} FROM scored_examples
           WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model_version)
SELECT model_version, n_rows, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
"""

EVALUATION_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored_examples
),
m AS (SELECT {METRICS_PER_GROUP} FROM scored_examples
      WHERE label IS NOT NULL AND prediction IS NOT NULL),
f AS (SELECT accuracy, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
      FROM m)
SELECT repeat(' ', 20) || 'Previsto' || chr(10)
    || repeat(' ', 15) || 'Churn' || repeat(' ', 5) || 'Não-Churn' || chr(10)
    || repeat(' ', 4) || 'Churn' || repeat(' ', 6) || tp || repeat(' ', 7) || fn || chr(10)
    || 'Real' || chr(10)
    || repeat(' ', 4) || 'Não-Churn' || repeat(' ', 2) || fp || repeat(' ', 7) || tn || chr(10)
    || chr(10)
    || 'Acurácia: ' || accuracy::VARCHAR || chr(10)
    || 'Precisão: ' || precision::VARCHAR || chr(10)
    || 'Recall: ' || recall::VARCHAR || chr(10)
    || 'F1: ' || f1::VARCHAR || chr(10) AS report
FROM c, f
"""

PREDICTION_QUALITY_CHECK_SQL = """
WITH d AS (SELECT model_version, count(*) AS n_distinct
           FROM (SELECT DISTINCT * FROM scored_examples) GROUP BY model_version)
SELECT s.model_version,
       count(*)::BIGINT AS n_rows,
       (count(*) - any_value(d.n_distinct))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE label IS NULL)::BIGINT AS n_null_label,
       count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1))::BIGINT AS n_other_label,
       count(*) FILTER (WHERE prediction IS NULL OR prediction NOT IN (0, 1))::BIGINT AS n_bad_prediction,
       count(*) FILTER (WHERE prediction IS DISTINCT FROM (CASE WHEN probability >= 0.5 THEN 1.0 ELSE 0.0 END))::BIGINT AS n_inconsistent,
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM churn_accounts))::BIGINT AS n_orphan
FROM scored_examples s JOIN d USING (model_version)
GROUP BY s.model_version
"""
