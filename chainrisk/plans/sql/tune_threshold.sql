-- The best flagging threshold of each model version, against the one in use.
WITH e AS (
  SELECT model_version, label, CASE WHEN confidence IS NULL OR isnan(confidence) THEN 0.5 ELSE confidence END AS score
  FROM (SELECT DISTINCT ON (event_id) * FROM prediction_log) p
  JOIN (SELECT lower(trim(transaction_hash, E' \t\n\v\f\r')) AS key, arg_max(label, (reported_at, report_id)) AS label
        FROM fraud_reports GROUP BY 1) r ON lower(p.transaction_hash) = key
),
c AS (SELECT model_version, score AS threshold FROM e UNION SELECT model_version, 0.0 FROM e UNION SELECT model_version, 0.6 FROM e),
f AS (
  SELECT c.model_version, threshold, count(*) AS rows, count(*) FILTER (score > threshold AND label = 1) AS tp,
         count(*) FILTER (score > threshold AND label = 0) AS fp, count(*) FILTER (score <= threshold AND label = 1) AS fn
  FROM c JOIN e USING (model_version) GROUP BY ALL
),
g AS (SELECT *, CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM f),
served AS (SELECT model_version, f1 AS current_f1 FROM g WHERE threshold = 0.6)
SELECT g.*, current_f1 FROM g JOIN served USING (model_version)
WHERE threshold = 0 OR EXISTS (SELECT 1 FROM e WHERE e.model_version = g.model_version AND score = threshold)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1
