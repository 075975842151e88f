-- Quality of served predictions per model version against the latest analyst verdict.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
v AS (
  SELECT k, label FROM (
    SELECT lower(trim(transaction_hash)) AS k, label,
           row_number() OVER (PARTITION BY lower(trim(transaction_hash)) ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM fraud_reports
  ) WHERE rn = 1
),
m AS (SELECT e.model_version, e.prediction, v.label FROM e JOIN v ON lower(e.transaction_hash) = v.k),
c AS (
  SELECT model_version, count(*) AS rows,
    count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
    count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn, count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn
  FROM m GROUP BY 1
),
q AS (
  SELECT *, tp / greatest(tp + fp, 1)::DOUBLE AS precision, tp / greatest(tp + fn, 1)::DOUBLE AS recall FROM c
)
SELECT model_version, rows, tp, fp, tn, fn, (tp + tn) / rows::DOUBLE AS accuracy, precision, recall,
       2 * precision * recall / greatest(precision + recall, 1e-8) AS f1,
       (tp + fn) / rows::DOUBLE AS true_fraud_rate, (tp + fp) / rows::DOUBLE AS predicted_fraud_rate
FROM q
