-- Tier and flag of each served prediction (one row per event id).
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
s AS (SELECT event_id, transaction_hash, coalesce(confidence, 0.5) AS score FROM e)
SELECT event_id, transaction_hash, score,
       CASE WHEN score > 0.7 THEN 'High' WHEN score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
       score > 0.6 AS is_fraud
FROM s
