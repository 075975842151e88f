-- One alert per flagged prediction event.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log)
SELECT event_id, logged_at, transaction_hash, model_version, confidence,
       CASE WHEN confidence > 0.7 THEN 'High' ELSE 'Medium' END AS risk_level
FROM e WHERE confidence > 0.6
