-- The latest 20 served predictions with score and tier.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
s AS (SELECT *, coalesce(confidence, 0.5) AS score FROM e ORDER BY logged_at DESC, event_id DESC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, event_id DESC) AS INTEGER) AS rank,
       event_id, logged_at, transaction_hash, score,
       CASE WHEN score > 0.7 THEN 'High' WHEN score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
       score > 0.6 AS is_fraud
FROM s
