-- The five newest flagged predictions with a shortened hash.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
f AS (SELECT * FROM e WHERE coalesce(confidence, 0.5) > 0.6 ORDER BY logged_at DESC, event_id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY logged_at DESC, event_id DESC) AS INTEGER) AS rank,
       event_id, logged_at, substr(transaction_hash, 1, 20) AS hash_short, confidence,
       CASE WHEN confidence > 0.7 THEN 'High' ELSE 'Medium' END AS risk_level
FROM f
