-- From the latest 50 predictions, the earliest 20, with score and tier.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
latest AS (SELECT * FROM e ORDER BY logged_at DESC, event_id DESC LIMIT 50),
kept AS (SELECT *, coalesce(confidence, 0.5) AS score FROM latest ORDER BY logged_at, event_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY logged_at, event_id) AS INTEGER) AS rank, logged_at, transaction_hash,
       model_version, score, CASE WHEN score > 0.7 THEN 'High' WHEN score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
       score > 0.6 AS is_fraud
FROM kept
