-- Model-free score of scoring requests with the API preset.
WITH p AS (
  SELECT request_id, least(100, 10
    + CASE WHEN lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' AND value > 5 THEN 30 WHEN lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' AND value > 1 THEN 10 ELSE 0 END
    + CASE WHEN lower(CAST(gas_price AS VARCHAR)) NOT LIKE '%nan%' AND gas_price > 50 THEN 20 ELSE 0 END
    + CASE WHEN lower(CAST(gas_used AS VARCHAR)) NOT LIKE '%nan%' AND gas_used > 50000 THEN 10 ELSE 0 END) / 100.0 AS fraud_score
  FROM score_requests
)
SELECT request_id, fraud_score,
       CASE WHEN fraud_score > 0.7 THEN 'High' WHEN fraud_score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
       fraud_score > 0.6 AS is_fraud
FROM p
