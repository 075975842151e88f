-- Daily predictions, flagged predictions and success rate with changes from the previous day.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
d AS (
  SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, count(*) AS transactions,
         count(*) FILTER (WHERE coalesce(confidence, 0.5) > 0.6) AS frauds
  FROM e GROUP BY 1
),
r AS (SELECT *, 1.0 - frauds / transactions::DOUBLE AS success_rate FROM d)
SELECT day, transactions, frauds, success_rate,
       transactions - lag(transactions) OVER (ORDER BY day) AS transactions_change,
       frauds - lag(frauds) OVER (ORDER BY day) AS frauds_change,
       success_rate - lag(success_rate) OVER (ORDER BY day) AS success_rate_change
FROM r
