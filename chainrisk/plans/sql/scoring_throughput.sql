-- Predictions and predictions per minute of each model version.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
m AS (
  SELECT model_version, count(*) AS predictions,
         (epoch(max(logged_at)) - epoch(min(logged_at))) / 60.0 AS elapsed_minutes
  FROM e GROUP BY 1
)
SELECT model_version, predictions, elapsed_minutes, predictions / greatest(elapsed_minutes, 1.0) AS per_minute FROM m
