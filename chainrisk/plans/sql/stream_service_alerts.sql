WITH hours AS (
    SELECT date_trunc('hour', logged_at) AS hour, count(*) AS events,
           avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate, avg(latency_ms) AS latency
    FROM (SELECT DISTINCT ON (event_id) * FROM prediction_log)
    GROUP BY 1
)
SELECT hour, 'fraud_rate' AS alert, events, fraud_rate AS value, 0.05::DOUBLE AS threshold FROM hours WHERE fraud_rate > 0.05
UNION ALL
SELECT hour, 'latency', events, latency, 1000::DOUBLE FROM hours WHERE latency > 1000
