-- Requests, scored requests and flagged requests per batch call.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM prediction_log),
p AS (SELECT request_id, max(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) AS flag FROM e WHERE request_id IS NOT NULL GROUP BY 1)
SELECT r.batch_id, count(*) AS requests, count(p.flag) AS scored, count(*) FILTER (WHERE p.flag = 1) AS flagged
FROM score_requests r LEFT JOIN p USING (request_id)
WHERE r.batch_id IS NOT NULL GROUP BY 1
