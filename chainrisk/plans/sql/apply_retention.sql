-- Rows per UTC landing date and whether the date is older than 30 days before the latest landing.
WITH d AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date FROM chain_txs),
cut AS (SELECT max(landing_date) - 30 AS c FROM d)
SELECT landing_date, count(*) AS rows, landing_date < (SELECT c FROM cut) AS expired FROM d GROUP BY 1
