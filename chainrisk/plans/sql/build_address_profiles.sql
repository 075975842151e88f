-- Per-address profile of sending and receiving activity.
WITH v AS (
  SELECT * FROM chain_txs
  WHERE hash IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL AND value IS NOT NULL
    AND gas_price IS NOT NULL AND gas_used IS NOT NULL AND block_number IS NOT NULL AND timestamp IS NOT NULL
    AND regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
    AND regexp_full_match(from_address, '0x[a-fA-F0-9]{40}')
    AND regexp_full_match(to_address, '0x[a-fA-F0-9]{40}')
    AND value >= 0 AND gas_price >= 0 AND gas_used >= 0 AND block_number >= 0 AND timestamp >= 0
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY landed_at DESC) AS rn FROM v
  ) WHERE rn = 1
)
,
s AS (
  SELECT from_address AS address, CAST(sum(value) AS DOUBLE) / 1e18 AS total_sent, count(*) AS transaction_count,
         CAST(max(value) AS DOUBLE) / 1e18 AS mx, CAST(min(value) AS DOUBLE) / 1e18 AS mn,
         min(timestamp) AS t0, max(timestamp) AS t1, count(DISTINCT to_address) AS ur
  FROM cur GROUP BY 1
),
r AS (
  SELECT to_address AS address, CAST(sum(value) AS DOUBLE) / 1e18 AS total_received,
         count(DISTINCT from_address) AS us
  FROM cur GROUP BY 1
)
SELECT coalesce(s.address, r.address) AS address,
  coalesce(s.total_sent, 0.0) AS total_sent, coalesce(r.total_received, 0.0) AS total_received,
  CAST(coalesce(s.transaction_count, 0) AS BIGINT) AS transaction_count,
  coalesce(s.total_sent / s.transaction_count, 0.0) AS avg_transaction_value,
  coalesce(s.mx, 0.0) AS max_transaction_value, coalesce(s.mn, 0.0) AS min_transaction_value,
  CAST(coalesce(s.t0, 0) AS BIGINT) AS first_transaction_time, CAST(coalesce(s.t1, 0) AS BIGINT) AS last_transaction_time,
  CAST(coalesce(s.ur, 0) AS BIGINT) AS unique_recipients_count, CAST(coalesce(r.us, 0) AS BIGINT) AS unique_senders_count
FROM s FULL OUTER JOIN r ON s.address = r.address
