-- Whole-batch network statistics of valid current transactions.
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
SELECT
  avg(gas_price / 1e9) AS avg_gas_price, max(gas_price / 1e9) AS max_gas_price, min(gas_price / 1e9) AS min_gas_price,
  stddev_samp(gas_price / 1e9) AS gas_price_std,
  CAST(sum(value) AS DOUBLE) / 1e18 AS total_transaction_volume,
  CAST(sum(value) AS DOUBLE) / 1e18 / count(*) AS avg_transaction_value,
  CAST(max(value) AS DOUBLE) / 1e18 AS max_transaction_value,
  stddev_samp(CAST(value AS DOUBLE) / 1e18) AS transaction_value_std,
  count(*) / 24.0 AS transaction_frequency,
  (max(timestamp) - min(timestamp)) / 3600.0 AS time_span_hours,
  avg(CAST(gas_used AS DOUBLE)) AS avg_gas_used, CAST(sum(gas_used) AS BIGINT) AS total_gas_used,
  avg(CASE WHEN length(coalesce(input, '')) > 2 THEN 1.0 ELSE 0.0 END) AS contract_interaction_rate
FROM cur HAVING count(*) > 0
