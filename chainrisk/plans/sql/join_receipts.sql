-- Receipt attached to every valid current transaction (latest fetch per hash).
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
rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY fetched_at DESC) AS rn FROM tx_receipts
  ) WHERE rn = 1
)
SELECT cur.hash AS transaction_hash, cur.gas_used AS gas_limit, rc.gas_used AS receipt_gas_used,
       CAST(rc.status AS INTEGER) AS status, CAST(rc.logs AS INTEGER) AS log_count
FROM cur LEFT JOIN rc ON cur.hash = rc.hash
