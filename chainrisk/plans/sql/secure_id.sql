-- First 16 hex digits of SHA-256 over the name-sorted name:value pairs.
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
SELECT hash AS transaction_hash, substr(sha256('block_number:' || coalesce(CAST(block_number AS VARCHAR), 'None') || '|' || 'from_address:' || coalesce(CAST(from_address AS VARCHAR), 'None') || '|' || 'gas_price:' || coalesce(CAST(gas_price AS VARCHAR), 'None') || '|' || 'gas_used:' || coalesce(CAST(gas_used AS VARCHAR), 'None') || '|' || 'hash:' || coalesce(CAST(hash AS VARCHAR), 'None') || '|' || 'input:' || coalesce(CAST(input AS VARCHAR), 'None') || '|' || 'nonce:' || coalesce(CAST(nonce AS VARCHAR), 'None') || '|' || 'timestamp:' || coalesce(CAST(timestamp AS VARCHAR), 'None') || '|' || 'to_address:' || coalesce(CAST(to_address AS VARCHAR), 'None') || '|' || 'value:' || coalesce(CAST(value AS VARCHAR), 'None')), 1, 16) AS secure_id
FROM cur
