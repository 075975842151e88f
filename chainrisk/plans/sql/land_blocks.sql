-- Transactions of all landed blocks that pass the transaction rules; per hash the latest block landing wins.
WITH t AS (
  SELECT b.number AS block_number, b.timestamp, b.landed_at, unnest(b.transactions) AS x FROM chain_blocks b
),
f AS (
  SELECT x.hash AS hash, x."from" AS from_address, x."to" AS to_address, x.value AS value, x.gasPrice AS gas_price,
         x.gas AS gas_used, block_number, timestamp, x.nonce AS nonce, x.input AS input, landed_at
  FROM t
),
v AS (
  SELECT * FROM f
  WHERE hash IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL AND value IS NOT NULL
    AND gas_price IS NOT NULL AND gas_used IS NOT NULL AND block_number IS NOT NULL AND timestamp IS NOT NULL
    AND regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
    AND regexp_full_match(from_address, '0x[a-fA-F0-9]{40}')
    AND regexp_full_match(to_address, '0x[a-fA-F0-9]{40}')
    AND value >= 0 AND gas_price >= 0 AND gas_used >= 0 AND block_number >= 0 AND timestamp >= 0
)
SELECT hash, from_address, to_address, value, gas_price, gas_used, block_number, timestamp, nonce, input FROM (
  SELECT *, row_number() OVER (PARTITION BY hash ORDER BY landed_at DESC) AS rn FROM v
) WHERE rn = 1
