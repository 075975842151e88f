-- Latest balance snapshot of sender and receiver, in ETH.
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
snap AS (
  SELECT address, CAST(balance AS DOUBLE) / 1e18 AS eth FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY block_number DESC, fetched_at DESC) AS rn
    FROM address_balances
  ) WHERE rn = 1
)
SELECT cur.hash AS transaction_hash, cur.from_address, cur.to_address,
       coalesce(s.eth, 0.0) AS sender_balance, coalesce(r.eth, 0.0) AS receiver_balance
FROM cur LEFT JOIN snap s ON cur.from_address = s.address LEFT JOIN snap r ON cur.to_address = r.address
