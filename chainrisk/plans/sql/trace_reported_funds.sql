-- Addresses that chains of later transfers lead to from confirmed fraud.
WITH RECURSIVE v AS (
  SELECT * FROM chain_txs
  WHERE gas_price IS NOT NULL AND regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
    AND regexp_full_match(from_address, '0x[a-fA-F0-9]{40}') AND regexp_full_match(to_address, '0x[a-fA-F0-9]{40}')
    AND value >= 0 AND gas_price >= 0 AND gas_used >= 0 AND block_number >= 0 AND timestamp >= 0
),
verdicts AS (
  SELECT lower(trim(transaction_hash, E' \t\n\v\f\r')) AS hash, label FROM fraud_reports
  QUALIFY row_number() OVER (PARTITION BY 1, lower(trim(transaction_hash, E' \t\n\v\f\r')) ORDER BY reported_at DESC, report_id DESC) = 1
),
sent AS (
  SELECT lower(c.hash) AS hash, lower(from_address) AS sender, lower(to_address) AS receiver, timestamp
  FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY hash ORDER BY landed_at DESC) = 1) c
  WHERE value > 0
),
chain(address, first_reached, hops) AS (
  SELECT receiver, timestamp, 1 FROM sent JOIN verdicts USING (hash) WHERE label = 1
  UNION
  SELECT receiver, timestamp, hops + 1 FROM chain JOIN sent ON sender = address AND timestamp > first_reached
)
SELECT address, min(hops) AS hops, min(first_reached) AS first_reached FROM chain GROUP BY address
