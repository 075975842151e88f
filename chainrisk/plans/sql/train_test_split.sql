-- Seeded exact split: the ceil(0.2 n) rows with the smallest SHA-256 of '42:<hash>' are test.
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
SELECT transaction_hash, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT hash AS transaction_hash, row_number() OVER (ORDER BY sha256('42:' || hash)) AS rn, count(*) OVER () AS n
  FROM cur
)
