-- One row per hash as stored: the landing with the latest landed_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY hash ORDER BY landed_at DESC) AS rn FROM chain_txs
) WHERE rn = 1
