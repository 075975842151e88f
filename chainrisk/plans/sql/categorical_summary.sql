-- Distinct values and most common value (ties: smallest) of the text columns.
WITH p AS (
  SELECT 'hash' AS column_name, hash AS v FROM chain_txs UNION ALL
  SELECT 'from_address', from_address FROM chain_txs UNION ALL
  SELECT 'to_address', to_address FROM chain_txs UNION ALL
  SELECT 'input', input FROM chain_txs
),
c AS (SELECT column_name, v, count(*) AS n FROM p WHERE v IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT column_name, v, n FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v COLLATE "C") AS rn FROM c
  ) WHERE rn = 1
)
SELECT c0.column_name, CAST(coalesce(u.k, 0) AS BIGINT) AS unique_count, top.v AS most_common,
       CAST(top.n AS BIGINT) AS most_common_count
FROM (VALUES ('hash'), ('from_address'), ('to_address'), ('input')) c0(column_name)
LEFT JOIN (SELECT column_name, count(*) AS k FROM c GROUP BY 1) u USING (column_name)
LEFT JOIN top USING (column_name)
