-- The head block (latest landing of the largest number) with its median gas price in gwei.
WITH head AS (SELECT * FROM chain_blocks ORDER BY number DESC, landed_at DESC LIMIT 1)
SELECT number AS latest_block, make_timestamp(timestamp * 1000000) AS block_time,
       CAST(coalesce(len(transactions), 0) AS BIGINT) AS transaction_count,
       (SELECT median(t.gasPrice / 1e9) FROM (SELECT unnest(transactions) AS t FROM head)) AS median_gas_price_gwei
FROM head
