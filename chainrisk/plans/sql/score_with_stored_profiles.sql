-- Rule features of transactions landed since the cutoff against profiles of earlier landings.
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
),
cut AS (SELECT CAST(CAST(timezone('UTC', max(landed_at)) AS DATE) - 4 AS TIMESTAMP) AS c FROM cur),
hist AS (SELECT * FROM cur WHERE timezone('UTC', landed_at) < (SELECT c FROM cut)),
new AS (SELECT * FROM cur WHERE timezone('UTC', landed_at) >= (SELECT c FROM cut)),
s AS (SELECT from_address AS a, CAST(sum(value) AS DOUBLE) / 1e18 AS sent, count(*) AS n FROM hist GROUP BY 1),
r AS (SELECT to_address AS a, CAST(sum(value) AS DOUBLE) / 1e18 AS recv FROM hist GROUP BY 1),
net AS (SELECT avg(gas_price / 1e9) AS g, count(*) / 24.0 AS f, CAST(sum(value) AS DOUBLE) / 1e18 / count(*) AS av FROM hist),
b AS (
  SELECT new.hash, CAST(new.value AS DOUBLE) / 1e18 AS amt, new.gas_price / 1e9 AS gwei,
         length(coalesce(new.input, '')) > 2 AS contract,
         coalesce(s.sent, 0) AS s_sent, coalesce(s.n, 0) AS s_n, coalesce(r.recv, 0) AS r_recv,
         coalesce(net.g, 0) AS g, coalesce(net.f, 0) AS f, coalesce(net.av, 0) AS av
  FROM new LEFT JOIN s ON new.from_address = s.a LEFT JOIN r ON new.to_address = r.a CROSS JOIN net
),
x AS (
  SELECT hash AS transaction_hash, CAST(s_n AS BIGINT) AS sender_transaction_count,
    CAST(r_recv AS DOUBLE) AS receiver_total_received,
    CASE WHEN g > 0 THEN gwei / g ELSE 1.0 END AS gas_price_anomaly,
    CASE WHEN av > 0 THEN amt / av ELSE 1.0 END AS transaction_value_anomaly,
    CASE WHEN r_recv > 0 THEN s_sent / r_recv ELSE 0.0 END AS sender_to_receiver_ratio,
    s_n / 24.0 - f AS transaction_frequency_anomaly, contract, amt
  FROM b
)
SELECT transaction_hash, sender_transaction_count, receiver_total_received, gas_price_anomaly,
  transaction_value_anomaly, sender_to_receiver_ratio, transaction_frequency_anomaly,
  least(100,
    CASE WHEN gas_price_anomaly > 2 THEN 20 ELSE 0 END + CASE WHEN transaction_value_anomaly > 5 THEN 20 ELSE 0 END
    + CASE WHEN sender_transaction_count < 3 THEN 15 ELSE 0 END + CASE WHEN contract THEN 10 ELSE 0 END
    + CASE WHEN transaction_frequency_anomaly > 10 THEN 15 ELSE 0 END
    + CASE WHEN sender_to_receiver_ratio > 100 THEN 10 ELSE 0 END + CASE WHEN amt > 100 THEN 10 ELSE 0 END) / 100.0 AS risk_score
FROM x
