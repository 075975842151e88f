-- Per sending address: transactions, high-risk count and share, highest and mean score, ETH sent.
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
s AS (
  SELECT from_address AS a, CAST(sum(value) AS DOUBLE) / 1e18 AS sent, count(*) AS n,
         count(DISTINCT to_address) AS ur, (max(timestamp) - min(timestamp)) / 3600.0 AS age
  FROM cur GROUP BY 1
),
r AS (
  SELECT to_address AS a, CAST(sum(value) AS DOUBLE) / 1e18 AS recv, count(DISTINCT from_address) AS us
  FROM cur GROUP BY 1
),
net AS (
  SELECT avg(gas_price / 1e9) AS g, count(*) / 24.0 AS f,
         avg(CASE WHEN length(coalesce(input, '')) > 2 THEN 1.0 ELSE 0.0 END) AS cr,
         CAST(sum(value) AS DOUBLE) / 1e18 / count(*) AS av
  FROM cur
),
b AS (
  SELECT cur.*, CAST(value AS DOUBLE) / 1e18 AS amt, gas_price / 1e9 AS gwei,
         length(coalesce(input, '')) > 2 AS contract,
         coalesce(s.sent, 0) AS s_sent, coalesce(s.n, 0) AS s_n,
         coalesce(s.sent / s.n, 0) AS s_avg, coalesce(s.ur, 0) AS s_ur, coalesce(s.age, 0) AS s_age,
         coalesce(r.recv, 0) AS r_recv, coalesce(r.us, 0) AS r_us,
         net.g, net.f, net.cr, net.av
  FROM cur LEFT JOIN s ON cur.from_address = s.a LEFT JOIN r ON cur.to_address = r.a CROSS JOIN net
),
f AS (
  SELECT
    amt AS transaction_amount, gwei AS gas_price, CAST(gas_used AS DOUBLE) AS gas_used,
    CAST(timestamp AS DOUBLE) AS block_time, contract AS is_contract_interaction,
    CAST(length(coalesce(input, '')) AS INTEGER) AS input_data_length, from_address, to_address,
    CASE WHEN gas_used > 0 THEN amt / gas_used ELSE 0.0 END AS gas_efficiency, amt * 2000 AS value_usd,
    CAST(s_sent AS DOUBLE) AS sender_total_sent, CAST(s_n AS BIGINT) AS sender_transaction_count,
    CAST(s_avg AS DOUBLE) AS sender_avg_transaction_value, CAST(s_ur AS BIGINT) AS sender_unique_recipients,
    CAST(s_age AS DOUBLE) AS sender_account_age_hours, CAST(r_recv AS DOUBLE) AS receiver_total_received,
    CAST(r_us AS BIGINT) AS receiver_unique_senders, g AS network_avg_gas_price,
    f AS network_transaction_frequency, cr AS network_contract_interaction_rate,
    CASE WHEN g > 0 THEN gwei / g ELSE 1.0 END AS gas_price_anomaly,
    CASE WHEN av > 0 THEN amt / av ELSE 1.0 END AS transaction_value_anomaly,
    CASE WHEN r_recv > 0 THEN s_sent / r_recv ELSE 0.0 END AS sender_to_receiver_ratio,
    s_n / 24.0 - f AS transaction_frequency_anomaly,
    hash AS transaction_hash
  FROM b
),
scored AS (
  SELECT * EXCLUDE (transaction_hash),
    least(100,
      CASE WHEN gas_price_anomaly > 2 THEN 20 ELSE 0 END
      + CASE WHEN transaction_value_anomaly > 5 THEN 20 ELSE 0 END
      + CASE WHEN sender_transaction_count < 3 THEN 15 ELSE 0 END
      + CASE WHEN is_contract_interaction THEN 10 ELSE 0 END
      + CASE WHEN transaction_frequency_anomaly > 10 THEN 15 ELSE 0 END
      + CASE WHEN sender_to_receiver_ratio > 100 THEN 10 ELSE 0 END
      + CASE WHEN transaction_amount > 100 THEN 10 ELSE 0 END) / 100.0 AS risk_score,
    transaction_hash
  FROM f
)
SELECT from_address AS address, count(*) AS transactions, count(*) FILTER (WHERE risk_score > 0.5) AS high_risk_transactions,
  count(*) FILTER (WHERE risk_score > 0.5) / count(*)::DOUBLE AS high_risk_share,
  max(risk_score) AS max_risk_score, avg(risk_score) AS mean_risk_score, sum(transaction_amount) AS total_sent
FROM scored GROUP BY from_address
