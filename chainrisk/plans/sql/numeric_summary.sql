-- Nulls, mean, sample std, min, max and interpolated median of each numeric feature.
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
SELECT 'transaction_amount' AS column_name, count(*) AS rows, count(*) - count(transaction_amount) AS null_count, avg(transaction_amount) AS mean, stddev_samp(transaction_amount) AS std, min(transaction_amount) AS min, max(transaction_amount) AS max, quantile_cont(transaction_amount, 0.5) AS median FROM (SELECT CAST(transaction_amount AS DOUBLE) AS transaction_amount FROM scored)
UNION ALL
SELECT 'gas_price' AS column_name, count(*) AS rows, count(*) - count(gas_price) AS null_count, avg(gas_price) AS mean, stddev_samp(gas_price) AS std, min(gas_price) AS min, max(gas_price) AS max, quantile_cont(gas_price, 0.5) AS median FROM (SELECT CAST(gas_price AS DOUBLE) AS gas_price FROM scored)
UNION ALL
SELECT 'gas_used' AS column_name, count(*) AS rows, count(*) - count(gas_used) AS null_count, avg(gas_used) AS mean, stddev_samp(gas_used) AS std, min(gas_used) AS min, max(gas_used) AS max, quantile_cont(gas_used, 0.5) AS median FROM (SELECT CAST(gas_used AS DOUBLE) AS gas_used FROM scored)
UNION ALL
SELECT 'block_time' AS column_name, count(*) AS rows, count(*) - count(block_time) AS null_count, avg(block_time) AS mean, stddev_samp(block_time) AS std, min(block_time) AS min, max(block_time) AS max, quantile_cont(block_time, 0.5) AS median FROM (SELECT CAST(block_time AS DOUBLE) AS block_time FROM scored)
UNION ALL
SELECT 'input_data_length' AS column_name, count(*) AS rows, count(*) - count(input_data_length) AS null_count, avg(input_data_length) AS mean, stddev_samp(input_data_length) AS std, min(input_data_length) AS min, max(input_data_length) AS max, quantile_cont(input_data_length, 0.5) AS median FROM (SELECT CAST(input_data_length AS DOUBLE) AS input_data_length FROM scored)
UNION ALL
SELECT 'gas_efficiency' AS column_name, count(*) AS rows, count(*) - count(gas_efficiency) AS null_count, avg(gas_efficiency) AS mean, stddev_samp(gas_efficiency) AS std, min(gas_efficiency) AS min, max(gas_efficiency) AS max, quantile_cont(gas_efficiency, 0.5) AS median FROM (SELECT CAST(gas_efficiency AS DOUBLE) AS gas_efficiency FROM scored)
UNION ALL
SELECT 'value_usd' AS column_name, count(*) AS rows, count(*) - count(value_usd) AS null_count, avg(value_usd) AS mean, stddev_samp(value_usd) AS std, min(value_usd) AS min, max(value_usd) AS max, quantile_cont(value_usd, 0.5) AS median FROM (SELECT CAST(value_usd AS DOUBLE) AS value_usd FROM scored)
UNION ALL
SELECT 'sender_total_sent' AS column_name, count(*) AS rows, count(*) - count(sender_total_sent) AS null_count, avg(sender_total_sent) AS mean, stddev_samp(sender_total_sent) AS std, min(sender_total_sent) AS min, max(sender_total_sent) AS max, quantile_cont(sender_total_sent, 0.5) AS median FROM (SELECT CAST(sender_total_sent AS DOUBLE) AS sender_total_sent FROM scored)
UNION ALL
SELECT 'sender_transaction_count' AS column_name, count(*) AS rows, count(*) - count(sender_transaction_count) AS null_count, avg(sender_transaction_count) AS mean, stddev_samp(sender_transaction_count) AS std, min(sender_transaction_count) AS min, max(sender_transaction_count) AS max, quantile_cont(sender_transaction_count, 0.5) AS median FROM (SELECT CAST(sender_transaction_count AS DOUBLE) AS sender_transaction_count FROM scored)
UNION ALL
SELECT 'sender_avg_transaction_value' AS column_name, count(*) AS rows, count(*) - count(sender_avg_transaction_value) AS null_count, avg(sender_avg_transaction_value) AS mean, stddev_samp(sender_avg_transaction_value) AS std, min(sender_avg_transaction_value) AS min, max(sender_avg_transaction_value) AS max, quantile_cont(sender_avg_transaction_value, 0.5) AS median FROM (SELECT CAST(sender_avg_transaction_value AS DOUBLE) AS sender_avg_transaction_value FROM scored)
UNION ALL
SELECT 'sender_unique_recipients' AS column_name, count(*) AS rows, count(*) - count(sender_unique_recipients) AS null_count, avg(sender_unique_recipients) AS mean, stddev_samp(sender_unique_recipients) AS std, min(sender_unique_recipients) AS min, max(sender_unique_recipients) AS max, quantile_cont(sender_unique_recipients, 0.5) AS median FROM (SELECT CAST(sender_unique_recipients AS DOUBLE) AS sender_unique_recipients FROM scored)
UNION ALL
SELECT 'sender_account_age_hours' AS column_name, count(*) AS rows, count(*) - count(sender_account_age_hours) AS null_count, avg(sender_account_age_hours) AS mean, stddev_samp(sender_account_age_hours) AS std, min(sender_account_age_hours) AS min, max(sender_account_age_hours) AS max, quantile_cont(sender_account_age_hours, 0.5) AS median FROM (SELECT CAST(sender_account_age_hours AS DOUBLE) AS sender_account_age_hours FROM scored)
UNION ALL
SELECT 'receiver_total_received' AS column_name, count(*) AS rows, count(*) - count(receiver_total_received) AS null_count, avg(receiver_total_received) AS mean, stddev_samp(receiver_total_received) AS std, min(receiver_total_received) AS min, max(receiver_total_received) AS max, quantile_cont(receiver_total_received, 0.5) AS median FROM (SELECT CAST(receiver_total_received AS DOUBLE) AS receiver_total_received FROM scored)
UNION ALL
SELECT 'receiver_unique_senders' AS column_name, count(*) AS rows, count(*) - count(receiver_unique_senders) AS null_count, avg(receiver_unique_senders) AS mean, stddev_samp(receiver_unique_senders) AS std, min(receiver_unique_senders) AS min, max(receiver_unique_senders) AS max, quantile_cont(receiver_unique_senders, 0.5) AS median FROM (SELECT CAST(receiver_unique_senders AS DOUBLE) AS receiver_unique_senders FROM scored)
UNION ALL
SELECT 'network_avg_gas_price' AS column_name, count(*) AS rows, count(*) - count(network_avg_gas_price) AS null_count, avg(network_avg_gas_price) AS mean, stddev_samp(network_avg_gas_price) AS std, min(network_avg_gas_price) AS min, max(network_avg_gas_price) AS max, quantile_cont(network_avg_gas_price, 0.5) AS median FROM (SELECT CAST(network_avg_gas_price AS DOUBLE) AS network_avg_gas_price FROM scored)
UNION ALL
SELECT 'network_transaction_frequency' AS column_name, count(*) AS rows, count(*) - count(network_transaction_frequency) AS null_count, avg(network_transaction_frequency) AS mean, stddev_samp(network_transaction_frequency) AS std, min(network_transaction_frequency) AS min, max(network_transaction_frequency) AS max, quantile_cont(network_transaction_frequency, 0.5) AS median FROM (SELECT CAST(network_transaction_frequency AS DOUBLE) AS network_transaction_frequency FROM scored)
UNION ALL
SELECT 'network_contract_interaction_rate' AS column_name, count(*) AS rows, count(*) - count(network_contract_interaction_rate) AS null_count, avg(network_contract_interaction_rate) AS mean, stddev_samp(network_contract_interaction_rate) AS std, min(network_contract_interaction_rate) AS min, max(network_contract_interaction_rate) AS max, quantile_cont(network_contract_interaction_rate, 0.5) AS median FROM (SELECT CAST(network_contract_interaction_rate AS DOUBLE) AS network_contract_interaction_rate FROM scored)
UNION ALL
SELECT 'gas_price_anomaly' AS column_name, count(*) AS rows, count(*) - count(gas_price_anomaly) AS null_count, avg(gas_price_anomaly) AS mean, stddev_samp(gas_price_anomaly) AS std, min(gas_price_anomaly) AS min, max(gas_price_anomaly) AS max, quantile_cont(gas_price_anomaly, 0.5) AS median FROM (SELECT CAST(gas_price_anomaly AS DOUBLE) AS gas_price_anomaly FROM scored)
UNION ALL
SELECT 'transaction_value_anomaly' AS column_name, count(*) AS rows, count(*) - count(transaction_value_anomaly) AS null_count, avg(transaction_value_anomaly) AS mean, stddev_samp(transaction_value_anomaly) AS std, min(transaction_value_anomaly) AS min, max(transaction_value_anomaly) AS max, quantile_cont(transaction_value_anomaly, 0.5) AS median FROM (SELECT CAST(transaction_value_anomaly AS DOUBLE) AS transaction_value_anomaly FROM scored)
UNION ALL
SELECT 'sender_to_receiver_ratio' AS column_name, count(*) AS rows, count(*) - count(sender_to_receiver_ratio) AS null_count, avg(sender_to_receiver_ratio) AS mean, stddev_samp(sender_to_receiver_ratio) AS std, min(sender_to_receiver_ratio) AS min, max(sender_to_receiver_ratio) AS max, quantile_cont(sender_to_receiver_ratio, 0.5) AS median FROM (SELECT CAST(sender_to_receiver_ratio AS DOUBLE) AS sender_to_receiver_ratio FROM scored)
UNION ALL
SELECT 'transaction_frequency_anomaly' AS column_name, count(*) AS rows, count(*) - count(transaction_frequency_anomaly) AS null_count, avg(transaction_frequency_anomaly) AS mean, stddev_samp(transaction_frequency_anomaly) AS std, min(transaction_frequency_anomaly) AS min, max(transaction_frequency_anomaly) AS max, quantile_cont(transaction_frequency_anomaly, 0.5) AS median FROM (SELECT CAST(transaction_frequency_anomaly AS DOUBLE) AS transaction_frequency_anomaly FROM scored)
UNION ALL
SELECT 'risk_score' AS column_name, count(*) AS rows, count(*) - count(risk_score) AS null_count, avg(risk_score) AS mean, stddev_samp(risk_score) AS std, min(risk_score) AS min, max(risk_score) AS max, quantile_cont(risk_score, 0.5) AS median FROM (SELECT CAST(risk_score AS DOUBLE) AS risk_score FROM scored)
