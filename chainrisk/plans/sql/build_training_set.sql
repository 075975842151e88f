-- Judged transactions with the history of both parties before their second.
WITH v AS (
  SELECT * FROM chain_txs
  WHERE gas_price IS NOT NULL AND regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
    AND regexp_full_match(from_address, '0x[a-fA-F0-9]{40}') AND regexp_full_match(to_address, '0x[a-fA-F0-9]{40}')
    AND value >= 0 AND gas_price >= 0 AND gas_used >= 0 AND block_number >= 0 AND timestamp >= 0
),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY hash ORDER BY landed_at DESC) = 1),
verdicts AS (
  SELECT lower(trim(transaction_hash, E' \t\n\v\f\r')) AS key, arg_max(label, (reported_at, report_id)) AS label
  FROM fraud_reports GROUP BY 1
),
judged AS (SELECT cur.*, label FROM cur JOIN verdicts ON lower(hash) = key),
sender AS (
  SELECT j.hash, CAST(sum(h.value) AS DOUBLE) / 1e18 AS sent, count(*) AS n, count(DISTINCT h.to_address) AS recipients,
         (max(h.timestamp) - min(h.timestamp)) / 3600.0 AS age
  FROM judged j JOIN cur h ON h.from_address = j.from_address AND h.timestamp < j.timestamp GROUP BY 1
),
receiver AS (
  SELECT j.hash, CAST(sum(h.value) AS DOUBLE) / 1e18 AS received, count(DISTINCT h.from_address) AS senders
  FROM judged j JOIN cur h ON h.to_address = j.to_address AND h.timestamp < j.timestamp GROUP BY 1
)
SELECT hash AS transaction_hash, timestamp, label, CAST(value AS DOUBLE) / 1e18 AS transaction_amount,
       gas_price / 1e9 AS gas_price, CAST(gas_used AS DOUBLE) AS gas_used,
       length(coalesce(input, '')) > 2 AS is_contract_interaction,
       coalesce(sent, 0.0) AS sender_total_sent, coalesce(n, 0) AS sender_transaction_count,
       coalesce(sent / n, 0.0) AS sender_avg_transaction_value, coalesce(recipients, 0) AS sender_unique_recipients,
       coalesce(age, 0.0) AS sender_account_age_hours, coalesce(received, 0.0) AS receiver_total_received,
       coalesce(senders, 0) AS receiver_unique_senders
FROM judged LEFT JOIN sender USING (hash) LEFT JOIN receiver USING (hash)
