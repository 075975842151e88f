-- Rows, nulls (NaN included), infinities and duplicate rows per documented column of the landed tables.
WITH q AS (
  SELECT 'chain_txs' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'hash' AS column_name, count(*) FILTER (WHERE "hash" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'from_address' AS column_name, count(*) FILTER (WHERE "from_address" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'to_address' AS column_name, count(*) FILTER (WHERE "to_address" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'value' AS column_name, count(*) FILTER (WHERE "value" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'gas_price' AS column_name, count(*) FILTER (WHERE "gas_price" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'gas_used' AS column_name, count(*) FILTER (WHERE "gas_used" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'block_number' AS column_name, count(*) FILTER (WHERE "block_number" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'nonce' AS column_name, count(*) FILTER (WHERE "nonce" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'input' AS column_name, count(*) FILTER (WHERE "input" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
    UNION ALL
    SELECT 'landed_at' AS column_name, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_txs
  ) c,
  (SELECT count(*) AS rows FROM chain_txs) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM chain_txs)) d
  UNION ALL
  SELECT 'chain_blocks' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'number' AS column_name, count(*) FILTER (WHERE "number" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
    UNION ALL
    SELECT 'hash' AS column_name, count(*) FILTER (WHERE "hash" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
    UNION ALL
    SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
    UNION ALL
    SELECT 'gas_limit' AS column_name, count(*) FILTER (WHERE "gas_limit" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
    UNION ALL
    SELECT 'gas_used' AS column_name, count(*) FILTER (WHERE "gas_used" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
    UNION ALL
    SELECT 'transactions' AS column_name, count(*) FILTER (WHERE "transactions" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
    UNION ALL
    SELECT 'landed_at' AS column_name, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM chain_blocks
  ) c,
  (SELECT count(*) AS rows FROM chain_blocks) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM chain_blocks)) d
  UNION ALL
  SELECT 'tx_receipts' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'hash' AS column_name, count(*) FILTER (WHERE "hash" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM tx_receipts
    UNION ALL
    SELECT 'gas_used' AS column_name, count(*) FILTER (WHERE "gas_used" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM tx_receipts
    UNION ALL
    SELECT 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM tx_receipts
    UNION ALL
    SELECT 'logs' AS column_name, count(*) FILTER (WHERE "logs" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM tx_receipts
    UNION ALL
    SELECT 'fetched_at' AS column_name, count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM tx_receipts
  ) c,
  (SELECT count(*) AS rows FROM tx_receipts) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM tx_receipts)) d
  UNION ALL
  SELECT 'address_balances' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'address' AS column_name, count(*) FILTER (WHERE "address" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM address_balances
    UNION ALL
    SELECT 'balance' AS column_name, count(*) FILTER (WHERE "balance" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM address_balances
    UNION ALL
    SELECT 'block_number' AS column_name, count(*) FILTER (WHERE "block_number" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM address_balances
    UNION ALL
    SELECT 'fetched_at' AS column_name, count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM address_balances
  ) c,
  (SELECT count(*) AS rows FROM address_balances) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM address_balances)) d
  UNION ALL
  SELECT 'score_requests' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'request_id' AS column_name, count(*) FILTER (WHERE "request_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'transaction_hash' AS column_name, count(*) FILTER (WHERE "transaction_hash" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'from_address' AS column_name, count(*) FILTER (WHERE "from_address" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'to_address' AS column_name, count(*) FILTER (WHERE "to_address" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'value' AS column_name, count(*) FILTER (WHERE "value" IS NULL OR lower(CAST("value" AS VARCHAR)) LIKE '%nan%') AS null_count, CAST(count(*) FILTER (WHERE isinf("value")) AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'gas_price' AS column_name, count(*) FILTER (WHERE "gas_price" IS NULL OR lower(CAST("gas_price" AS VARCHAR)) LIKE '%nan%') AS null_count, CAST(count(*) FILTER (WHERE isinf("gas_price")) AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'gas_used' AS column_name, count(*) FILTER (WHERE "gas_used" IS NULL OR lower(CAST("gas_used" AS VARCHAR)) LIKE '%nan%') AS null_count, CAST(count(*) FILTER (WHERE isinf("gas_used")) AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'block_number' AS column_name, count(*) FILTER (WHERE "block_number" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'nonce' AS column_name, count(*) FILTER (WHERE "nonce" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'input_data' AS column_name, count(*) FILTER (WHERE "input_data" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'batch_id' AS column_name, count(*) FILTER (WHERE "batch_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
    UNION ALL
    SELECT 'received_at' AS column_name, count(*) FILTER (WHERE "received_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM score_requests
  ) c,
  (SELECT count(*) AS rows FROM score_requests) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM score_requests)) d
  UNION ALL
  SELECT 'prediction_log' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'event_id' AS column_name, count(*) FILTER (WHERE "event_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'logged_at' AS column_name, count(*) FILTER (WHERE "logged_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'request_id' AS column_name, count(*) FILTER (WHERE "request_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'transaction_hash' AS column_name, count(*) FILTER (WHERE "transaction_hash" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'model_version' AS column_name, count(*) FILTER (WHERE "model_version" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'prediction' AS column_name, count(*) FILTER (WHERE "prediction" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'confidence' AS column_name, count(*) FILTER (WHERE "confidence" IS NULL OR lower(CAST("confidence" AS VARCHAR)) LIKE '%nan%') AS null_count, CAST(count(*) FILTER (WHERE isinf("confidence")) AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'latency_ms' AS column_name, count(*) FILTER (WHERE "latency_ms" IS NULL OR lower(CAST("latency_ms" AS VARCHAR)) LIKE '%nan%') AS null_count, CAST(count(*) FILTER (WHERE isinf("latency_ms")) AS BIGINT) AS infinite_count FROM prediction_log
    UNION ALL
    SELECT 'input_json' AS column_name, count(*) FILTER (WHERE "input_json" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM prediction_log
  ) c,
  (SELECT count(*) AS rows FROM prediction_log) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM prediction_log)) d
  UNION ALL
  SELECT 'fraud_reports' AS table_name, c.column_name, n.rows, true AS present, c.null_count, c.infinite_count,
         n.rows - d.k AS duplicate_rows
  FROM (
    SELECT 'report_id' AS column_name, count(*) FILTER (WHERE "report_id" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
    UNION ALL
    SELECT 'transaction_hash' AS column_name, count(*) FILTER (WHERE "transaction_hash" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
    UNION ALL
    SELECT 'reported_at' AS column_name, count(*) FILTER (WHERE "reported_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
    UNION ALL
    SELECT 'label' AS column_name, count(*) FILTER (WHERE "label" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
    UNION ALL
    SELECT 'category' AS column_name, count(*) FILTER (WHERE "category" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
    UNION ALL
    SELECT 'reporter' AS column_name, count(*) FILTER (WHERE "reporter" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
    UNION ALL
    SELECT 'note' AS column_name, count(*) FILTER (WHERE "note" IS NULL) AS null_count, CAST(0 AS BIGINT) AS infinite_count FROM fraud_reports
  ) c,
  (SELECT count(*) AS rows FROM fraud_reports) n,
  (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM fraud_reports)) d
)
SELECT *, bool_and(rows > 0 AND present AND null_count = 0 AND infinite_count = 0 AND duplicate_rows = 0)
          OVER (PARTITION BY table_name) AS is_valid
FROM q
