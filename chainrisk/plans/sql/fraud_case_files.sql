-- One case file per reported transaction.
WITH r AS (SELECT *, lower(trim(transaction_hash, E' \t\n\v\f\r')) AS key FROM fraud_reports),
cases AS (
  SELECT key, arg_max(label, (reported_at, report_id)) AS verdict,
         list({'report_id': report_id, 'reported_at': reported_at, 'label': label, 'category': category,
               'reporter': reporter, 'note': note} ORDER BY reported_at, report_id) AS reports
  FROM r GROUP BY key
),
served AS (
  SELECT lower(trim(transaction_hash, E' \t\n\v\f\r')) AS key,
         list({'event_id': event_id, 'logged_at': logged_at, 'model_version': model_version, 'prediction': prediction,
               'confidence': confidence} ORDER BY logged_at, event_id) AS predictions
  FROM (SELECT DISTINCT ON (event_id) * FROM prediction_log) GROUP BY 1
),
t AS (
  SELECT *, lower(trim(hash, E' \t\n\v\f\r')) AS key FROM chain_txs
  QUALIFY row_number() OVER (PARTITION BY lower(trim(hash, E' \t\n\v\f\r')) ORDER BY landed_at DESC, hash) = 1
),
x AS (
  SELECT *, lower(trim(hash, E' \t\n\v\f\r')) AS key FROM tx_receipts
  QUALIFY row_number() OVER (PARTITION BY lower(trim(hash, E' \t\n\v\f\r')) ORDER BY fetched_at DESC, hash) = 1
)
SELECT cases.key AS transaction_hash, verdict, from_address, to_address, CAST(value AS DOUBLE) / 1e18 AS value_eth,
       block_number, x.status AS receipt_status, reports, coalesce(predictions, []) AS predictions
FROM cases LEFT JOIN served USING (key) LEFT JOIN t USING (key) LEFT JOIN x USING (key)
