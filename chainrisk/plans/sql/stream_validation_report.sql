-- The running report, once the stream is drained, equals the totals over all validated rows.
WITH c AS (
SELECT hash, landed_at, len(errs) = 0 AS is_valid, errs AS errors FROM (
  SELECT hash, landed_at, list_filter([
    CASE WHEN hash IS NULL THEN 'Missing required field: hash' END,
    CASE WHEN from_address IS NULL THEN 'Missing required field: from_address' END,
    CASE WHEN to_address IS NULL THEN 'Missing required field: to_address' END,
    CASE WHEN value IS NULL THEN 'Missing required field: value' END,
    CASE WHEN gas_price IS NULL THEN 'Missing required field: gas_price' END,
    CASE WHEN gas_used IS NULL THEN 'Missing required field: gas_used' END,
    CASE WHEN block_number IS NULL THEN 'Missing required field: block_number' END,
    CASE WHEN timestamp IS NULL THEN 'Missing required field: timestamp' END,
    CASE WHEN hash IS NOT NULL AND NOT regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
         THEN 'Invalid format for hash: does not match pattern ^0x[a-fA-F0-9]{64}$' END,
    CASE WHEN from_address IS NOT NULL AND NOT regexp_full_match(from_address, '0x[a-fA-F0-9]{40}')
         THEN 'Invalid format for from_address: does not match pattern ^0x[a-fA-F0-9]{40}$' END,
    CASE WHEN to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[a-fA-F0-9]{40}')
         THEN 'Invalid format for to_address: does not match pattern ^0x[a-fA-F0-9]{40}$' END,
    CASE WHEN value < 0 THEN 'Invalid value for value: must be >= 0' END,
    CASE WHEN gas_price < 0 THEN 'Invalid value for gas_price: must be >= 0' END,
    CASE WHEN gas_used < 0 THEN 'Invalid value for gas_used: must be >= 0' END,
    CASE WHEN block_number < 0 THEN 'Invalid value for block_number: must be >= 0' END,
    CASE WHEN timestamp < 0 THEN 'Invalid value for timestamp: must be >= 0' END
  ], lambda x: x IS NOT NULL) AS errs
  FROM chain_txs
)
),
t AS (
  SELECT count(*) AS total_validations, count(*) FILTER (WHERE is_valid) AS passed_validations,
         CAST(coalesce(sum(len(errors)), 0) AS BIGINT) AS total_errors
  FROM c
),
m AS (SELECT e AS message, count(*) AS n FROM (SELECT unnest(errors) AS e FROM c) GROUP BY 1),
mm AS (SELECT count(*) AS unique_errors, map_from_entries(list((message, n))) AS error_counts FROM m)
SELECT total_validations, passed_validations, total_validations - passed_validations AS failed_validations,
  CASE WHEN total_validations > 0 THEN passed_validations / total_validations::DOUBLE ELSE 0.0 END AS success_rate,
  total_errors, unique_errors, coalesce(error_counts, MAP {}) AS error_counts
FROM t CROSS JOIN mm
