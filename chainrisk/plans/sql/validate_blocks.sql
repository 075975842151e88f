-- Every landed block row with its rule errors and transaction count.
SELECT number, landed_at, len(errs) = 0 AS is_valid, errs AS errors,
       CAST(coalesce(len(transactions), 0) AS INTEGER) AS transaction_count
FROM (
  SELECT *, list_filter([
    CASE WHEN number IS NULL THEN 'Missing required field: number' END,
    CASE WHEN hash IS NULL THEN 'Missing required field: hash' END,
    CASE WHEN timestamp IS NULL THEN 'Missing required field: timestamp' END,
    CASE WHEN gas_limit IS NULL THEN 'Missing required field: gas_limit' END,
    CASE WHEN gas_used IS NULL THEN 'Missing required field: gas_used' END,
    CASE WHEN number < 0 THEN 'Invalid value for number: must be >= 0' END,
    CASE WHEN hash IS NOT NULL AND NOT regexp_full_match(hash, '0x[a-fA-F0-9]{64}')
         THEN 'Invalid format for hash: does not match pattern ^0x[a-fA-F0-9]{64}$' END,
    CASE WHEN timestamp < 0 THEN 'Invalid value for timestamp: must be >= 0' END,
    CASE WHEN gas_limit < 0 THEN 'Invalid value for gas_limit: must be >= 0' END,
    CASE WHEN gas_used < 0 THEN 'Invalid value for gas_used: must be >= 0' END
  ], lambda x: x IS NOT NULL) AS errs
  FROM chain_blocks
)
