-- Reading the secured raw copies back gives exactly the rows that were written.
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
)
SELECT hash, sha256(from_address) AS from_address, sha256(to_address) AS to_address, value, gas_price, gas_used,
  block_number, timestamp, nonce, input, sha256('{' ||
    '''block_number'': ' || coalesce(CAST(block_number AS VARCHAR), 'None')
    || ', ' ||
    '''from_address'': ' || CASE WHEN from_address IS NULL THEN 'None' WHEN contains(from_address, '''') AND NOT contains(from_address, '"') THEN '"' || replace(replace(replace(replace(from_address, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ELSE '''' || replace(replace(replace(replace(replace(from_address, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), '''', '\''') || '''' END
    || ', ' ||
    '''gas_price'': ' || coalesce(CAST(gas_price AS VARCHAR), 'None')
    || ', ' ||
    '''gas_used'': ' || coalesce(CAST(gas_used AS VARCHAR), 'None')
    || ', ' ||
    '''hash'': ' || CASE WHEN hash IS NULL THEN 'None' WHEN contains(hash, '''') AND NOT contains(hash, '"') THEN '"' || replace(replace(replace(replace(hash, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ELSE '''' || replace(replace(replace(replace(replace(hash, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), '''', '\''') || '''' END
    || ', ' ||
    '''input'': ' || CASE WHEN input IS NULL THEN 'None' WHEN contains(input, '''') AND NOT contains(input, '"') THEN '"' || replace(replace(replace(replace(input, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ELSE '''' || replace(replace(replace(replace(replace(input, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), '''', '\''') || '''' END
    || ', ' ||
    '''nonce'': ' || coalesce(CAST(nonce AS VARCHAR), 'None')
    || ', ' ||
    '''timestamp'': ' || coalesce(CAST(timestamp AS VARCHAR), 'None')
    || ', ' ||
    '''to_address'': ' || CASE WHEN to_address IS NULL THEN 'None' WHEN contains(to_address, '''') AND NOT contains(to_address, '"') THEN '"' || replace(replace(replace(replace(to_address, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ELSE '''' || replace(replace(replace(replace(replace(to_address, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), '''', '\''') || '''' END
    || ', ' ||
    '''value'': ' || coalesce(CAST(value AS VARCHAR), 'None')
    || '}') AS audit_hash,
  substr(sha256(CAST(timestamp AS VARCHAR)), 1, 16) AS encrypted_at,
  CAST(timezone('UTC', to_timestamp(timestamp)) AS DATE) AS date
FROM cur
