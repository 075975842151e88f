-- SHA-256 of each landed record written as a name-sorted Python dict literal.
SELECT hash, landed_at, sha256('{' ||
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
    || '}') AS audit_hash
FROM chain_txs
