-- Balance snapshots with the address masked to its first and last four characters.
SELECT CASE WHEN address IS NULL THEN NULL
            WHEN length(address) > 8 THEN left(address, 4) || repeat('*', length(address) - 8) || right(address, 4)
            ELSE repeat('*', length(address)) END AS address,
       balance, block_number, fetched_at
FROM address_balances
