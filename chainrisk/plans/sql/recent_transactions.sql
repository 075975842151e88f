-- Rows of the trailing 24-hour block range (300 blocks per hour) before the largest block.
SELECT t.* FROM chain_txs t, (SELECT max(block_number) AS head FROM chain_txs) h
WHERE t.block_number BETWEEN greatest(h.head - 7200, 0) AND h.head
