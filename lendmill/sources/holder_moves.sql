-- uses: receipt_transfer_logs
SELECT *, block_time::DATE AS day
FROM (
    SELECT chain, contract_address, to_address AS holder, block_time, amount AS delta FROM receipt_transfer_logs
    UNION ALL
    SELECT chain, contract_address, from_address, block_time, -amount FROM receipt_transfer_logs
)
WHERE holder <> contract_address AND holder <> '0x0000000000000000000000000000000000000000'
