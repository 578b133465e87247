WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY evt_block_time, evt_index, source_table, chain, newcomptroller NULLS FIRST) AS sequence_number
    FROM parameter_events
    WHERE evt_name = 'comptroller'
)
SELECT
    chain,
    contract_address,
    evt_block_date AS day,
    last(newcomptroller ORDER BY sequence_number) AS comptroller,
    lead(evt_block_date) OVER (PARTITION BY chain, contract_address ORDER BY evt_block_date) AS next_update_day
FROM numbered
WHERE sequence_number IN (SELECT max(sequence_number) FROM numbered GROUP BY source_table, contract_address)
GROUP BY chain, contract_address, evt_block_date
