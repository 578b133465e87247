SELECT
    chain,
    contract_address,
    evt_block_date AS day,
    max(newprotocolseizesharemantissa)::DOUBLE / 1e18 AS seize_share,
    lead(evt_block_date) OVER (PARTITION BY chain, contract_address ORDER BY evt_block_date) AS next_update_day
FROM parameter_events
WHERE evt_name = 'seize_share'
GROUP BY chain, contract_address, evt_block_date
