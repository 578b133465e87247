SELECT
    chain,
    contract_address,
    evt_block_date AS day,
    avg(newreservefactormantissa::DOUBLE) / 1e18 AS reserve_factor,
    lead(evt_block_date) OVER (PARTITION BY chain, contract_address ORDER BY evt_block_date) AS next_update_day
FROM parameter_events
WHERE evt_name = 'reserve_factor'
GROUP BY chain, contract_address, evt_block_date
