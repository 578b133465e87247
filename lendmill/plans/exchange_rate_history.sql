SELECT
    chain,
    contract_address,
    call_block_date AS day,
    count(*) AS calls,
    avg(output_0::DOUBLE) AS exchange_rate_raw,
    lead(call_block_date) OVER (PARTITION BY chain, contract_address ORDER BY call_block_date) AS next_update_day
FROM rate_calls
WHERE call_success
GROUP BY chain, contract_address, call_block_date
