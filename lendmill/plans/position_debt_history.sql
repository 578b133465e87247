-- uses: normalized_events
SELECT
    chain,
    contract_address AS vtoken_address,
    account AS "user",
    day,
    last(debt ORDER BY evt_block_time, evt_index, debt NULLS FIRST)::DOUBLE AS borrow_balance_raw,
    lead(day) OVER (PARTITION BY chain, contract_address, account ORDER BY day) AS next_update_day
FROM normalized_events
WHERE action IN ('borrow', 'repay') AND account IS NOT NULL
GROUP BY chain, contract_address, account, day
