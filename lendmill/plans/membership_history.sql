SELECT
    chain,
    user_address,
    evt_block_time::DATE AS day,
    (last(evt_name ORDER BY evt_block_time, evt_index, evt_name = 'prime_burn') = 'prime_mint')::INT AS prime_user,
    lead(evt_block_time::DATE) OVER (PARTITION BY chain, user_address ORDER BY evt_block_time::DATE) AS next_update_day
FROM account_events
WHERE evt_name IN ('prime_mint', 'prime_burn') AND user_address IS NOT NULL
GROUP BY chain, user_address, evt_block_time::DATE
