-- uses: normalized_events
SELECT
    source_table,
    evt_name,
    CASE
        WHEN evt_name NOT IN ('mint', 'mint_behalf', 'redeem', 'borrow', 'repay') THEN 'unknown_kind'
        WHEN blockchain IS NULL THEN 'unlisted_market'
        WHEN day < deployed_on THEN 'before_deployment'
        WHEN account IS NULL THEN 'missing_account'
        WHEN amount IS NULL OR if(action IN ('borrow', 'repay'), accountborrows, tokens) IS NULL THEN 'missing_value'
        WHEN amount <= 0 THEN 'not_positive'
        ELSE 'valid'
    END AS verdict,
    count(*) AS row_count,
    min(day) AS first_day,
    max(day) AS last_day
FROM normalized_events
LEFT JOIN (SELECT blockchain, vtoken_contract_address, min(deployment_date) AS deployed_on FROM markets GROUP BY ALL)
    ON blockchain = chain AND vtoken_contract_address = contract_address
GROUP BY ALL
