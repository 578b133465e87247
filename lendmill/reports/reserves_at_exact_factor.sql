WITH factored AS (
    SELECT
        *,
        (
            SELECT last(newreservefactormantissa ORDER BY change.evt_block_time, change.evt_index, newreservefactormantissa)::DOUBLE / 1e18
            FROM parameter_events change
            WHERE evt_name = 'reserve_factor'
                AND newreservefactormantissa IS NOT NULL
                AND change.chain = accrual.chain
                AND change.contract_address = accrual.contract_address
                AND change.evt_block_time <= accrual.evt_block_time
        ) AS factor
    FROM (
        SELECT * FROM accruals
        QUALIFY row_number() OVER (PARTITION BY chain, evt_block_number, evt_index ORDER BY ingested_at, source_table) = 1
    ) accrual
    WHERE interestaccumulated IS NOT NULL
)
SELECT
    chain,
    contract_address,
    evt_block_time::DATE AS day,
    sum(interestaccumulated::DOUBLE) AS interest_raw,
    sum(interestaccumulated::DOUBLE * factor) AS reserves_raw,
    count(*) - count(factor) AS without_factor
FROM factored
GROUP BY ALL
