-- uses: run_settings, open_debts
WITH accrual_logs AS (
    SELECT * FROM accruals
    QUALIFY row_number() OVER (PARTITION BY chain, evt_block_number, evt_index ORDER BY ingested_at, source_table) = 1
)
SELECT
    chain,
    contract_address,
    account AS borrower,
    day AS reported_on,
    debt_raw AS reported_debt_raw,
    debt_raw * coalesce((
        SELECT product(totalborrows::DOUBLE / (totalborrows::DOUBLE - interestaccumulated::DOUBLE))
        FROM accrual_logs accrual
        WHERE accrual.chain = debt.chain
            AND accrual.contract_address = debt.contract_address
            AND (accrual.evt_block_time, accrual.evt_index) > (debt.evt_block_time, debt.evt_index)
            AND accrual.evt_block_time::DATE <= run_date
            AND 0 < interestaccumulated AND interestaccumulated < totalborrows
    ), 1) AS accrued_debt_raw
FROM open_debts debt, run_settings
