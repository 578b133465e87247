-- uses: run_settings, normalized_events
SELECT chain, contract_address, account, day, evt_block_time, evt_index, debt::DOUBLE AS debt_raw
FROM normalized_events, run_settings
WHERE action IN ('borrow', 'repay') AND account IS NOT NULL AND day <= run_date
QUALIFY debt > 0 AND 1 = row_number() OVER (
    PARTITION BY chain, contract_address, account ORDER BY evt_block_time DESC, evt_index DESC, debt DESC NULLS LAST
)
