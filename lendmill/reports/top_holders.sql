-- uses: run_settings, holder_daily_balances
SELECT
    chain,
    contract_address,
    day AS snapshot_day,
    (row_number() OVER (PARTITION BY chain, contract_address, day ORDER BY balance DESC, holder))::INT AS place,
    holder,
    balance,
    balance / sum(balance) OVER (PARTITION BY chain, contract_address, day) AS supply_share
FROM holder_daily_balances, run_settings
WHERE day >= history_start AND day = last_day(day) AND balance >= 1e-6
QUALIFY place <= 10
