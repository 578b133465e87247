-- uses: holder_daily_balances
SELECT chain, contract_address, holder, min(day) AS first_day, count(*) AS overdrawn_days, min(balance) AS lowest_balance
FROM holder_daily_balances
WHERE balance < -1e-9 * debits
GROUP BY ALL
