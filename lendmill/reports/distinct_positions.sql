-- uses: daily_user_stats
SELECT
    "user", blockchain, vtoken_address, day,
    greatest(max(supply_balance_usd), 0) AS supplied,
    greatest(max(borrow_balance_usd), 0) AS owed,
    max(COLUMNS('^(daily_interest_paid_usd|active|prime_user|vault_staker|safe_multisig|emode_user)$'))
FROM daily_user_stats
GROUP BY ALL
