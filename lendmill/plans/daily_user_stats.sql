-- uses: position_daily_balances, membership_history, account_interval_days, fee_days
WITH live AS (
    SELECT * FROM position_daily_balances
    WHERE greatest(supply_balance_usd, borrow_balance_usd, daily_supply, daily_redeem, daily_repay) > 0
),
fees AS (
    SELECT *, borrower AS "user", contract_address AS vtoken_address, (day = block_date)::INT AS paid_today FROM fee_days
),
statuses AS (
    SELECT * RENAME (chain AS blockchain, user_address AS "user") FROM account_interval_days
)
SELECT
    live.*,
    ifnull(interest_paid * paid_today, 0) AS daily_interest_paid,
    ifnull(interest_paid_usd * paid_today, 0) AS daily_interest_paid_usd,
    ifnull(cum_interest_paid, 0) AS cum_interest_paid,
    ifnull(cum_interest_paid_usd, 0) AS cum_interest_paid_usd,
    ifnull(reserve_fee_usd * paid_today, 0) AS daily_reserve_fee_usd,
    ifnull(cum_reserve_fee_usd, 0) AS cum_reserve_fee_usd,
    ifnull(liquidation_fee_usd * paid_today, 0) AS daily_liquidation_fee_usd,
    ifnull(cum_liquidation_fee_usd, 0) AS cum_liquidation_fee_usd,
    if(greatest(daily_supply, daily_redeem, daily_repay) > 0, 1, 0) AS active,
    if(daily_supply > 0, 1, 0) AS active_supply,
    if(daily_redeem > 0, 1, 0) AS active_redeem,
    if(daily_borrow > 0, 1, 0) AS active_borrow,
    if(daily_repay > 0, 1, 0) AS active_repay,
    ifnull(prime_user, 0) AS prime_user,
    ifnull(stakes, 0) AS vault_staker,
    ifnull(registered, 0) AS safe_multisig,
    ifnull(emode_flag, 0) AS emode_user,
    ifnull(pool_id, 0) AS emode_group
FROM live
ASOF LEFT JOIN (SELECT chain AS blockchain, user_address AS "user", day, prime_user FROM membership_history) USING (blockchain, "user", day)
LEFT JOIN fees USING ("user", vtoken_address, day)
LEFT JOIN (SELECT blockchain, "user", day, 1 AS stakes FROM statuses WHERE feed = 'vault' AND staked_amount > 0) USING (blockchain, "user", day)
LEFT JOIN (SELECT blockchain, "user", day, emode_flag, pool_id FROM statuses WHERE feed = 'emode') USING (blockchain, "user", day)
LEFT JOIN (SELECT chain AS blockchain, user_address AS "user", 1 AS registered FROM account_events WHERE evt_name = 'multisig') USING (blockchain, "user")
