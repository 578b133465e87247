-- uses: run_settings, daily_market_info, all_user_transactions, position_daily_flows, position_debt_history
WITH positions AS (
    SELECT
        "user", chain AS blockchain, vtoken_address, vtoken, underlying_token, underlying_token_address, pool,
        min(evt_block_date) AS first_day
    FROM all_user_transactions
    WHERE "user" IS NOT NULL AND vtoken IS NOT NULL AND pool IS NOT NULL
    GROUP BY ALL
),
position_days AS (
    SELECT *, first_day + unnest(range(run_date - first_day + 1))::INT AS day FROM positions, run_settings
),
debt_days AS (
    SELECT "user", vtoken_address, borrow_balance_raw, day + unnest(range(coalesce(next_update_day, run_date + 1) - day))::INT AS day
    FROM position_debt_history, run_settings
)
SELECT
    "user", day, blockchain, vtoken_address, vtoken, underlying_token, underlying_token_address, pool,
    num_txs, daily_supply, daily_redeem, daily_borrow, daily_repay, net_daily_supply, net_daily_borrow,
    net_vtoken_flow * exchange_rate AS net_daily_flow,
    total_supply,
    total_borrow,
    vtoken_balance * exchange_rate AS supply_balance,
    round(supply_balance * price, 3) AS supply_balance_usd,
    borrow_balance_raw / 10 ** underlying_token_decimals AS borrow_balance,
    round(borrow_balance * price, 3) AS borrow_balance_usd
FROM position_days
ASOF LEFT JOIN (SELECT "user", vtoken_address, day, total_supply, total_borrow, vtoken_balance FROM position_daily_flows) USING ("user", vtoken_address, day)
LEFT JOIN (SELECT * EXCLUDE (total_supply, total_borrow, vtoken_balance) FROM position_daily_flows) USING ("user", vtoken_address, day)
LEFT JOIN (SELECT vtoken_address, day, exchange_rate, price, underlying_token_decimals FROM daily_market_info) USING (vtoken_address, day)
LEFT JOIN debt_days USING ("user", vtoken_address, day)
