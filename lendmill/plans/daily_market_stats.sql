-- uses: daily_market_info, market_supply_history, market_interest_history, daily_liquidation_totals
WITH valued AS (
    SELECT
        blockchain,
        day,
        vtoken,
        vtoken_address,
        underlying_token,
        underlying_token_address,
        pool,
        vtoken_supply * exchange_rate AS token_supply,
        token_supply * price AS usd_supply,
        mean_borrows_raw / unit AS token_borrows,
        token_borrows * price AS usd_borrows,
        coalesce(interest_raw / unit * price * reserve_factor * earns::INT, 0) AS reserve_revenue,
        coalesce(liquidation_protocol_fee, 0) AS liquidation_revenue,
        token_supply - token_borrows AS token_liquidity,
        usd_supply - usd_borrows AS usd_liquidity
    FROM (
        SELECT
            *,
            blockchain AS chain,
            vtoken_address AS contract_address,
            10 ** underlying_token_decimals AS unit,
            vtoken_address <> '0xc3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3c3' AS earns
        FROM daily_market_info
    )
    ASOF JOIN market_supply_history USING (chain, contract_address, day)
    ASOF LEFT JOIN (SELECT chain, contract_address, day, mean_borrows_raw FROM market_interest_history) USING (chain, contract_address, day)
    LEFT JOIN (SELECT chain, contract_address, day, interest_raw FROM market_interest_history) USING (chain, contract_address, day)
    LEFT JOIN daily_liquidation_totals USING (chain, vtoken_address, day)
    WHERE vtoken_supply IS NOT NULL
)
SELECT
    *,
    sum(reserve_revenue) OVER so_far AS reserve_revenue_acum,
    sum(liquidation_revenue) OVER so_far AS liquidation_revenue_acum
FROM valued
WINDOW so_far AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
