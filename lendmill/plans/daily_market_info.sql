-- uses: priced_market_days, exchange_rate_history, reserve_factor_history, seize_share_history, comptroller_history, liquidation_incentive_history
WITH in_force AS (
    SELECT calendar.*, exchange_rate_raw, reserve_factor, seize_share, comptroller
    FROM (SELECT *, blockchain AS chain, vtoken_address AS contract_address FROM priced_market_days) calendar
    ASOF LEFT JOIN exchange_rate_history USING (chain, contract_address, day)
    ASOF LEFT JOIN reserve_factor_history USING (chain, contract_address, day)
    ASOF LEFT JOIN seize_share_history USING (chain, contract_address, day)
    ASOF LEFT JOIN comptroller_history USING (chain, contract_address, day)
)
SELECT
    market.* EXCLUDE (listed_pool, chain, contract_address, exchange_rate_raw, reserve_factor, seize_share, comptroller),
    exchange_rate_raw / 10 ** (underlying_token_decimals + 10) AS exchange_rate,
    reserve_factor,
    coalesce(seize_share, round((liquidation_mantissa - 1) / 2, 6), 0) AS liquidation_seize_share,
    market.comptroller,
    liquidation_mantissa
FROM in_force market
LEFT JOIN liquidation_incentive_history incentive
    ON market.day BETWEEN incentive.day AND coalesce(incentive.next_update_day - 1, market.day)
    AND CASE
        WHEN incentive.vtoken_address IS NULL THEN incentive.comptroller = market.comptroller
        WHEN blockchain = 'bnb' AND listed_pool = 'Core' THEN incentive.vtoken_address = market.vtoken_address
        WHEN NOT (blockchain = 'bnb' AND listed_pool = 'Core') THEN incentive.comptroller = market.comptroller
    END
