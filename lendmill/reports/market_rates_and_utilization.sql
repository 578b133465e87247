-- uses: market_interest_history, market_supply_history, exchange_rate_history
WITH rates AS (SELECT * FROM exchange_rate_history WHERE exchange_rate_raw IS NOT NULL)
SELECT
    chain,
    contract_address,
    day,
    if(vtoken_supply * rate_now > 0, mean_borrows_raw / (vtoken_supply * 1e8 * rate_now / 1e18), NULL) AS utilization,
    if(mean_borrows_raw > 0, 365 * interest_raw / mean_borrows_raw, NULL) AS borrow_apr,
    if(rate_then > 0, (rate_now / rate_then - 1) * 365 / 7, NULL) AS supply_apr
FROM (SELECT *, day - 7 AS week_before FROM market_interest_history)
ASOF LEFT JOIN market_supply_history USING (chain, contract_address, day)
ASOF LEFT JOIN (SELECT chain, contract_address, day, exchange_rate_raw AS rate_now FROM rates) USING (chain, contract_address, day)
ASOF LEFT JOIN (SELECT chain, contract_address, day AS week_before, exchange_rate_raw AS rate_then FROM rates) USING (chain, contract_address, week_before)
