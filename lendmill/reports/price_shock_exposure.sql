-- uses: run_settings, daily_market_info, holder_moves, open_debts
WITH latest AS (
    SELECT
        blockchain AS chain, vtoken_address AS contract_address,
        max(pool) AS pool, max(underlying_token) AS token, max(underlying_token_decimals) AS decimals,
        last(price ORDER BY day, price) FILTER (price IS NOT NULL) AS last_price,
        last(exchange_rate ORDER BY day, exchange_rate) FILTER (exchange_rate IS NOT NULL) AS last_rate
    FROM daily_market_info, run_settings
    WHERE coalesce(day <= run_date, true)
    GROUP BY ALL
),
supplies AS (
    SELECT chain, contract_address, holder AS account, sum(delta) AS vtokens
    FROM holder_moves, run_settings
    WHERE day <= run_date
    GROUP BY ALL
    HAVING vtokens >= 1e-6
),
positions AS (
    SELECT
        account, chain, [pool] AS pool_key, token, debt_raw,
        (if(debt_raw IS NULL, 0, debt_raw / 10 ** decimals) - if(vtokens IS NULL, 0, vtokens * last_rate)) * last_price AS owed
    FROM supplies
    FULL JOIN open_debts USING (chain, contract_address, account)
    JOIN latest USING (chain, contract_address)
),
scenarios AS (
    SELECT DISTINCT account, chain, pool_key, token AS underlying_token, unnest([-0.5, -0.25, -0.1, 0.25]::DOUBLE[]) AS price_change
    FROM positions
),
outcomes AS (
    SELECT
        account, chain, pool_key, underlying_token, price_change,
        bool_and(owed IS NOT NULL) AS is_valued,
        count(*) FILTER (owed IS NULL AND token IS NOT DISTINCT FROM underlying_token) AS unvalued,
        sum(owed) AS short_before,
        sum(owed * if(token IS NOT DISTINCT FROM underlying_token, 1 + price_change, 1)) AS short_after
    FROM positions
    JOIN scenarios USING (account, chain, pool_key)
    GROUP BY ALL
    HAVING count(debt_raw) > 0
)
SELECT
    run_date AS day, chain AS blockchain, pool_key[1] AS pool, underlying_token, price_change,
    count(*) AS borrowers,
    count(*) FILTER (is_valued AND short_after > 1e-5) AS short,
    count(*) FILTER (is_valued AND short_after > 1e-5 AND short_before <= 1e-5) AS newly_short,
    sum(if(is_valued, greatest(short_after, 0), 0)) AS shortfall_usd,
    count(*) FILTER (NOT is_valued) AS unvalued_borrowers,
    sum(unvalued)::BIGINT AS unvalued_positions
FROM outcomes, run_settings
GROUP BY ALL
