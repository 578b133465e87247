-- uses: run_settings, holder_moves, market_tokens, exchange_rate_history
WITH rates AS (
    SELECT
        chain, contract_address, exchange_rate_raw / 10 ** (decimals + 10) AS rate,
        if(day = min(day) OVER (PARTITION BY chain, contract_address), DATE '0001-01-01', day) AS day
    FROM exchange_rate_history
    JOIN market_tokens USING (chain, contract_address)
    WHERE rate IS NOT NULL
),
months AS (
    SELECT chain, contract_address, holder, unnest(generate_series(first_month, run_date, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT chain, contract_address, holder, date_trunc('month', min(day)) AS first_month FROM holder_moves GROUP BY ALL), run_settings
),
totals AS (
    SELECT
        chain, contract_address, holder, month_start,
        sum(if(day < month_start, delta, 0)) AS opening,
        sum(if(day >= month_start AND delta > 0, delta * rate, 0)) AS received,
        sum(if(day >= month_start AND delta < 0, -delta * rate, 0)) AS sent,
        sum(delta) AS closing
    FROM (FROM holder_moves ASOF JOIN rates USING (chain, contract_address, day))
    JOIN months USING (chain, contract_address, holder)
    WHERE day <= last_day(month_start)
    GROUP BY chain, contract_address, holder, month_start
    HAVING max(day) >= month_start OR opening >= 1e-6
)
SELECT
    chain, contract_address, holder, month_start, opening_value, received, sent, closing * rate AS closing_value,
    closing_value + sent - opening_value - received AS interest_earned
FROM (
    SELECT * EXCLUDE (day, rate), opening * rate AS opening_value, last_day(month_start) AS day
    FROM (SELECT *, month_start - 1 AS day FROM totals) ASOF JOIN rates USING (chain, contract_address, day)
)
ASOF JOIN rates USING (chain, contract_address, day)
