-- uses: daily_market_info, market_supply_history
WITH valued AS (
    SELECT blockchain, vtoken_address, day, max(exchange_rate) AS r, max(price) AS p
    FROM daily_market_info
    WHERE blockchain IS NOT NULL AND vtoken_address IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
    HAVING r IS NOT NULL AND p IS NOT NULL
), factors AS (
    SELECT valued.*, coalesce(arg_max(vtoken_supply, history.day), 0) AS q
    FROM valued
    LEFT JOIN market_supply_history history
        ON chain = blockchain AND contract_address = vtoken_address AND history.day <= valued.day
    GROUP BY ALL
), paired AS (
    SELECT *, lag(day) OVER market AS previous_day, lag(q) OVER market AS q0, lag(r) OVER market AS r0,
        lag(p) OVER market AS p0
    FROM factors
    WINDOW market AS (PARTITION BY blockchain, vtoken_address ORDER BY day)
)
SELECT
    blockchain,
    vtoken_address,
    day,
    previous_day,
    q0 * r0 * p0 AS opening_usd,
    (q - q0) * r0 * p0 AS flow_usd,
    q * (r - r0) * p0 AS interest_usd,
    q * r * (p - p0) AS price_usd,
    q * r * p AS closing_usd
FROM paired
WHERE previous_day IS NOT NULL
