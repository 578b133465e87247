-- uses: run_settings, market_price_calendar
WITH lifetimes AS (
    SELECT blockchain, vtoken_address, min(deployment_date) AS first_day
    FROM market_price_calendar
    WHERE blockchain IS NOT NULL AND vtoken_address IS NOT NULL
    GROUP BY ALL
),
unpriced AS (
    SELECT *, day - (row_number() OVER (PARTITION BY blockchain, vtoken_address ORDER BY day))::INT AS island
    FROM (SELECT *, first_day + unnest(range(run_date - first_day + 1))::INT AS day FROM lifetimes, run_settings)
    ANTI JOIN (SELECT * FROM market_price_calendar WHERE price IS NOT NULL) USING (blockchain, vtoken_address, day)
),
gaps AS (
    SELECT blockchain, vtoken_address, min(day) AS from_day, max(day) AS to_day, count(*)::INT AS gap_days
    FROM unpriced
    GROUP BY blockchain, vtoken_address, island
)
SELECT
    *,
    (
        SELECT count(*) FROM lending_events
        WHERE chain = blockchain AND contract_address = vtoken_address AND evt_block_time::DATE BETWEEN from_day AND to_day
    ) AS event_count,
    coalesce((
        SELECT sum(interestaccumulated::DOUBLE) FROM accruals
        WHERE chain = blockchain AND contract_address = vtoken_address AND evt_block_time::DATE BETWEEN from_day AND to_day
    ), 0) AS interest_raw
FROM gaps
