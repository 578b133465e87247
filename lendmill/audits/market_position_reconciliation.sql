-- uses: daily_market_stats, daily_user_stats
WITH totals AS (
    SELECT
        blockchain, vtoken_address, day, token_supply, token_borrows,
        count("user") AS positions, ifnull(sum(held), 0) AS users_supply, ifnull(sum(owed), 0) AS users_borrows
    FROM (
        SELECT blockchain, vtoken_address, day, avg(token_supply) AS token_supply, avg(token_borrows) AS token_borrows
        FROM daily_market_stats
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT "user", blockchain, vtoken_address, day, max(supply_balance) AS held, max(borrow_balance) AS owed
        FROM daily_user_stats
        GROUP BY ALL
    ) USING (blockchain, vtoken_address, day)
    GROUP BY ALL
)
SELECT
    *,
    if(token_supply > 0, users_supply / token_supply, NULL) AS supply_coverage,
    if(token_borrows > 0, users_borrows / token_borrows, NULL) AS borrow_coverage
FROM totals
