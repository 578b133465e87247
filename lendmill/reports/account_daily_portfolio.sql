-- uses: distinct_positions
SELECT
    "user",
    day,
    count(*) AS positions,
    count(DISTINCT blockchain) AS chains,
    sum(supplied) AS supply_usd,
    sum(owed) AS borrow_usd,
    sum(supplied) - sum(owed) AS net_usd,
    sum(owed) / nullif(sum(supplied), 0) AS debt_ratio
FROM distinct_positions
GROUP BY ALL
