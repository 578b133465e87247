-- uses: daily_market_stats
SELECT
    day,
    grain,
    if(grain = 'protocol', NULL, market_chain) AS blockchain,
    if(grain = 'pool', market_pool, NULL) AS pool,
    count(*) AS market_count,
    count(*) - count(supplied) AS unvalued_markets,
    ifnull(sum(supplied), 0) AS usd_supply,
    ifnull(sum(borrowed), 0) AS usd_borrows,
    sum(reserves) AS reserve_revenue,
    sum(seized) AS liquidation_revenue
FROM (
    SELECT
        blockchain AS market_chain, pool AS market_pool, vtoken_address, day,
        avg(usd_supply) AS supplied, avg(usd_borrows) AS borrowed, avg(reserve_revenue) AS reserves, avg(liquidation_revenue) AS seized
    FROM daily_market_stats
    GROUP BY ALL
), unnest(['pool', 'chain', 'protocol']) AS grains(grain)
GROUP BY ALL
