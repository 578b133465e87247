-- uses: daily_market_stats
WITH months AS (
    SELECT
        blockchain, vtoken_address, date_trunc('month', day)::DATE AS month_start,
        sum(reserves) AS reserve_revenue, sum(seized) AS liquidation_revenue, sum(reserves + seized) AS total_revenue
    FROM (
        SELECT blockchain, vtoken_address, day, avg(reserve_revenue) AS reserves, avg(liquidation_revenue) AS seized
        FROM daily_market_stats
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    this.*,
    this.total_revenue / nullif(sum(this.total_revenue) OVER (PARTITION BY this.month_start), 0) AS revenue_share,
    earlier.total_revenue AS previous_total
FROM months this
LEFT JOIN months earlier
    ON earlier.blockchain = this.blockchain
    AND earlier.vtoken_address = this.vtoken_address
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
