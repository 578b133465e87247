WITH fees AS (
    SELECT
        date_trunc('month', block_date)::DATE AS month_start,
        borrower,
        round(sum(ifnull(reserve_fee_usd, 0) + ifnull(liquidation_fee_usd, 0)), 2) AS fee_usd
    FROM (SELECT DISTINCT * FROM fees_paid WHERE borrower IS NOT NULL)
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER largest_first AS fee_rank,
    sum(fee_usd) OVER largest_first / sum(fee_usd) OVER (PARTITION BY month_start) AS cumulative_share
FROM fees
WHERE fee_usd > 0
WINDOW largest_first AS (PARTITION BY month_start ORDER BY fee_usd DESC)
