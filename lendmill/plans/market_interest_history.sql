WITH daily AS (
    SELECT
        chain,
        contract_address,
        evt_block_time::DATE AS day,
        count(*) AS accrual_count,
        avg(totalborrows::DOUBLE) AS mean_borrows_raw,
        sum(interestaccumulated::DOUBLE) AS interest_raw
    FROM accruals
    GROUP BY ALL
)
SELECT *, sum(interest_raw) OVER market AS interest_raw_acum, lead(day) OVER market AS next_update_day
FROM daily
WINDOW market AS (PARTITION BY chain, contract_address ORDER BY day)
