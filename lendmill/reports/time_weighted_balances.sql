-- uses: run_settings, holder_moves
WITH holdings AS (
    SELECT
        chain, contract_address, holder,
        epoch(block_time) AS since,
        lead(epoch(block_time)) OVER in_time AS till,
        sum(sum(delta)) OVER in_time AS balance
    FROM holder_moves
    GROUP BY chain, contract_address, holder, block_time
    WINDOW in_time AS (PARTITION BY chain, contract_address, holder ORDER BY block_time)
),
months AS (
    SELECT month_start::DATE AS month_start, epoch(month_start) AS opens, epoch(month_start + INTERVAL 1 MONTH) AS closes
    FROM (
        SELECT unnest(generate_series((SELECT date_trunc('month', min(day)) FROM holder_moves), run_date, INTERVAL 1 MONTH)) AS month_start
        FROM run_settings
    )
)
SELECT
    chain, contract_address, holder, month_start,
    sum(balance * (least(till, closes) - greatest(since, opens)) / (closes - opens)) AS average_balance,
    max(balance) AS peak_balance
FROM holdings
JOIN months ON greatest(since, opens) < least(till, closes)
WHERE balance > 0
GROUP BY ALL
HAVING average_balance >= 1e-6
