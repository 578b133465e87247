-- uses: run_settings, holder_daily_balances
WITH ranked AS (
    SELECT
        *,
        count(*) OVER snapshot_rows AS n,
        sum(balance) OVER snapshot_rows AS total,
        row_number() OVER largest_first AS place,
        sum(balance) OVER largest_first AS held_so_far,
        balance - lead(balance) OVER largest_first AS step_down
    FROM holder_daily_balances, run_settings
    WHERE day >= history_start AND isodow(day) = 7 AND balance >= 1e-6
    WINDOW
        snapshot_rows AS (PARTITION BY chain, contract_address, day),
        largest_first AS (PARTITION BY chain, contract_address, day ORDER BY balance DESC, holder)
)
SELECT
    chain,
    contract_address,
    day AS snapshot_day,
    count(*) AS holders,
    sum(balance) AS total_balance,
    sum((balance / total) ** 2) AS herfindahl,
    ifnull(sum(step_down * place * (n - place) / (n * total)), 0) AS gini,
    min(place) FILTER (held_so_far > total / 2) AS majority_holders
FROM ranked
GROUP BY ALL
