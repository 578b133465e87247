-- uses: run_settings, fee_days, account_interval_days
WITH covered AS (
    SELECT feed, scope, user_address, day, count(*) AS covering_rows
    FROM (
        SELECT 'fees' AS feed, contract_address AS scope, borrower AS user_address, day FROM fee_days
        UNION ALL
        SELECT feed, chain, user_address, day FROM account_interval_days WHERE feed IN ('vault', 'emode')
    )
    WHERE scope IS NOT NULL AND user_address IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT feed, scope, user_address, day, ifnull(covering_rows, 0) AS covering_rows
    FROM (
        SELECT *, first_day + unnest(range(run_date - first_day + 1))::INT AS day
        FROM (SELECT feed, scope, user_address, min(day) AS first_day FROM covered GROUP BY ALL), run_settings
    )
    LEFT JOIN covered USING (feed, scope, user_address, day)
)
SELECT feed, scope, user_address, min(day) AS from_day, max(day) AS to_day, covering_rows
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY feed, scope, user_address, covering_rows ORDER BY day))::INT AS island
    FROM days
    WHERE covering_rows <> 1
)
GROUP BY feed, scope, user_address, covering_rows, island
