-- uses: run_settings, normalized_events
WITH visits AS (
    SELECT DISTINCT unnest([chain, 'all']) AS scope, account, day AS active_day
    FROM normalized_events
    WHERE account IS NOT NULL AND amount > 0
),
spans AS (
    SELECT *, active_day + days_ago::INT AS day
    FROM (SELECT *, min(active_day) OVER (PARTITION BY scope, account) AS first_active_day FROM visits), range(30) AS ago(days_ago)
)
SELECT
    scope,
    day,
    count(DISTINCT account) FILTER (days_ago < 1) AS active_1d,
    count(DISTINCT account) FILTER (days_ago < 7) AS active_7d,
    count(DISTINCT account) AS active_30d,
    count(DISTINCT account) FILTER (first_active_day = day) AS new_users
FROM (
    SELECT scope, first_day + unnest(range(run_date - first_day + 1))::INT AS day
    FROM (SELECT scope, min(active_day) AS first_day FROM visits GROUP BY ALL), run_settings
)
LEFT JOIN spans USING (scope, day)
GROUP BY scope, day
