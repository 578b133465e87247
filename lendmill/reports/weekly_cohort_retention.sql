-- uses: run_settings, normalized_events
WITH visits AS (
    SELECT DISTINCT account, date_trunc('week', day)::DATE AS week
    FROM normalized_events, run_settings
    WHERE account IS NOT NULL AND amount > 0 AND day <= run_date
),
chances AS (
    SELECT account, cohort_week, unnest(range((run_date - cohort_week) // 7 + 1))::INT AS weeks_later
    FROM (SELECT account, min(week) AS cohort_week FROM visits GROUP BY ALL), run_settings
)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(week) AS retained, count(week) / count(*) AS retention
FROM chances
LEFT JOIN visits ON visits.account = chances.account AND week = cohort_week + 7 * weeks_later
GROUP BY ALL
