SELECT
    table_name,
    chain,
    day,
    count(*) AS row_count,
    count(*) FILTER (ingested_at::DATE > day) AS late_rows,
    count(*) FILTER (ingested_at::DATE > day + 2) AS missed_rows,
    max(ingested_at::DATE - day)::INT AS max_lag_days
FROM (
    SELECT 'lending_events' AS table_name, chain, evt_block_time::DATE AS day, ingested_at FROM lending_events
    UNION ALL SELECT 'token_transfers', chain, block_time::DATE, ingested_at FROM token_transfers
    UNION ALL SELECT 'accruals', chain, evt_block_time::DATE, ingested_at FROM accruals
    UNION ALL SELECT 'rate_calls', chain, call_block_date, ingested_at FROM rate_calls
)
GROUP BY ALL
