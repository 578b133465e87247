WITH copies AS (
    SELECT *, count(DISTINCT source_table) OVER (PARTITION BY chain, contract_address, kind, log) > 1 AS overlapping
    FROM (
        SELECT chain, contract_address, evt_name AS kind, evt_tx_hash || '/' || evt_index AS log, source_table, evt_block_time FROM lending_events
        UNION ALL
        SELECT chain, contract_address, 'accrual', evt_block_number || '/' || evt_index, source_table, evt_block_time FROM accruals
    )
)
SELECT
    chain,
    contract_address,
    kind,
    count(*) AS row_count,
    count(DISTINCT log) AS logs,
    count(DISTINCT log) FILTER (overlapping) AS multi_source_logs,
    count(*) - count(DISTINCT (log, source_table)) AS redelivered_rows,
    min(evt_block_time::DATE) FILTER (overlapping) AS first_overlap_day,
    max(evt_block_time::DATE) FILTER (overlapping) AS last_overlap_day
FROM copies
GROUP BY ALL
