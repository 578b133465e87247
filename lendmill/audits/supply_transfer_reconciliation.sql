-- uses: lending_logs, market_tokens, receipt_transfer_logs
WITH decoded AS (
    SELECT
        chain, contract_address, evt_tx_hash AS tx_hash, if(action = 'supply', 'issue', 'return') AS direction,
        min(day) AS event_day, sum(tokens::DOUBLE / 1e8) AS event_vtokens
    FROM lending_logs
    SEMI JOIN market_tokens USING (chain, contract_address)
    WHERE tokens > 0
    GROUP BY ALL
),
moved AS (
    SELECT chain, contract_address, tx_hash, direction, min(block_time::DATE) AS transfer_day, sum(amount) AS transfer_vtokens
    FROM (
        SELECT *, 'issue' AS direction FROM receipt_transfer_logs WHERE from_address = contract_address
        UNION ALL
        SELECT *, 'return' FROM receipt_transfer_logs WHERE to_address = contract_address
    )
    GROUP BY ALL
)
SELECT
    chain, contract_address, tx_hash, direction, least(event_day, transfer_day) AS day, event_vtokens, transfer_vtokens,
    CASE WHEN event_day IS NULL THEN 'no_event' WHEN transfer_day IS NULL THEN 'no_transfer' ELSE 'differs' END AS status
FROM decoded
FULL JOIN moved USING (chain, contract_address, tx_hash, direction)
WHERE coalesce(abs(event_vtokens - transfer_vtokens) > 1e-9 * greatest(event_vtokens, transfer_vtokens), true)
