-- uses: normalized_events, ledger_actions
WITH added AS (
    SELECT action, chain, evt_block_time, evt_block_number, account, contract_address, evt_tx_hash, amount, tokens::DOUBLE
    FROM normalized_events
    WHERE amount > 0 AND source_table = 'bnb_delegate'
),
old_ledger AS (SELECT * FROM ledger_actions EXCEPT ALL SELECT * FROM added),
marked AS (
    SELECT
        *,
        bool_or(was_there) OVER (
            PARTITION BY action, chain, evt_block_time, evt_block_number, "user", vtoken_address, tx_hash, amount, amount_vtoken
        ) AS known
    FROM (SELECT *, true AS was_there FROM old_ledger UNION ALL SELECT *, false FROM added)
)
SELECT
    chain,
    vtoken_address,
    action,
    count(*) FILTER (was_there) AS old_rows,
    count(*) AS new_rows,
    count(*) FILTER (NOT known) AS recovered_rows,
    count(*) FILTER (known AND NOT was_there) AS doubled_rows,
    min(evt_block_time::DATE) FILTER (NOT was_there) AS first_changed_day,
    max(evt_block_time::DATE) FILTER (NOT was_there) AS last_changed_day
FROM marked
GROUP BY ALL
