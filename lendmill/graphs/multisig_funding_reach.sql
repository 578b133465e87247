-- uses: peer_transfers
WITH RECURSIVE origins AS (SELECT chain, user_address AS address FROM account_events WHERE evt_name = 'multisig'),
trails(chain, contract_address, address, arrived_at, is_first_step) AS (
    SELECT chain, contract_address, dst, block_time, true
    FROM peer_transfers step
    SEMI JOIN origins ON origins.chain = step.chain AND address = src
    UNION
    SELECT step.chain, step.contract_address, dst, block_time, false
    FROM trails
    JOIN peer_transfers step
        ON step.chain = trails.chain AND step.contract_address = trails.contract_address AND src = address AND block_time >= arrived_at
)
SELECT chain, contract_address, address, min(arrived_at) AS first_reached_at, bool_or(is_first_step) AS direct
FROM trails
ANTI JOIN origins USING (chain, address)
GROUP BY ALL
