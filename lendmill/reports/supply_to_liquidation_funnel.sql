-- uses: normalized_events
WITH actions AS (SELECT * FROM normalized_events WHERE account IS NOT NULL AND amount > 0),
journeys AS (
    SELECT
        *,
        (
            SELECT min(evt_block_time) FROM actions
            WHERE action = 'borrow' AND chain = supplier.chain AND account = supplier.account AND evt_block_time >= started_at
        ) AS borrowed_at
    FROM (SELECT chain, account, min(evt_block_time) AS started_at FROM actions WHERE action = 'supply' GROUP BY ALL) supplier
),
outcomes AS (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM actions
            WHERE action = 'repay' AND debt = 0 AND chain = journeys.chain AND account = journeys.account AND evt_block_time >= borrowed_at
        ) AS has_cleared,
        EXISTS (
            SELECT 1 FROM liquidations
            WHERE chain = journeys.chain AND borrower = journeys.account AND evt_block_date >= borrowed_at::DATE
        ) AS was_liquidated
    FROM journeys
)
SELECT
    chain,
    date_trunc('month', started_at)::DATE AS cohort_month,
    count(*) AS suppliers,
    count(borrowed_at) AS borrowed,
    count(*) FILTER (has_cleared) AS cleared,
    count(*) FILTER (was_liquidated) AS liquidated
FROM outcomes
GROUP BY ALL
