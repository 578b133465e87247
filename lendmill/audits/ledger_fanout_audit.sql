-- uses: daily_market_info, ledger_actions
WITH repeated AS (
    SELECT vtoken_address, day, count(*) AS market_rows, count(DISTINCT blockchain) AS chains, count(DISTINCT price) AS prices
    FROM daily_market_info
    WHERE vtoken_address IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT repeated.*, count(action) AS actions, count(action) * (any_value(market_rows) - 1) AS surplus_rows
FROM repeated
LEFT JOIN (SELECT *, evt_block_time::DATE AS day FROM ledger_actions) USING (vtoken_address, day)
GROUP BY ALL
