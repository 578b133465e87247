-- uses: daily_market_info, lending_logs, receipt_transfer_logs
WITH market_days AS (
    SELECT
        blockchain AS chain, vtoken_address AS contract_address, day,
        max(price) / 10 ** max(underlying_token_decimals) AS usd_per_raw, max(price) * max(exchange_rate) AS usd_per_vtoken
    FROM daily_market_info
    GROUP BY ALL
),
repaid AS (
    SELECT
        chain, evt_tx_hash AS tx_hash, borrower, payer AS liquidator,
        first(evt_block_time ORDER BY evt_index) AS liquidated_at,
        first(contract_address ORDER BY evt_index) AS debt_market,
        if(bool_and(usd_per_raw IS NOT NULL), sum(repayamount::DOUBLE * usd_per_raw), NULL) AS repaid_usd
    FROM lending_logs
    LEFT JOIN market_days USING (chain, contract_address, day)
    WHERE evt_name = 'repay' AND repayamount > 0 AND borrower <> payer
    GROUP BY ALL
),
seized AS (
    SELECT
        chain, tx_hash, from_address AS borrower, to_address AS liquidator,
        first(contract_address ORDER BY evt_index) AS collateral_market,
        if(bool_and(usd_per_vtoken IS NOT NULL), sum(amount * usd_per_vtoken), NULL) AS seized_usd
    FROM (SELECT *, block_time::DATE AS day FROM receipt_transfer_logs)
    LEFT JOIN market_days USING (chain, contract_address, day)
    GROUP BY ALL
),
checked AS (
    SELECT *, EXISTS (
        FROM liquidations feed
        WHERE feed.chain = repaid.chain AND feed.borrower = repaid.borrower
            AND vtoken_address = debt_market AND evt_block_date = liquidated_at::DATE
    ) AS in_feed
    FROM repaid
)
SELECT chain, tx_hash, borrower, liquidator, liquidated_at, debt_market, collateral_market, repaid_usd, seized_usd, in_feed
FROM checked
LEFT JOIN seized USING (chain, tx_hash, borrower, liquidator)
WHERE in_feed OR collateral_market IS NOT NULL
