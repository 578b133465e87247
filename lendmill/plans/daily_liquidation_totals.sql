SELECT
    chain,
    vtoken_address,
    evt_block_date AS day,
    count(*) AS liquidation_count,
    count(DISTINCT borrower) AS borrowers,
    fsum(repay_amount_usd) AS repay_amount_usd,
    fsum(liquidation_protocol_fee_usd) AS liquidation_protocol_fee
FROM liquidations
GROUP BY ALL
