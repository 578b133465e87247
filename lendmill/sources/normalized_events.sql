SELECT
    *,
    evt_block_time::DATE AS day,
    CASE WHEN evt_name IN ('mint', 'mint_behalf') THEN 'supply' WHEN evt_name IN ('redeem', 'borrow', 'repay') THEN evt_name END AS action,
    CASE
        WHEN evt_name = 'mint' THEN minter
        WHEN evt_name = 'mint_behalf' THEN receiver
        WHEN evt_name = 'redeem' THEN redeemer
        WHEN evt_name IN ('borrow', 'repay') THEN borrower
    END AS account,
    CASE action WHEN 'supply' THEN mintamount WHEN 'redeem' THEN redeemamount WHEN 'borrow' THEN borrowamount WHEN 'repay' THEN repayamount END AS amount,
    CASE action WHEN 'supply' THEN minttokens WHEN 'redeem' THEN redeemtokens END AS tokens,
    CASE WHEN action IN ('borrow', 'repay') THEN accountborrows END AS debt
FROM lending_events
