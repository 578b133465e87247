-- uses: ledger_actions, daily_market_info
WITH quotes AS (
    SELECT
        blockchain AS chain,
        contract_address AS underlying_token_address,
        price_time,
        if(blockchain = 'bnb' AND symbol = 'xOrbBTC' AND price > 1e6, NULL, price) AS minute_price
    FROM prices_minute
),
priced AS (
    SELECT * REPLACE (coalesce(minute_price, price) AS price), amount::DOUBLE / 10 ** underlying_token_decimals AS amount_token
    FROM (SELECT *, evt_block_time::DATE AS day, date_trunc('minute', evt_block_time) AS price_time FROM ledger_actions)
    LEFT JOIN daily_market_info USING (day, vtoken_address)
    LEFT JOIN quotes USING (chain, underlying_token_address, price_time)
)
SELECT
    action, priced.chain, evt_block_time, day AS evt_block_date, evt_block_number, "user", tx_hash,
    vtoken_address, vtoken, pool, underlying_token, underlying_token_address,
    amount_token, amount_token * price AS amount_usd, amount_vtoken, price, exchange_rate,
    ifnull(emode_flag, 0) AS emode_user, ifnull(pool_id, 0) AS emode_id, pool_name AS emode_label
FROM priced
LEFT JOIN account_intervals
    ON feed = 'emode'
    AND user_address = if(priced.chain = 'bnb', "user", NULL)
    AND evt_block_number BETWEEN block_number AND coalesce(next_update_block - 1, evt_block_number)
