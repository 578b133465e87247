-- uses: lending_logs, market_tokens, usable_quotes
SELECT
    chain,
    evt_tx_hash,
    evt_index,
    evt_name,
    evt_block_time,
    if(price_time >= evt_block_time - INTERVAL 24 HOURS, price_time, NULL) AS quote_time,
    if(quote_time IS NULL, NULL, quotes.price) AS price,
    if(quote_time IS NULL, NULL, amount::DOUBLE / 10 ** decimals * quotes.price) AS amount_usd
FROM (SELECT * FROM lending_logs JOIN market_tokens USING (chain, contract_address) WHERE amount > 0)
ASOF LEFT JOIN usable_quotes quotes ON blockchain = chain AND quotes.contract_address = token AND evt_block_time >= price_time
