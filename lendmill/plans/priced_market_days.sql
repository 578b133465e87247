-- uses: run_settings
WITH primary_feed AS (
    SELECT *, coalesce(blockchain = 'bnb' AND symbol = 'xOrbBTC' AND price > 1e6, false) AS spikes
    FROM prices_day
    WHERE feed = 'primary'
),
quotes AS (
    SELECT
        own.blockchain, own.contract_address, own.symbol, own.price_time::DATE AS day,
        if(own.spikes, stand_in.price, own.price) AS price
    FROM primary_feed own
    LEFT JOIN primary_feed stand_in
        ON stand_in.price_time = own.price_time
        AND stand_in.blockchain = 'bitcoin'
        AND stand_in.contract_address = '0x0000000000000000000000000000000000000000'
),
proxies(symbol, proxy_chain, proxy_token) AS (
    VALUES
        ('wNimUSD', 'arbitrum', '0xa1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1a1'),
        ('xOrbBTC', NULL, 'BTC'),
        ('orbBTC', NULL, 'BTC'),
        ('loomETH', NULL, 'ETH'),
        ('wTideETH', NULL, 'ETH')
),
second_quotes AS (
    SELECT contract_address, price_time::DATE AS day, price
    FROM prices_day
    WHERE feed = 'secondary'
        AND price_time::DATE < (SELECT run_date FROM run_settings)
        AND contract_address <> '0xb2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2b2'
)
SELECT
    market.blockchain,
    coalesce(lower(market.pool), if(market.blockchain = 'base', 'core', NULL)) AS pool,
    market.pool AS listed_pool,
    vtoken,
    vtoken_contract_address AS vtoken_address,
    vtoken_decimals,
    market.symbol AS underlying_token,
    underlying_token_address,
    decimals AS underlying_token_decimals,
    deployment_date,
    coalesce(quotes.day, second_quotes.day) AS day,
    coalesce(quotes.price, second_quotes.price) AS price
FROM markets market
LEFT JOIN proxies ON proxies.symbol = market.symbol
LEFT JOIN quotes
    ON quotes.day >= deployment_date
    AND (
        (quotes.blockchain = market.blockchain AND quotes.contract_address = underlying_token_address)
        OR (
            quotes.blockchain IS NOT DISTINCT FROM proxy_chain
            AND if(quotes.blockchain IS NULL, quotes.symbol, quotes.contract_address) = proxy_token
        )
    )
LEFT JOIN second_quotes ON second_quotes.contract_address = underlying_token_address AND second_quotes.day >= deployment_date
WHERE vtoken <> 'PEG'
