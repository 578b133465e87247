-- uses: normalized_events
WITH daily AS (
    SELECT chain, contract_address, day, sum(if(action = 'supply', tokens, -tokens)::VARCHAR::BIGNUM) AS net
    FROM normalized_events
    WHERE action IN ('supply', 'redeem')
    GROUP BY ALL
)
SELECT
    chain,
    contract_address,
    day,
    net::VARCHAR::DOUBLE / 1e8 AS net_vtokens,
    (sum(net) OVER market)::VARCHAR::DOUBLE / 1e8 AS vtoken_supply,
    lead(day) OVER market AS next_update_day
FROM daily
WINDOW market AS (PARTITION BY chain, contract_address ORDER BY day)
