SELECT blockchain, contract_address, price_time, max(price) AS price
FROM prices_minute
WHERE blockchain IS NOT NULL AND contract_address IS NOT NULL AND price > 0
GROUP BY ALL
