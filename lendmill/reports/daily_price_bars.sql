-- uses: usable_quotes
SELECT
    blockchain,
    contract_address,
    day,
    count(*) AS quotes,
    first(price ORDER BY price_time) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY price_time) AS close_price,
    sum(price * (next_second - second_of_day)) / (86400 - min(second_of_day)) AS time_weighted_price
FROM (
    SELECT
        *,
        price_time::DATE AS day,
        epoch(price_time) - epoch(day) AS second_of_day,
        lead(second_of_day, 1, 86400) OVER (PARTITION BY blockchain, contract_address, day ORDER BY price_time) AS next_second
    FROM usable_quotes
)
GROUP BY ALL
