-- uses: usable_quotes
SELECT *, median(price) OVER recent AS baseline, if(price > baseline, 'up', 'down') AS direction
FROM usable_quotes
WINDOW recent AS (PARTITION BY blockchain, contract_address ORDER BY price_time ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 15 AND (price > 5 * baseline OR price < baseline / 5)
