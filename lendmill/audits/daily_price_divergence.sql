-- uses: daily_price_bars
SELECT DISTINCT blockchain, contract_address, day, price AS daily_price, quotes, low_price, high_price
FROM (SELECT *, price_time::DATE AS day FROM prices_day WHERE feed = 'primary')
JOIN daily_price_bars USING (blockchain, contract_address, day)
WHERE price NOT BETWEEN low_price / 2 AND high_price * 2
