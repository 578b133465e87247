-- uses: priced_market_days
SELECT * EXCLUDE (listed_pool) FROM priced_market_days
