-- uses: daily_market_stats
SELECT
    row_number() OVER (ORDER BY blockchain, day DESC, usd_supply DESC NULLS LAST, vtoken_address, usd_borrows DESC NULLS LAST) AS report_row,
    blockchain, day, vtoken_address, usd_supply, usd_borrows
FROM daily_market_stats
ORDER BY report_row
