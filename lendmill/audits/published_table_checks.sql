-- uses: daily_market_info, daily_market_stats, all_user_transactions, daily_user_stats
WITH verdicts AS (
    SELECT 'daily_market_info' AS table_name, day, MAP {
        'no_price': price IS NULL,
        'no_exchange_rate': day IS NOT NULL AND exchange_rate IS NULL,
        'no_comptroller': day IS NOT NULL AND comptroller IS NULL,
        'repeated_key': row_number() OVER (PARTITION BY blockchain, vtoken_address, day) > 1
    } AS checks
    FROM daily_market_info
    UNION ALL
    SELECT 'daily_market_stats', day, MAP {
        'unvalued_supply': usd_supply IS NULL,
        'negative_supply': token_supply < 0,
        'borrows_exceed_supply': token_borrows > token_supply,
        'repeated_key': row_number() OVER (PARTITION BY blockchain, vtoken_address, day) > 1
    }
    FROM daily_market_stats
    UNION ALL
    SELECT 'all_user_transactions', evt_block_date, MAP {
        'no_user': "user" IS NULL,
        'no_market': vtoken IS NULL,
        'unvalued_action': action NOT LIKE 'transfer%' AND amount_usd IS NULL
    }
    FROM all_user_transactions
    UNION ALL
    SELECT 'daily_user_stats', day, MAP {
        'negative_balance': supply_balance_usd < 0,
        'debt_never_borrowed': borrow_balance > 0 AND total_borrow = 0,
        'repeated_key': row_number() OVER (PARTITION BY "user", blockchain, vtoken_address, day) > 1
    }
    FROM daily_user_stats
)
SELECT
    table_name,
    verdict.key AS check_name,
    count(*) AS row_count,
    count(*) FILTER (verdict.value) AS suspect_rows,
    max(day) FILTER (verdict.value) AS last_suspect_day
FROM (SELECT table_name, day, unnest(map_entries(checks)) AS verdict FROM verdicts)
GROUP BY ALL
