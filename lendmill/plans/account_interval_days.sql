-- uses: run_settings
SELECT
    account_intervals.* REPLACE (if(feed = 'emode', 'bnb', chain) AS chain),
    block_date + unnest(range(least(next_update_day, run_date + 1) - block_date))::INT AS day
FROM account_intervals, run_settings
