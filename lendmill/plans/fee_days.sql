-- uses: run_settings
SELECT fees_paid.*, block_date + unnest(range(least(next_update_day, run_date + 1) - block_date))::INT AS day
FROM fees_paid, run_settings
