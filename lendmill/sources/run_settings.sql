SELECT DATE '2025-04-30' AS run_date, DATE '2025-01-01' AS history_start
