-- uses: run_settings, holder_moves
WITH daily AS (
    SELECT chain, contract_address, holder, day, sum(delta) AS net, sum(if(delta < 0, -delta, 0)) AS debited
    FROM holder_moves
    GROUP BY ALL
)
SELECT chain, contract_address, holder, day, sum(net) OVER so_far AS balance, sum(debited) OVER so_far AS debits
FROM (
    SELECT *, first_day + unnest(range(run_date - first_day + 1))::INT AS day
    FROM (SELECT chain, contract_address, holder, min(day) AS first_day FROM daily GROUP BY ALL), run_settings
)
LEFT JOIN daily USING (chain, contract_address, holder, day)
WINDOW so_far AS (PARTITION BY chain, contract_address, holder ORDER BY day)
