-- uses: market_rates_and_utilization
WITH points AS (
    SELECT chain, contract_address, utilization AS x, borrow_apr AS y
    FROM market_rates_and_utilization
    WHERE borrow_apr IS NOT NULL AND utilization BETWEEN 0 AND 1
),
lines AS (
    SELECT chain, contract_address, covar_pop(y, x) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS base_rate
    FROM points
    GROUP BY chain, contract_address
    HAVING count(*) >= 10 AND max(x) - min(x) > 0.01
)
SELECT chain, contract_address, count(*) AS day_count, base_rate, slope, sqrt(avg((y - base_rate - slope * x) ** 2)) AS rmse
FROM points
JOIN lines USING (chain, contract_address)
GROUP BY chain, contract_address, base_rate, slope
