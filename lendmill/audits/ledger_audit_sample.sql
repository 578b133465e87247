-- uses: lending_logs
SELECT *, stratum_logs / count(*) OVER (PARTITION BY chain, contract_address, evt_name) AS weight
FROM (
    SELECT
        chain, evt_tx_hash, evt_index, contract_address, evt_name,
        sha256('audit:' || evt_tx_hash || ':' || evt_index) AS ticket,
        count(*) OVER (PARTITION BY chain, contract_address, evt_name) AS stratum_logs
    FROM lending_logs
    QUALIFY row_number() OVER (PARTITION BY chain, contract_address, evt_name ORDER BY ticket) <= 20
)
