-- uses: market_tokens
SELECT *
FROM (
    SELECT * FROM token_transfers
    QUALIFY row_number() OVER (PARTITION BY chain, tx_hash, evt_index ORDER BY ingested_at) = 1
)
SEMI JOIN market_tokens USING (chain, contract_address)
WHERE amount > 0
