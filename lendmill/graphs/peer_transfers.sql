-- uses: market_tokens
SELECT chain, contract_address, from_address AS src, to_address AS dst, block_time, tx_hash
FROM token_transfers
SEMI JOIN market_tokens USING (chain, contract_address)
WHERE amount > 0
    AND src <> dst
    AND contract_address NOT IN (src, dst)
    AND '0x0000000000000000000000000000000000000000' NOT IN (src, dst)
