-- uses: normalized_events
SELECT
    action,
    chain,
    evt_block_time,
    evt_block_number,
    account AS "user",
    contract_address AS vtoken_address,
    evt_tx_hash AS tx_hash,
    amount,
    tokens::DOUBLE AS amount_vtoken
FROM normalized_events
WHERE amount > 0
UNION ALL
SELECT leg, chain, block_time, block_number, party, contract_address, tx_hash, NULL, amount
FROM (
    SELECT *, unnest(['transfer in', 'transfer out']) AS leg, unnest([to_address, from_address]) AS party
    FROM token_transfers
)
SEMI JOIN markets ON blockchain = chain AND vtoken_contract_address = contract_address AND vtoken <> 'PEG'
WHERE amount > 0 AND party <> contract_address AND party <> '0x0000000000000000000000000000000000000000'
