SELECT
    blockchain AS chain,
    vtoken_contract_address AS contract_address,
    max(underlying_token_address) AS token,
    max(decimals) AS decimals
FROM markets
GROUP BY ALL
