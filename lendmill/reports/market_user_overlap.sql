-- uses: normalized_events
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY chain, contract_address) AS audience
    FROM (SELECT DISTINCT chain, contract_address, account FROM normalized_events WHERE account IS NOT NULL)
)
SELECT *, shared_accounts / (accounts_a + accounts_b - shared_accounts) AS jaccard
FROM (
    SELECT
        a.chain AS chain_a, a.contract_address AS contract_a, b.chain AS chain_b, b.contract_address AS contract_b,
        a.audience AS accounts_a, b.audience AS accounts_b, count(*) AS shared_accounts
    FROM members a
    JOIN members b ON a.account = b.account AND (a.chain, a.contract_address) < (b.chain, b.contract_address)
    GROUP BY ALL
)
