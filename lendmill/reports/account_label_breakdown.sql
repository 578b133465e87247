-- uses: distinct_positions
SELECT
    blockchain,
    day,
    label,
    count(DISTINCT "user") AS users,
    count(DISTINCT "user") FILTER (active = 1) AS active_users,
    sum(supplied) AS supply_usd,
    sum(owed) AS borrow_usd,
    sum(daily_interest_paid_usd) AS interest_paid_usd
FROM distinct_positions, unnest(['all', 'prime', 'staker', 'multisig', 'emode', 'plain']) AS labels(label)
WHERE CASE label
    WHEN 'prime' THEN prime_user = 1
    WHEN 'staker' THEN vault_staker = 1
    WHEN 'multisig' THEN safe_multisig = 1
    WHEN 'emode' THEN emode_user = 1
    WHEN 'plain' THEN 1 NOT IN (prime_user, vault_staker, safe_multisig, emode_user)
    ELSE true
END
GROUP BY ALL
