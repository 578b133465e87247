-- uses: run_settings, membership_history, account_interval_days
WITH accounts AS (
    SELECT chain, user_address, min(day) AS first_day
    FROM (
        SELECT chain, user_address, day FROM membership_history
        UNION ALL
        SELECT if(feed = 'emode', 'bnb', chain), user_address, block_date FROM account_intervals WHERE feed IN ('emode', 'vault')
    )
    WHERE chain IS NOT NULL AND user_address IS NOT NULL
    GROUP BY ALL
),
statuses AS (
    SELECT
        chain, user_address, day,
        max(if(feed = 'vault' AND staked_amount > 0, 1, 0)) AS vault_staker,
        max(pool_id) FILTER (feed = 'emode') AS emode_group
    FROM account_interval_days
    GROUP BY ALL
),
days AS (
    SELECT
        chain, user_address, day,
        ifnull(prime_user, 0) AS prime_user, ifnull(vault_staker, 0) AS vault_staker, ifnull(emode_group, 0) AS emode_group
    FROM (SELECT *, first_day + unnest(range(run_date - first_day + 1))::INT AS day FROM accounts, run_settings)
    ASOF LEFT JOIN membership_history USING (chain, user_address, day)
    LEFT JOIN statuses USING (chain, user_address, day)
)
SELECT chain, user_address, min(day) AS from_day, max(day) AS to_day, prime_user, vault_staker, emode_group
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY chain, user_address, prime_user, vault_staker, emode_group ORDER BY day))::INT AS island
    FROM days
)
GROUP BY chain, user_address, prime_user, vault_staker, emode_group, island
