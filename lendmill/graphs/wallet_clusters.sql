-- uses: peer_transfers
WITH RECURSIVE links AS (
    SELECT chain, src AS address, dst AS other FROM peer_transfers UNION SELECT chain, dst, src FROM peer_transfers
),
wallets AS (SELECT chain, address, count(*) > 50 AS is_hub FROM links GROUP BY ALL),
reachable(chain, address, origin) AS (
    SELECT chain, address, address FROM wallets WHERE NOT is_hub
    UNION
    SELECT links.chain, other, origin
    FROM reachable
    JOIN links USING (chain, address)
    JOIN wallets ON wallets.chain = links.chain AND wallets.address = other AND NOT is_hub
)
SELECT *, count(*) OVER (PARTITION BY chain, cluster_id) AS cluster_size
FROM (
    SELECT chain, address, is_hub, min(coalesce(origin, address)) AS cluster_id
    FROM wallets
    LEFT JOIN reachable USING (chain, address)
    GROUP BY ALL
)
