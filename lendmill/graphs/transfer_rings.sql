-- uses: peer_transfers
WITH RECURSIVE steps AS (SELECT DISTINCT chain, contract_address, src, dst FROM peer_transfers),
paths(chain, contract_address, address, src) AS (
    SELECT * FROM steps
    UNION
    SELECT chain, contract_address, address, dst FROM paths JOIN steps USING (chain, contract_address, src)
)
SELECT chain, contract_address, address, min(src) AS ring_id, count(*) AS ring_size
FROM (SELECT * FROM paths INTERSECT SELECT chain, contract_address, src, address FROM paths)
GROUP BY ALL
