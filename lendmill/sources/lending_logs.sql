-- uses: normalized_events
SELECT * FROM normalized_events
QUALIFY row_number() OVER (PARTITION BY chain, evt_tx_hash, evt_index ORDER BY ingested_at, source_table) = 1
