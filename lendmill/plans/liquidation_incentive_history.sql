WITH changes AS (
    SELECT
        source_table,
        contract_address AS comptroller,
        if(source_table = 'bnb_core', vtoken, NULL) AS vtoken_address,
        evt_block_date AS day,
        sum(newliquidationincentivemantissa)::DOUBLE / count(newliquidationincentivemantissa) / 1e18 AS liquidation_mantissa
    FROM parameter_events
    WHERE evt_name = 'incentive'
        AND CASE source_table WHEN 'bnb_core' THEN coalesce(poolid, 0) = 0 WHEN 'multichain' THEN chain <> 'bnb' ELSE true END
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY day, vtoken_address NULLS FIRST, source_table) AS sequence_number FROM changes
)
SELECT DISTINCT
    day,
    comptroller,
    vtoken_address,
    liquidation_mantissa,
    (
        SELECT min(later.day)
        FROM numbered later
        WHERE later.comptroller = this.comptroller
            AND later.sequence_number > this.sequence_number
            AND (this.vtoken_address IS NULL OR later.vtoken_address = this.vtoken_address)
    ) AS next_update_day
FROM numbered this
