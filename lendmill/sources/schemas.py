"""Declared schemas for all source tables, and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
RAW_DECIMAL = DecimalType(38, 0)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def check_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing all missing columns and type mismatches. Extra columns are allowed.

    Without this check, Spark would fill a missing Parquet column with nulls and a job would publish them.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


SOURCE_SCHEMAS = {
    "markets": columns(
        vtoken_contract_address=TEXT,
        blockchain=TEXT,
        pool=TEXT,
        vtoken=TEXT,
        vtoken_decimals=INT,
        symbol=TEXT,
        underlying_token_address=TEXT,
        decimals=INT,
        deployment_date=DATE,
    ),
    "parameter_events": columns(
        contract_address=TEXT,
        chain=TEXT,
        source_table=TEXT,
        evt_name=TEXT,
        evt_block_date=DATE,
        evt_block_time=TIMESTAMP,
        evt_index=LONG,
        newreservefactormantissa=RAW_DECIMAL,
        newcomptroller=TEXT,
        newliquidationincentivemantissa=RAW_DECIMAL,
        newprotocolseizesharemantissa=RAW_DECIMAL,
        vtoken=TEXT,
        poolid=LONG,
    ),
    "prices_day": columns(
        contract_address=TEXT,
        blockchain=TEXT,
        symbol=TEXT,
        price_time=TIMESTAMP,
        price=DOUBLE,
        feed=TEXT,
    ),
    "prices_minute": columns(
        contract_address=TEXT,
        blockchain=TEXT,
        symbol=TEXT,
        price_time=TIMESTAMP,
        price=DOUBLE,
    ),
    "lending_events": columns(
        evt_tx_hash=TEXT,
        evt_index=LONG,
        chain=TEXT,
        contract_address=TEXT,
        source_table=TEXT,
        evt_name=TEXT,
        evt_block_time=TIMESTAMP,
        evt_block_number=LONG,
        minter=TEXT,
        receiver=TEXT,
        redeemer=TEXT,
        borrower=TEXT,
        payer=TEXT,
        mintamount=RAW_DECIMAL,
        minttokens=RAW_DECIMAL,
        redeemamount=RAW_DECIMAL,
        redeemtokens=RAW_DECIMAL,
        borrowamount=RAW_DECIMAL,
        repayamount=RAW_DECIMAL,
        accountborrows=RAW_DECIMAL,
        ingested_at=TIMESTAMP,
    ),
    "accruals": columns(
        contract_address=TEXT,
        chain=TEXT,
        source_table=TEXT,
        evt_block_time=TIMESTAMP,
        evt_block_number=LONG,
        evt_index=LONG,
        totalborrows=RAW_DECIMAL,
        interestaccumulated=RAW_DECIMAL,
        ingested_at=TIMESTAMP,
    ),
    "rate_calls": columns(
        contract_address=TEXT,
        chain=TEXT,
        source_table=TEXT,
        call_block_date=DATE,
        call_success=BOOLEAN,
        output_0=RAW_DECIMAL,
        ingested_at=TIMESTAMP,
    ),
    "token_transfers": columns(
        contract_address=TEXT,
        chain=TEXT,
        block_time=TIMESTAMP,
        block_number=LONG,
        tx_hash=TEXT,
        evt_index=LONG,
        from_address=TEXT,
        to_address=TEXT,
        amount=DOUBLE,
        ingested_at=TIMESTAMP,
    ),
    "liquidations": columns(
        vtoken_address=TEXT,
        chain=TEXT,
        evt_block_date=DATE,
        borrower=TEXT,
        repay_amount_usd=DOUBLE,
        liquidation_protocol_fee_usd=DOUBLE,
    ),
    "fees_paid": columns(
        contract_address=TEXT,
        borrower=TEXT,
        block_date=DATE,
        next_update_day=DATE,
        interest_paid=DOUBLE,
        interest_paid_usd=DOUBLE,
        reserve_fee_usd=DOUBLE,
        liquidation_fee_usd=DOUBLE,
        cum_interest_paid=DOUBLE,
        cum_interest_paid_usd=DOUBLE,
        cum_reserve_fee_usd=DOUBLE,
        cum_liquidation_fee_usd=DOUBLE,
    ),
    "account_intervals": columns(
        user_address=TEXT,
        feed=TEXT,
        chain=TEXT,
        block_date=DATE,
        next_update_day=DATE,
        block_number=LONG,
        next_update_block=LONG,
        emode_flag=INT,
        pool_id=LONG,
        pool_name=TEXT,
        staked_amount=DOUBLE,
    ),
    "account_events": columns(
        user_address=TEXT,
        chain=TEXT,
        evt_name=TEXT,
        evt_block_time=TIMESTAMP,
        evt_index=LONG,
    ),
}
