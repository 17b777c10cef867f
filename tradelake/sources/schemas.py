"""Declared schemas of the raw datasets, including columns derived from lake paths."""

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tradelake.functions.money import AMOUNT

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Columns that a publisher may store as unsigned 64-bit integers.
UNSIGNED_IDS = ("order_id", "trade_id", "twap_id", "block_number")


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FILLS_SCHEMA = _build_schema(
    coin=STRING,
    dex=STRING,
    asset_class=STRING,
    base_symbol=STRING,
    quote_symbol=STRING,
    price=AMOUNT,
    size=AMOUNT,
    side=STRING,
    timestamp=TIMESTAMP,
    direction=STRING,
    realized_pnl=AMOUNT,
    tx_hash=STRING,
    order_id=LONG,
    trade_id=LONG,
    fee=AMOUNT,
    fee_token=STRING,
    address=STRING,
    crossed=BOOLEAN,
    start_position=AMOUNT,
    client_order_id=STRING,
    builder=STRING,
    builder_fee=AMOUNT,
    deployer_fee=AMOUNT,
    priority_gas=AMOUNT,
    twap_id=LONG,
    is_liquidation=BOOLEAN,
    liquidation_mark_px=AMOUNT,
    liquidation_method=STRING,
    date=DATE,
)

FILL_REVISIONS_SCHEMA = StructType([StructField("revision_id", LONG), *FILLS_SCHEMA])

CANDLES_SCHEMA = _build_schema(
    coin=STRING,
    dex=STRING,
    asset_class=STRING,
    base_symbol=STRING,
    quote_symbol=STRING,
    timestamp=TIMESTAMP,
    open=AMOUNT,
    high=AMOUNT,
    low=AMOUNT,
    close=AMOUNT,
    volume=AMOUNT,
    volume_quote=AMOUNT,
    trade_count=LONG,
    date=DATE,
)

PERP_SNAPSHOTS_SCHEMA = _build_schema(
    user=STRING,
    market=STRING,
    size=DOUBLE,
    notional=DOUBLE,
    entry_price=DOUBLE,
    liquidation_price=DOUBLE,
    leverage_type=STRING,
    leverage=LONG,
    funding_pnl=DOUBLE,
    account_value=DOUBLE,
    account_mode=STRING,
    date=DATE,
    file_name=STRING,
)

SPOT_SNAPSHOTS_SCHEMA = _build_schema(
    user=STRING,
    token=STRING,
    balance=DOUBLE,
    entry_value=DOUBLE,
    date=DATE,
    file_name=STRING,
)

ACCOUNT_VALUES_SCHEMA = _build_schema(
    user=STRING,
    dex=STRING,
    collateral_token=STRING,
    account_value=DOUBLE,
    total_long_notional=DOUBLE,
    total_short_notional=DOUBLE,
    account_mode=STRING,
    date=DATE,
    file_name=STRING,
)

_PRICE_LEVELS_TYPE = ArrayType(_build_schema(px=STRING, sz=STRING, n=LONG))

ORDER_BOOKS_SCHEMA = _build_schema(
    block_time_ms=LONG,
    block_number=LONG,
    bids=_PRICE_LEVELS_TYPE,
    asks=_PRICE_LEVELS_TYPE,
    dex=STRING,
    date=DATE,
    file_name=STRING,
)


def with_unsigned_ids(schema: StructType) -> StructType:
    """Return the schema for files with unsigned 64-bit IDs, which Spark can only read as decimal(20,0)."""
    column_types = {
        f.name: DecimalType(20, 0) if f.name in UNSIGNED_IDS else f.dataType
        for f in schema
    }
    return _build_schema(**column_types)


def resolve_read_schema(schema: StructType, footers: Iterable[str]) -> StructType:
    """Widen ID columns to decimal if any Parquet footer has unsigned or decimal IDs. Signed IDs also fit that type."""
    wide_id_pattern = re.compile(
        rf" ({'|'.join(UNSIGNED_IDS)}) \((INTEGER\(64,false\)|DECIMAL)"
    )
    has_ids = not set(UNSIGNED_IDS).isdisjoint(schema.names)
    return (
        with_unsigned_ids(schema)
        if has_ids and any(map(wide_id_pattern.search, footers))
        else schema
    )
