"""Builders for raw test rows. All wallets, markets and amounts are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tradelake.sources.catalog import DATASETS

TABLE_NAMES = [name for name, dataset in DATASETS.items() if not dataset.asset_class]


def parse_utc(timestamp: str | datetime) -> datetime:
    """A UTC instant from text such as '2026-04-06 12:00'."""
    return (
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
        if isinstance(timestamp, str)
        else timestamp
    )


def day(text: str) -> date:
    """Parse an ISO date such as '2026-04-06'."""
    return date.fromisoformat(text)


def make_fill(
    trade_id: int | None,
    address: str | None,
    when: str | datetime = "2026-04-06 12:00",
    **changes,
) -> dict:
    """Build a fill, by default a taker perp buy of size 1 at price 10 from flat, partitioned by its trade date."""
    return {
        "coin": "AAA",
        "dex": "core",
        "asset_class": "perp",
        "base_symbol": "AAA",
        "quote_symbol": "QUSA",
        "price": 10,
        "size": 1,
        "side": "buy",
        "timestamp": parse_utc(when),
        "direction": "Open Long",
        "realized_pnl": 0,
        "tx_hash": "0x0",
        "order_id": trade_id,
        "trade_id": trade_id,
        "fee": 0,
        "fee_token": "QUSA",
        "address": address,
        "crossed": True,
        "start_position": 0,
        "is_liquidation": False,
        "date": parse_utc(when).date(),
    } | changes


def make_trade(
    trade_id: int,
    buyer: str,
    seller: str,
    when: str | datetime = "2026-04-06 12:00",
    **changes,
) -> list[dict]:
    """Build both fills of a trade, with the buyer as the taker."""
    return [
        make_fill(trade_id, buyer, when, **changes),
        make_fill(trade_id, seller, when, side="sell", crossed=False, **changes),
    ]


def candle(when: str | datetime, **changes) -> dict:
    """Build a one-second candle, by default with a single trade and equal OHLC prices."""
    market = {
        "coin": "AAA",
        "dex": "core",
        "asset_class": "perp",
        "base_symbol": "AAA",
        "quote_symbol": "QUSA",
    }
    ohlcv = {
        "open": 10,
        "high": 10,
        "low": 10,
        "close": 10,
        "volume": 1,
        "volume_quote": 10,
        "trade_count": 1,
    }
    return (
        market
        | ohlcv
        | {"timestamp": parse_utc(when), "date": parse_utc(when).date()}
        | changes
    )


def position(
    user: str, on: str = "2026-04-06", file_name: str = "1_1000.parquet", **changes
) -> dict:
    """Build a snapshot row, by default for a small long position."""
    position_fields = {
        "market": "AAA",
        "size": 1.0,
        "notional": 10.0,
        "entry_price": 10.0,
        "funding_pnl": 0.0,
    }
    margin_fields = {"leverage_type": "cross", "leverage": 1, "account_value": 100.0}
    return (
        {"user": user, "date": day(on), "file_name": file_name}
        | position_fields
        | margin_fields
        | changes
    )


def make_order_book(
    when: str | datetime, bids: list[tuple], asks: list[tuple], **changes
) -> dict:
    """Build an order book row from bid and ask levels given as (price, size) string pairs."""
    return {
        "block_time_ms": round(parse_utc(when).timestamp() * 1000),
        "block_number": 1,
        "bids": [{"px": px, "sz": sz, "n": 1} for px, sz in bids],
        "asks": [{"px": px, "sz": sz, "n": 1} for px, sz in asks],
        "dex": "core",
        "date": parse_utc(when).date(),
        "file_name": "AAA.parquet",
    } | changes


def make_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the dataset's schema. Decimals may be given as numbers or strings."""
    schema = to_arrow_schema(DATASETS[dataset].schema)
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the dataset's schema."""
    return spark.createDataFrame(
        make_arrow_table(dataset, rows), DATASETS[dataset].schema
    )


def write_parquet_file(
    path: Path, table: pa.Table, without: tuple[str, ...] = ()
) -> None:
    """Write a single Parquet file, excluding the columns in `without`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.drop_columns(list(without)), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write one Parquet file per table to `folder` and return its path. Unspecified tables are written empty."""
    for name in TABLE_NAMES:
        write_parquet_file(
            folder / f"{name}.parquet",
            make_arrow_table(name, rows_by_table.get(name, [])),
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or a single column as scalars, sorted with nulls last."""
    table = df.select(*columns).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table)),
        key=lambda row: [(v is None, v) for v in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]
