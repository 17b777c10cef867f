"""The market reports in plain SQL (DuckDB dialect), with which the tests compare the jobs."""

from tradelake.sources.sql import PARSED_BOOKS_SQL, UNIQUE_CANDLES_SQL, UNIQUE_FILLS_SQL

FILL_TAPE_SQL = """
SELECT *, row_number() OVER (PARTITION BY coin ORDER BY timestamp, trade_id, address) AS tape_position
FROM (SELECT DISTINCT * FROM fills) ORDER BY coin, tape_position
"""

FIRST_FILLS_SQL = f"""
SELECT coin, date, row_number() OVER (PARTITION BY coin, date ORDER BY timestamp, trade_id, address) AS rank,
       side, price, size, timestamp
FROM ({UNIQUE_FILLS_SQL}) QUALIFY rank <= 20
"""

LIQUIDATIONS_BETWEEN_SQL = """
SELECT * FROM fills
WHERE asset_class = 'perp' AND is_liquidation
  AND timezone('UTC', timestamp)::DATE BETWEEN DATE '2026-03-15' AND DATE '2026-03-21'
"""

MARKET_VOLUME_SQL = """
SELECT date, base_symbol, dex, round(sum(price * size), 10)::DECIMAL(38, 10) AS volume_usd, count(*) AS trades
FROM fills WHERE asset_class = 'perp' GROUP BY ALL ORDER BY date, volume_usd DESC, base_symbol, dex
"""

ONE_SIDED_VOLUME_SQL = f"""
SELECT day AS trade_date, coin, count(DISTINCT trade_id) AS trades,
       sum(if(crossed, value, 0))::DOUBLE AS taker_volume_usd, sum(value)::DOUBLE / 2 AS halved_volume_usd
FROM ({UNIQUE_FILLS_SQL}) GROUP BY ALL
"""

SPOT_ACTIVITY_SQL = """
SELECT date, base_symbol, quote_symbol, count(*) AS trades, sum(size) AS total_size
FROM fills WHERE asset_class = 'spot' GROUP BY ALL ORDER BY date, trades DESC, base_symbol, quote_symbol
"""

CANDLE_SERIES_SQL = f"""
SELECT coin, timestamp, open, high, low, close, volume, trade_count FROM ({UNIQUE_CANDLES_SQL})
ORDER BY coin, timestamp
"""

CANDLES_BETWEEN_SQL = """
SELECT * FROM candles WHERE timezone('UTC', timestamp)::DATE BETWEEN DATE '2026-03-20' AND DATE '2026-03-22'
ORDER BY coin, timestamp
"""


def _resample_sql(interval: str) -> str:
    return f"""
    SELECT coin, timezone('UTC', time_bucket(INTERVAL '{interval}', timezone('UTC', second))) AS timestamp,
           arg_min(open, second) AS open, max(high) AS high, min(low) AS low, arg_max(close, second) AS close,
           sum(COLUMNS(['volume', 'volume_quote'])), sum(trade_count)::BIGINT AS trade_count
    FROM (SELECT * RENAME (timestamp AS second) FROM ({UNIQUE_CANDLES_SQL})) GROUP BY 1, 2
    """


RESAMPLE_CANDLES_SQL = _resample_sql("1 hour")
RESAMPLE_CANDLES_MINUTE_SQL = _resample_sql("1 minute")
RESAMPLE_CANDLES_LADDER_SQL = f"""
SELECT '5m' AS bar_size, * FROM ({_resample_sql("5 minutes")})
UNION ALL SELECT '1h', * FROM ({_resample_sql("1 hour")})
UNION ALL SELECT '1d', * FROM ({_resample_sql("1 day")})
UNION ALL SELECT '1w', * FROM ({_resample_sql("7 days")})
"""

TOP_MARKETS_SQL = """
SELECT date, row_number() OVER (PARTITION BY date ORDER BY sum(volume_quote) DESC, base_symbol, dex) AS rank,
       base_symbol, dex, sum(volume_quote) AS total_volume
FROM candles GROUP BY date, base_symbol, dex QUALIFY rank <= 20
"""

LONG_SHORT_NOTIONAL_SQL = """
SELECT date, market, sum(if(size > 0, notional, 0)) AS long_notional,
       sum(if(size < 0, notional, 0)) AS short_notional, count(*) AS positions
FROM perp_snapshots GROUP BY date, market ORDER BY date, long_notional + abs(short_notional) DESC, market
"""

TOP_POSITIONS_SQL = """
SELECT date, file_name, market,
       row_number() OVER (PARTITION BY date, file_name, market ORDER BY abs(size) DESC, "user") AS rank,
       "user", size, notional, entry_price, liquidation_price, leverage_type, leverage
FROM perp_snapshots QUALIFY rank <= 20
"""

TOP_ACCOUNTS_SQL = """
SELECT date, file_name,
       row_number() OVER (PARTITION BY date, file_name ORDER BY account_value DESC, "user", dex) AS rank,
       "user", dex, account_value, total_long_notional, total_short_notional
FROM account_values QUALIFY rank <= 20
"""

TOP_HOLDERS_SQL = """
SELECT date, file_name, token,
       row_number() OVER (PARTITION BY date, file_name, token ORDER BY balance DESC, "user") AS rank,
       "user", balance
FROM spot_snapshots QUALIFY rank <= 20
"""

TOP_OF_BOOK_SQL = f"""
SELECT dex, coin, block_time_ms, bid_px[1] AS best_bid, ask_px[1] AS best_ask, spread, mid
FROM ({PARSED_BOOKS_SQL})
"""

BEST_QUOTES_BETWEEN_SQL = f"""
SELECT dex, coin, block_time_ms, bids[1].px AS best_bid, asks[1].px AS best_ask FROM ({PARSED_BOOKS_SQL})
WHERE epoch_ms(block_time_ms) BETWEEN TIMESTAMP '2026-04-05' AND TIMESTAMP '2026-04-08'
ORDER BY dex, coin, block_time_ms
"""

BOOK_DEPTH_SQL = f"""
SELECT dex, coin, block_time_ms, mid,
       list_sum([ifnull(if(l[1] >= mid * 0.999, l[1] * l[2], 0), 0) FOR l IN list_zip(bid_px, bid_sz)])
           AS bid_10bps_usd,
       list_sum([ifnull(if(l[1] <= mid * 1.001, l[1] * l[2], 0), 0) FOR l IN list_zip(ask_px, ask_sz)])
           AS ask_10bps_usd
FROM ({PARSED_BOOKS_SQL})
"""

BOOK_LEVELS_SQL = f"""
WITH sides AS (
    SELECT dex, coin, block_time_ms, unnest(['bids', 'asks']) AS side, unnest([bids, asks]) AS levels
    FROM ({PARSED_BOOKS_SQL})
), numbered AS (
    SELECT *, unnest(if(len(levels) = 0, [NULL], generate_series(1, len(levels)))) AS level FROM sides
)
SELECT dex, coin, block_time_ms, side, level, levels[level].px AS px, levels[level].sz AS sz, levels[level].n AS n
FROM numbered
"""

SPREAD_BY_COIN_SQL = f"""
SELECT dex, date, coin, avg(spread) AS avg_spread, avg(mid) AS avg_mid FROM ({PARSED_BOOKS_SQL})
GROUP BY ALL ORDER BY dex, date, avg_mid DESC NULLS LAST, coin
"""

BOOK_SWEEP_COST_SQL = f"""
WITH sides AS (
    SELECT dex, coin, block_time_ms, mid, unnest(['buy', 'sell']) AS side, unnest([asks, bids]) AS levels
    FROM (SELECT DISTINCT * FROM ({PARSED_BOOKS_SQL}))
    WHERE len(bids) > 0 AND len(asks) > 0
      AND list_bool_and([ifnull(x > 0, false) FOR x IN bid_px || bid_sz || ask_px || ask_sz])
), levels AS (
    SELECT * EXCLUDE (levels), unnest(levels) AS entry, generate_subscripts(levels, 1) AS level FROM sides
), stacked AS (
    SELECT *, sum(worth) OVER (PARTITION BY dex, coin, block_time_ms, side ORDER BY level) - worth AS ahead
    FROM (SELECT *, entry.px::DECIMAL(20, 10) * entry.sz::DECIMAL(20, 10) AS worth FROM levels)
), sweeps AS (
    SELECT dex, coin, block_time_ms, side, mid, order_usd, sum(worth) >= order_usd AS fillable,
           sum(least(worth, greatest(order_usd - ahead, 0))::DOUBLE / entry.px::DOUBLE) AS consumed
    FROM (SELECT *, unnest([1000, 10000, 100000]) AS order_usd FROM stacked)
    GROUP BY dex, coin, block_time_ms, side, mid, order_usd
)
SELECT dex, coin, side, order_usd::BIGINT AS order_usd, count(*) AS books,
       count_if(fillable)::BIGINT AS fillable_books,
       avg(if(side = 'buy', 10000, -10000) * (order_usd / consumed / mid - 1)) FILTER (fillable) AS avg_cost_bps
FROM sweeps GROUP BY ALL
"""
