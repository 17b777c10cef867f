"""Reference SQL queries (DuckDB dialect) used by tests to verify the final output of the streaming jobs."""

from tradelake.plans.sql import TRADER_DAILY_SQL, WAREHOUSE_SQL
from tradelake.sources.sql import UNIQUE_FILLS_SQL, UNIQUE_PERP_FILLS_SQL

STREAM_FILLS_SQL = WAREHOUSE_SQL + "SELECT * FROM stage_fills"

STREAM_TRADER_DAILY_SQL = TRADER_DAILY_SQL

STREAM_CANDLES_SQL = f"""
SELECT coin, to_timestamp(epoch_ms(f.timestamp) // 60000 * 60) AS timestamp,
       first(price ORDER BY f.timestamp, trade_id, address) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY f.timestamp, trade_id, address) AS close, sum(size) AS volume,
       sum(value)::DOUBLE AS volume_quote, count(*) AS trade_count
FROM ({UNIQUE_FILLS_SQL}) f WHERE crossed GROUP BY 1, 2
"""

STREAM_TRADE_MATCHING_SQL = f"""
WITH sides AS ({UNIQUE_FILLS_SQL})
SELECT trade_id, t.address AS taker, m.address AS maker, ifnull(t.coin, m.coin) AS coin,
       ifnull(t.timestamp, m.timestamp) AS timestamp, ifnull(t.price, m.price) AS price,
       ifnull(t.size, m.size) AS size, t.fee AS taker_fee, m.fee AS maker_fee
FROM (FROM sides WHERE crossed) t FULL JOIN (FROM sides WHERE NOT crossed) m USING (trade_id)
"""

STREAM_LIVE_POSITIONS_SQL = f"""
SELECT address AS trader, coin, last(end_position ORDER BY timestamp, trade_id)::DECIMAL(38, 10) AS position,
       last(price ORDER BY timestamp, trade_id) AS last_price, max(timestamp) AS last_fill_at,
       count(*) AS fill_count, sum(realized_pnl) AS realized_pnl
FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY 1, 2
"""

STREAM_TRADER_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_ms(timestamp) - lag(epoch_ms(timestamp)) OVER (PARTITION BY address ORDER BY timestamp) AS pause
    FROM ({UNIQUE_FILLS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY address ORDER BY timestamp) AS run FROM paused
)
SELECT address AS trader, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS fill_count,
       count(*) FILTER (crossed) AS taker_fills, sum(value)::DOUBLE AS volume_usd
FROM numbered GROUP BY address, run
"""

STREAM_LIQUIDATION_ALERTS_SQL = f"""
SELECT coin, to_timestamp(minute * 60) AS window_start, to_timestamp(minute * 60 + 300) AS window_end,
       count(*) AS liquidations, count(DISTINCT address) AS traders, sum(value)::DOUBLE AS volume_usd,
       traders >= 2 AS alert
FROM (SELECT *, epoch_ms(timestamp) // 60000 - unnest(range(5)) AS minute FROM ({UNIQUE_FILLS_SQL}))
WHERE is_liquidation GROUP BY coin, minute
"""
