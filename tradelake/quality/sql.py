"""Reference SQL (DuckDB dialect) for the data quality reports, used by tests to verify job output."""

from tradelake.functions.tiers import PNL_BUCKETS, labels
from tradelake.plans.sql import WAREHOUSE_SQL
from tradelake.sources.sql import (
    FILE_TIME_SQL,
    PARSED_BOOKS_SQL,
    UNIQUE_CANDLES_SQL,
    UNIQUE_FILLS_SQL,
    UNIQUE_PERP_FILLS_SQL,
)

# Table keys and accepted values are defined independently of the jobs so tests catch a mistake in either.
WAREHOUSE_KEYS = {
    "stage_fills": ["trade_id", "trader"],
    "stage_positions": ["snapshot_date", "trader", "market"],
    "trader_daily": ["trade_date", "trader", "base_symbol"],
    "trader_cohorts": ["trader"],
    "trader_summary": ["trader"],
    "cohort_retention": ["cohort_week", "active_week"],
    "pnl_distribution": ["pnl_bucket"],
    "open_interest": ["snapshot_date", "market"],
}
ACCOUNT_MODES = ("standard", "dex_abstraction", "unified", "portfolio_margin")
DIRECTIONS = (
    "Open Long",
    "Open Short",
    "Close Long",
    "Close Short",
    "Long > Short",
    "Short > Long",
    "Liquidated Cross Long",
    "Liquidated Cross Short",
    "Liquidated Isolated Long",
    "Liquidated Isolated Short",
    "Auto-Deleveraging",
    "Partial Borrow Liquidation",
    "Backstop Borrow Liquidation",
    "Settlement",
    "Net Child Vaults",
    "Buy",
    "Sell",
    "Spot Dust Conversion",
)


def _assertion_sql(table: str, check_name: str, columns: str, offenders: str) -> str:
    source_table = "delivered_fills" if table == "stage_fills" else table
    return f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{columns}' AS column_names, count(*) AS rows_checked,
           (SELECT count(*) FROM (SELECT 1 FROM {source_table} {offenders})) AS failures
    FROM {source_table}"""


_FILLED_COLUMNS = [
    *((table, column) for table, key in WAREHOUSE_KEYS.items() for column in key),
    ("stage_fills", "timestamp"),
    ("trader_cohorts", "first_trade_date"),
    ("trader_cohorts", "cohort_week"),
]
_ASSERTIONS = [
    *(
        _assertion_sql(
            table,
            "unique",
            ",".join(key),
            f"GROUP BY {', '.join(key)} HAVING count(*) > 1",
        )
        for table, key in WAREHOUSE_KEYS.items()
    ),
    *(
        _assertion_sql(table, "not_null", column, f"WHERE {column} IS NULL")
        for table, column in _FILLED_COLUMNS
    ),
    _assertion_sql(
        "trader_daily",
        "relationship",
        "trader",
        "ANTI JOIN delivered_fills USING (trader)",
    ),
    _assertion_sql(
        "trader_summary",
        "range",
        "volume_percentile",
        "WHERE volume_percentile NOT BETWEEN 1 AND 100",
    ),
    _assertion_sql(
        "cohort_retention",
        "range",
        "retention_rate",
        "WHERE retention_rate NOT BETWEEN 0 AND 1",
    ),
    _assertion_sql(
        "pnl_distribution",
        "accepted_values",
        "pnl_bucket",
        f"WHERE pnl_bucket NOT IN {tuple(labels(PNL_BUCKETS))}",
    ),
]

QUALITY_REPORT_SQL = f"""
{WAREHOUSE_SQL},
delivered_fills AS (SELECT trade_id, address AS trader, timestamp FROM fills WHERE asset_class = 'perp')
SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(_ASSERTIONS)})
"""

SOURCE_FRESHNESS_SQL = """
WITH newest AS (
    SELECT 'fills' AS source, max(timestamp) AS newest_at FROM fills
    UNION ALL SELECT 'candles', max(timestamp) FROM candles
    UNION ALL SELECT 'perp_snapshots', timezone('UTC', max(date)::TIMESTAMP) FROM perp_snapshots
    UNION ALL SELECT 'spot_snapshots', timezone('UTC', max(date)::TIMESTAMP) FROM spot_snapshots
    UNION ALL SELECT 'account_values', timezone('UTC', max(date)::TIMESTAMP) FROM account_values
), checked AS (
    SELECT source, unnest(['2026-05-04 03:00:00+00', '2026-05-05 03:00:00+00']::TIMESTAMPTZ[]) AS checked_at, newest_at
    FROM newest
)
SELECT *, (epoch_ms(checked_at) - epoch_ms(newest_at)) / 3600000 AS age_hours,
       CASE WHEN age_hours <= 12 THEN 'pass' WHEN age_hours <= 36 THEN 'warn' ELSE 'error' END AS status
FROM checked
"""

PARTITION_COMPLETENESS_SQL = """
WITH delivered AS (
    SELECT 'fills' AS dataset, date, timezone('UTC', timestamp)::DATE AS own_day FROM fills
    UNION ALL SELECT 'candles', date, timezone('UTC', timestamp)::DATE FROM candles
    UNION ALL SELECT 'order_books', date, epoch_ms(block_time_ms)::DATE FROM order_books
    UNION ALL SELECT 'perp_snapshots', date, NULL FROM perp_snapshots
    UNION ALL SELECT 'spot_snapshots', date, NULL FROM spot_snapshots
    UNION ALL SELECT 'account_values', date, NULL FROM account_values
), grid AS (
    SELECT unnest(['fills', 'candles', 'order_books', 'perp_snapshots', 'spot_snapshots', 'account_values'])
               AS dataset, date
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM delivered)
), counted AS (
    SELECT dataset, grid.date, count(delivered.date) AS row_count,
           if(dataset IN ('fills', 'candles', 'order_books'), count(*) FILTER (own_day < grid.date), NULL) AS late_rows
    FROM grid LEFT JOIN delivered USING (dataset, date) GROUP BY dataset, grid.date
)
SELECT *, date - (SELECT max(date) FROM counted e WHERE e.dataset = c.dataset AND e.date <= c.date AND row_count > 0)
              AS days_since_data
FROM counted c
"""

_VALUE_RULES = [
    *(
        (table, *rule)
        for table in ("fills", "fill_revisions")
        for rule in [
            *(
                (column, "not_null", "IS NULL")
                for column in ("trade_id", "address", "timestamp", "base_symbol")
            ),
            ("side", "accepted_values", "NOT IN ('buy', 'sell')"),
            ("direction", "accepted_values", f"NOT IN {DIRECTIONS}"),
            ("price", "range", "<= 0"),
            ("size", "range", "<= 0"),
        ]
    ),
    (
        "perp_snapshots",
        "leverage_type",
        "accepted_values",
        "NOT IN ('cross', 'isolated')",
    ),
    ("perp_snapshots", "account_mode", "accepted_values", f"NOT IN {ACCOUNT_MODES}"),
    ("perp_snapshots", "leverage", "range", "NOT BETWEEN 1 AND 50"),
]

SOURCE_VALUE_CHECKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
           (SELECT count(*) FROM {table}) AS rows_checked, count(*) AS failures,
           min(date) AS first_date, max(date) AS last_date
    FROM {table} WHERE {column} {failure_condition}"""
    for table, column, check_name, failure_condition in _VALUE_RULES
)

SOURCE_KEY_CHECKS_SQL = """
SELECT 'unique_revision' AS check_name, NULL::BIGINT AS trade_id, revision_id, NULL::VARCHAR AS wallet,
       count(*) AS row_count
FROM fill_revisions GROUP BY revision_id HAVING count(*) > 1
UNION ALL
SELECT 'unique_fill', trade_id, NULL, address, count(*) FROM fills GROUP BY trade_id, address HAVING count(*) > 1
UNION ALL
SELECT 'revision_has_trade', trade_id, NULL, NULL, count(*)
FROM fill_revisions ANTI JOIN fills USING (trade_id) WHERE trade_id IS NOT NULL GROUP BY trade_id
UNION ALL
SELECT 'holder_has_fills', NULL, NULL, "user", count(*)
FROM perp_snapshots ANTI JOIN fills ON address = "user" GROUP BY "user"
"""

TRADE_PAIRING_AUDIT_SQL = f"""
SELECT trade_id,
       CASE WHEN count(*) = 1 THEN 'missing_side'
            WHEN count(*) > 2 THEN 'extra_side'
            WHEN list(side ORDER BY side) <> ['buy', 'sell'] THEN 'sides'
            WHEN count(DISTINCT crossed) <> 2 THEN 'roles'
            WHEN count(DISTINCT (coin, price, size, timestamp)) > 1 THEN 'terms' END AS fault,
       count(*) AS fill_count, count(*) FILTER (crossed) AS takers, min(timestamp) AS first_at
FROM ({UNIQUE_FILLS_SQL}) GROUP BY trade_id HAVING fault IS NOT NULL
"""

POSITION_CONTINUITY_AUDIT_SQL = f"""
SELECT trade_id, address AS trader, coin, timestamp, lag(trade_id) OVER history AS previous_trade_id, start_position,
       (lag(end_position) OVER history)::DECIMAL(38, 10) AS expected_position,
       start_position - expected_position AS gap
FROM ({UNIQUE_PERP_FILLS_SQL})
WINDOW history AS (PARTITION BY address, coin ORDER BY timestamp, trade_id) QUALIFY gap <> 0
"""

BOOK_INTEGRITY_AUDIT_SQL = f"""
WITH books AS (
    SELECT *, block_time_ms // 60000 AS minute,
           block_time_ms - lag(block_time_ms) OVER (PARTITION BY dex, coin, date ORDER BY block_time_ms) AS gap,
           len([i FOR i IN range(1, len(bids)) IF bid_px[i + 1] >= bid_px[i]])
               + len([i FOR i IN range(1, len(asks)) IF ask_px[i + 1] <= ask_px[i]]) AS misplaced
    FROM (SELECT DISTINCT * FROM ({PARSED_BOOKS_SQL}))
)
SELECT dex, coin, date, count(*) AS snapshots, count(*) FILTER (len(bids) = 0 OR len(asks) = 0) AS empty_side,
       count(*) FILTER (bid_px[1] >= ask_px[1]) AS crossed, count(*) FILTER (misplaced > 0) AS unsorted,
       max(minute) - min(minute) + 1 - count(DISTINCT minute) AS missing_minutes, max(gap) AS longest_gap_ms
FROM books GROUP BY ALL
"""

RECONCILE_CANDLES_SQL = f"""
WITH traded AS (
    SELECT coin, to_timestamp(epoch_ms(timestamp) // 1000) AS timestamp, sum(size) AS fill_volume,
           count(*) AS fill_trades, max(price) AS highest, min(price) AS lowest
    FROM ({UNIQUE_FILLS_SQL}) WHERE crossed GROUP BY 1, 2
)
SELECT coin, timestamp,
       CASE WHEN volume IS NULL THEN 'no_candle'
            WHEN fill_volume IS NULL THEN 'no_fills'
            WHEN (volume, trade_count) <> (fill_volume, fill_trades) THEN 'volume'
            WHEN (high, low) <> (highest, lowest) THEN 'range' END AS fault,
       fill_volume, volume::DECIMAL(38, 10) AS candle_volume, fill_trades, trade_count AS candle_trades
FROM traded FULL JOIN ({UNIQUE_CANDLES_SQL}) USING (coin, timestamp) WHERE fault IS NOT NULL
"""

RECONCILE_POSITIONS_SQL = f"""
WITH compared AS (
    SELECT p.date, file_name, market,
           abs(p.size - arg_max(end_position, (timestamp, trade_id))::DOUBLE) AS distance
    FROM perp_snapshots p
    LEFT JOIN ({UNIQUE_FILLS_SQL}) ON address = "user" AND coin = market AND epoch_ms(timestamp) <= {FILE_TIME_SQL}
    WHERE {FILE_TIME_SQL} IS NOT NULL GROUP BY p.date, file_name, market, "user", p.size
)
SELECT date, file_name, market, count(*) AS positions, count(*) FILTER (distance <= 0.000001) AS matched,
       count(*) FILTER (distance > 0.000001) AS mismatched, count(*) FILTER (distance IS NULL) AS without_fills
FROM compared GROUP BY ALL
"""

RECONCILE_ACCOUNTS_SQL = """
WITH held AS (
    SELECT date, file_name, "user", if(':' IN market, split_part(market, ':', 1), 'core') AS dex,
           sum(if(size > 0, notional, 0)) AS position_long, sum(if(size < 0, notional, 0)) AS position_short
    FROM perp_snapshots GROUP BY ALL
)
SELECT date, file_name, "user", dex,
       CASE WHEN account_value IS NULL THEN 'no_account'
            WHEN position_long IS NULL AND (total_long_notional <> 0 OR total_short_notional <> 0) THEN 'no_positions'
            WHEN abs(position_long - total_long_notional) > 0.015
              OR abs(position_short - total_short_notional) > 0.015 THEN 'totals' END AS fault,
       position_long, position_short, total_long_notional AS account_long, total_short_notional AS account_short
FROM held FULL JOIN account_values USING (date, file_name, "user", dex) WHERE fault IS NOT NULL
"""
