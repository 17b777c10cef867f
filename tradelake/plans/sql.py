"""Reference SQL (DuckDB dialect) for the warehouse tables, used by tests to verify job output."""

from collections.abc import Sequence
from operator import eq, ge, gt, lt

from tradelake.functions.tiers import PNL_BUCKETS, Tier
from tradelake.sources.sql import DAILY_POSITIONS_SQL, UNIQUE_PERP_FILLS_SQL


def tier_case(value: str, tiers: Sequence[Tier]) -> str:
    """Build a CASE expression that returns the label of the first tier matching ``value``."""
    sql_operators = {eq: "=", ge: ">=", gt: ">", lt: "<"}
    *bounded_tiers, default_tier = tiers
    branches = " ".join(
        f"WHEN {value} {sql_operators[tier.compare]} {tier.bound} THEN '{tier.label}'"
        for tier in bounded_tiers
    )
    return f"CASE {branches} ELSE '{default_tier.label}' END"


# CTEs for the eight warehouse tables. Requires the "loaded" (perp fills) and "visible" (daily positions) CTEs.
_TABLES_SQL = f"""
stage_fills AS (
    SELECT trade_id, tx_hash, address AS trader, coin, base_symbol, quote_symbol, side, direction,
           price::DOUBLE AS price, size::DOUBLE AS size, value::DOUBLE AS volume_usd,
           realized_pnl::DOUBLE AS realized_pnl, fee::DOUBLE AS fee, fee_token,
           start_position::DOUBLE AS start_position, is_liquidation, liquidation_method,
           liquidation_mark_px::DOUBLE AS liquidation_mark_px, crossed, builder, timestamp,
           day AS trade_date, date AS partition_date
    FROM loaded
),
stage_positions AS (
    SELECT * EXCLUDE (file_name) RENAME ("user" AS trader, date AS snapshot_date)
    FROM visible WHERE date >= DATE '2026-04-03'
),
trader_daily AS (
    SELECT day AS trade_date, address AS trader, base_symbol, count(*) AS trade_count,
           sum(value)::DOUBLE AS volume_usd, sum(realized_pnl)::DOUBLE AS realized_pnl,
           sum(fee)::DOUBLE AS fees_paid, count(nullif(is_liquidation, false)) AS liquidations,
           count_if(side = 'buy')::BIGINT AS buys, count_if(side = 'sell')::BIGINT AS sells,
           volume_usd / trade_count AS avg_trade_size_usd,
           count_if(crossed)::BIGINT AS taker_fills, trade_count - taker_fills AS maker_fills
    FROM loaded GROUP BY 1, 2, 3
),
trader_cohorts AS (
    SELECT DISTINCT ON (address)
           address AS trader, day AS first_trade_date, week AS cohort_week, timestamp AS first_trade_at
    FROM loaded ORDER BY timestamp
),
lifetimes AS (
    SELECT address AS trader, min(week) AS cohort_week, min(day) AS first_trade_date,
           count(DISTINCT day) AS active_days, count(*) AS total_trades, sum(value) AS volume,
           sum(realized_pnl) AS pnl, sum(fee) AS fees, count(nullif(is_liquidation, false)) AS liquidated,
           count_if(crossed)::BIGINT AS taken
    FROM loaded GROUP BY 1
),
trader_summary AS (
    SELECT trader, cohort_week, first_trade_date, active_days, total_trades,
           volume::DOUBLE AS lifetime_volume_usd, pnl::DOUBLE AS lifetime_pnl, fees::DOUBLE AS lifetime_fees,
           liquidated AS total_liquidations, taken AS total_taker_fills, total_trades - taken AS total_maker_fills,
           (SELECT avg(avg_trade_size_usd) FROM trader_daily d WHERE d.trader = l.trader) AS avg_trade_size_usd,
           ntile(100) OVER (ORDER BY volume, trader) AS volume_percentile
    FROM lifetimes l
),
cohort_retention AS (
    SELECT cohort_week, week AS active_week, (week - cohort_week) // 7 AS weeks_since_first_trade,
           count(DISTINCT address) AS retained_traders, any_value(peers) AS cohort_size,
           retained_traders / cohort_size AS retention_rate
    FROM loaded
    JOIN (SELECT trader, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS peers FROM lifetimes)
      ON trader = address
    GROUP BY 1, 2
),
pnl_distribution AS (
    SELECT {tier_case("pnl", PNL_BUCKETS)} AS pnl_bucket,
           count(*) AS trader_count, sum(volume)::DOUBLE AS bucket_volume_usd, avg(pnl) AS avg_pnl,
           min(pnl)::DOUBLE AS min_pnl, max(pnl)::DOUBLE AS max_pnl
    FROM lifetimes GROUP BY 1
),
open_interest AS (
    SELECT snapshot_date, market, count(*) AS open_positions, count(DISTINCT trader) AS traders,
           sum(exposure) AS gross_oi_usd, sum(if(size > 0, exposure, NULL)) AS long_oi_usd,
           sum(if(size < 0, exposure, NULL)) AS short_oi_usd, avg(leverage) AS avg_leverage,
           quantile_cont(leverage, 0.5) AS median_leverage, max(leverage) AS max_leverage,
           count_if(leverage_type = 'isolated')::BIGINT AS isolated_positions,
           count_if(leverage_type = 'cross')::BIGINT AS cross_positions
    FROM (SELECT *, abs(notional) AS exposure FROM stage_positions) GROUP BY 1, 2
)
"""

_TOTALS_SQL = """
SELECT 'stage_fills' AS table_name, 'staging' AS layer, count(*) AS row_count, sum(volume_usd) AS total_usd
FROM stage_fills
UNION ALL SELECT 'stage_positions', 'staging', count(*), sum(abs(notional)) FROM stage_positions
UNION ALL SELECT 'trader_daily', 'intermediate', count(*), sum(volume_usd) FROM trader_daily
UNION ALL SELECT 'trader_cohorts', 'intermediate', count(*), NULL FROM trader_cohorts
UNION ALL SELECT 'trader_summary', 'marts', count(*), sum(lifetime_volume_usd) FROM trader_summary
UNION ALL SELECT 'cohort_retention', 'marts', count(*), NULL FROM cohort_retention
UNION ALL SELECT 'pnl_distribution', 'marts', count(*), sum(bucket_volume_usd) FROM pnl_distribution
UNION ALL SELECT 'open_interest', 'marts', count(*), sum(gross_oi_usd) FROM open_interest
"""


def _warehouse_ctes(fills_sql: str, last_day: str = "infinity") -> str:
    positions_sql = f"FROM ({DAILY_POSITIONS_SQL}) WHERE date <= DATE '{last_day}'"
    return f"WITH perps AS ({UNIQUE_PERP_FILLS_SQL}), loaded AS ({fills_sql}), visible AS ({positions_sql}), {_TABLES_SQL}"


def _incremental_load_sql(*days: str) -> str:
    """Build a query that simulates an incremental fill load on each of ``days``, starting from an empty table."""
    run_ctes = [f"""after_{run_index + 1} AS (
            FROM after_{run_index} UNION ALL FROM perps
            WHERE date <= DATE '{day}'
              AND coalesce(timestamp > (SELECT max(timestamp) FROM after_{run_index}), date >= DATE '{day}' - 30)
        )""" for run_index, day in enumerate(days)]
    return f"WITH after_0 AS (FROM perps WHERE false), {', '.join(run_ctes)} FROM after_{len(days)}"


# WITH clause that defines the eight tables over the full fill history.
WAREHOUSE_SQL = _warehouse_ctes("FROM perps")
_FIRST_LOAD_SQL = _warehouse_ctes("FROM perps WHERE date >= DATE '2026-04-03'")

FULL_REFRESH_SQL = _FIRST_LOAD_SQL + _TOTALS_SQL
DAILY_REFRESH_SQL = (
    _warehouse_ctes(
        _incremental_load_sql("2026-04-28", "2026-05-03"), last_day="2026-05-03"
    )
    + f"SELECT * EXCLUDE (layer) FROM ({_TOTALS_SQL})"
)
RECLAIM_WAREHOUSE_SQL = (
    _warehouse_ctes(
        _incremental_load_sql("2026-04-19", "2026-04-28", "2026-05-03"),
        last_day="2026-05-03",
    )
    + f"""
SELECT * EXCLUDE (layer) FROM ({_TOTALS_SQL}) LEFT JOIN (
    SELECT 'stage_fills' AS table_name, min(trade_date) AS first_date, max(trade_date) AS last_date FROM stage_fills
    UNION ALL SELECT 'stage_positions', min(snapshot_date), max(snapshot_date) FROM stage_positions
    UNION ALL SELECT 'trader_daily', min(trade_date), max(trade_date) FROM trader_daily
    UNION ALL SELECT 'trader_cohorts', min(first_trade_date), max(first_trade_date) FROM trader_cohorts
    UNION ALL SELECT 'trader_summary', min(first_trade_date), max(first_trade_date) FROM trader_summary
    UNION ALL SELECT 'cohort_retention', min(active_week), max(active_week) FROM cohort_retention
    UNION ALL SELECT 'open_interest', min(snapshot_date), max(snapshot_date) FROM open_interest
) USING (table_name)
"""
)
BACKFILL_HISTORY_SQL = f"""
WITH perps AS ({UNIQUE_PERP_FILLS_SQL}), loaded AS ({_incremental_load_sql("2026-04-28", "2026-05-03")}),
states AS (
    SELECT *, day = min(day) OVER (PARTITION BY whole, address) AS first_day
    FROM (SELECT *, false AS whole FROM loaded UNION ALL SELECT *, true FROM perps)
)
SELECT day AS trade_date, count(*) FILTER (NOT whole) AS fills_before, count(*) FILTER (whole) AS fills_after,
       sum(if(whole, 0, value))::DOUBLE AS volume_before_usd, sum(if(whole, value, 0))::DOUBLE AS volume_after_usd,
       count(DISTINCT address) FILTER (first_day AND NOT whole) AS new_traders_before,
       count(DISTINCT address) FILTER (first_day AND whole) AS new_traders_after
FROM states GROUP BY 1
"""
STAGE_FILLS_SQL = _FIRST_LOAD_SQL + "SELECT * FROM stage_fills"
LOAD_FILLS_INCREMENTAL_SQL = (
    _warehouse_ctes(
        _incremental_load_sql("2026-04-01", "2026-04-19", "2026-04-28", "2026-05-03")
    )
    + "SELECT * FROM stage_fills"
)
STAGE_POSITIONS_SQL = WAREHOUSE_SQL + "SELECT * FROM stage_positions"
TRADER_DAILY_SQL = WAREHOUSE_SQL + "SELECT * FROM trader_daily"
TRADER_COHORTS_SQL = WAREHOUSE_SQL + "SELECT * FROM trader_cohorts"
TRADER_SUMMARY_SQL = WAREHOUSE_SQL + "SELECT * FROM trader_summary"
COHORT_RETENTION_SQL = (
    WAREHOUSE_SQL + "SELECT * FROM cohort_retention ORDER BY cohort_week, active_week"
)
PNL_DISTRIBUTION_SQL = (
    WAREHOUSE_SQL + "SELECT * FROM pnl_distribution ORDER BY avg_pnl DESC"
)
OPEN_INTEREST_SQL = WAREHOUSE_SQL + "SELECT * FROM open_interest"
COHORT_SIZES_SQL = (
    WAREHOUSE_SQL + "SELECT DISTINCT cohort_week, cohort_size FROM cohort_retention"
)
ACTIVE_WEEKS_SQL = (
    WAREHOUSE_SQL + "SELECT DISTINCT address AS trader, week AS active_week FROM loaded"
)

COHORT_VALUE_SQL = f"""
{WAREHOUSE_SQL},
cells AS (
    SELECT cohort_week, week AS active_week, sum(value) AS volume, sum(fee) AS paid
    FROM loaded JOIN trader_cohorts ON trader = address GROUP BY ALL
)
SELECT cohort_week, active_week, retained_traders AS active_traders, volume::DOUBLE AS volume_usd,
       paid::DOUBLE AS fees_paid, cohort_size,
       sum(paid) OVER (PARTITION BY cohort_week ORDER BY active_week) / cohort_size AS lifetime_fees_per_trader
FROM cells JOIN cohort_retention USING (cohort_week, active_week)
"""

UPSERT_FILL_REVISIONS_SQL = """
SELECT DISTINCT ON (trade_id, address)
       trade_id, address AS trader, coin, side, price::DOUBLE AS price, size::DOUBLE AS size,
       (price * size)::DOUBLE AS volume_usd, realized_pnl::DOUBLE AS realized_pnl, fee::DOUBLE AS fee,
       timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS trade_date, revision_id
FROM (FROM fills UNION ALL BY NAME FROM fill_revisions)
WHERE trade_id IS NOT NULL AND address IS NOT NULL AND timestamp IS NOT NULL
ORDER BY revision_id DESC NULLS LAST
"""
