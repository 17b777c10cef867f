"""The metrics and widgets in plain SQL (DuckDB dialect), with which the tests compare the jobs."""

from tradelake.functions.tiers import PNL_COHORTS, VOLUME_TIERS
from tradelake.plans.sql import WAREHOUSE_SQL, tier_case
from tradelake.sources.sql import UNIQUE_PERP_FILLS_SQL

_LAST_30_DAYS = "BETWEEN DATE '2026-04-04' AND DATE '2026-05-03'"
_RECENT_FILLS = f"SELECT * FROM ({UNIQUE_PERP_FILLS_SQL}) WHERE day {_LAST_30_DAYS}"

_FILL_MEASURES = """
count(DISTINCT address) AS unique_traders, count(*) AS total_trades, sum(value)::DOUBLE AS total_volume_usd,
sum(realized_pnl)::DOUBLE AS total_pnl, sum(fee)::DOUBLE AS total_fees,
count(*) FILTER (is_liquidation) AS total_liquidations
"""

_TIERED_TRADERS = f"""
{WAREHOUSE_SQL}
SELECT *, {tier_case("volume_percentile", VOLUME_TIERS)} AS volume_tier,
       1 + len([p FOR p IN [50, 90, 99] IF volume_percentile >= p]) AS tier_order,
       {tier_case("lifetime_pnl", PNL_COHORTS)} AS pnl_cohort,
       1 + len([b FOR b IN [-10000, -1000, 0, 1000, 10000] IF lifetime_pnl >= b]) AS band_order
FROM trader_summary
"""

FILLS_METRICS_SQL = f"""
WITH by_grain AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({UNIQUE_PERP_FILLS_SQL})
), by_member AS (
    SELECT *, unnest(['all', 'base_symbol', 'trader']) AS dimension, unnest([NULL, base_symbol, address]) AS member
    FROM by_grain
)
SELECT grain, date_trunc(grain, day)::DATE AS period, dimension, member, {_FILL_MEASURES},
       total_volume_usd / total_trades AS avg_trade_size, avg(crossed::INT) AS taker_ratio
FROM by_member GROUP BY 1, 2, 3, 4
"""

TRADER_METRICS_SQL = f"""
SELECT cohort_week, volume_tier, pnl_cohort, count(*) AS trader_count, fsum(lifetime_volume_usd) AS total_volume,
       fsum(lifetime_pnl) AS total_pnl, fsum(lifetime_fees) AS total_fees,
       sum(total_liquidations)::BIGINT AS total_liquidations, avg(active_days) AS avg_active_days,
       avg(avg_trade_size_usd) AS avg_trade_size
FROM ({_TIERED_TRADERS}) GROUP BY ALL
"""

RETENTION_METRICS_SQL = f"""
{WAREHOUSE_SQL}
SELECT ['cohort_week', 'weeks_since_first_trade', 'all'][grouping(cohort_week, weeks_since_first_trade)]
           AS dimension,
       cohort_week, weeks_since_first_trade, sum(retained_traders)::BIGINT AS retained_traders,
       sum(cohort_size)::BIGINT AS cohort_size, avg(retention_rate) AS avg_retention_rate
FROM cohort_retention GROUP BY GROUPING SETS ((cohort_week), (weeks_since_first_trade), ())
"""

PERCENT_OF_TOTAL_SQL = f"""
WITH measured AS (
    SELECT base_symbol, grouping(base_symbol) = 1 AS is_total, {_FILL_MEASURES}
    FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY ROLLUP (base_symbol)
), long AS (
    UNPIVOT measured ON COLUMNS(* EXCLUDE (base_symbol, is_total))::DOUBLE INTO NAME measure VALUE value
)
SELECT part.base_symbol, measure, part.value, whole.value AS total, part.value / nullif(whole.value, 0) AS share
FROM long part JOIN long whole USING (measure) WHERE whole.is_total AND NOT part.is_total
"""

KPI_COMPARISON_SQL = f"""
WITH measured AS (
    SELECT day {_LAST_30_DAYS} AS is_current, {_FILL_MEASURES}
    FROM ({UNIQUE_PERP_FILLS_SQL}) WHERE day BETWEEN DATE '2026-03-05' AND DATE '2026-05-03' GROUP BY 1
), long AS (
    UNPIVOT measured ON COLUMNS(* EXCLUDE (is_current))::DOUBLE INTO NAME measure VALUE value
)
SELECT measure, max(value) FILTER (is_current) AS current_value, max(value) FILTER (NOT is_current) AS previous_value,
       (current_value - previous_value) / nullif(abs(previous_value), 0) AS percent_change
FROM (SELECT unnest(['total_volume_usd', 'unique_traders', 'total_pnl', 'total_liquidations']) AS measure)
LEFT JOIN long USING (measure) GROUP BY measure
"""

KPI_SPARKLINES_SQL = f"""
SELECT trade_date, total_volume_usd, unique_traders, total_pnl, total_liquidations
FROM (SELECT day AS trade_date, {_FILL_MEASURES} FROM ({_RECENT_FILLS}) GROUP BY 1)
"""

DAILY_PNL_SQL = f"SELECT trade_date, total_pnl FROM ({KPI_SPARKLINES_SQL})"

DAILY_ACTIVE_TRADERS_SQL = (
    f"SELECT trade_date, unique_traders FROM ({KPI_SPARKLINES_SQL})"
)

COIN_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(value) DESC, base_symbol NULLS LAST) AS rank, base_symbol,
       sum(value)::DOUBLE AS total_volume_usd, count(*) AS total_trades, count(DISTINCT address) AS unique_traders
FROM ({_RECENT_FILLS}) GROUP BY base_symbol QUALIFY rank <= 10
"""

TOP_COIN_SERIES_SQL = f"""
SELECT day AS trade_date, leader.base_symbol, rank, sum(value)::DOUBLE AS total_volume_usd
FROM ({_RECENT_FILLS}) fill
JOIN ({COIN_LEADERBOARD_SQL}) leader ON leader.base_symbol IS NOT DISTINCT FROM fill.base_symbol AND rank <= 5
GROUP BY ALL
"""

TRADERS_BY_VOLUME_TIER_SQL = f"""
SELECT volume_tier, tier_order, count(*) AS trader_count FROM ({_TIERED_TRADERS})
WHERE first_trade_date {_LAST_30_DAYS} GROUP BY ALL ORDER BY tier_order
"""

TRADERS_BY_PNL_COHORT_SQL = f"""
SELECT pnl_cohort, band_order, count(*) AS trader_count FROM ({_TIERED_TRADERS})
WHERE first_trade_date {_LAST_30_DAYS} GROUP BY ALL ORDER BY band_order
"""

RETENTION_CURVE_SQL = f"""
{WAREHOUSE_SQL}
SELECT weeks_since_first_trade, count(*) AS cohorts, avg(retention_rate) AS avg_retention_rate
FROM cohort_retention WHERE cohort_week {_LAST_30_DAYS} GROUP BY 1 ORDER BY 1
"""


def _widget_values_sql(widget: str, dataset: str, label: str, *series: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{widget}', {label}::VARCHAR, '{name}', {name}::DOUBLE FROM ({dataset})"
        for name in series
    )


OVERVIEW_DASHBOARD_SQL = " UNION ALL ".join(
    [
        f"""SELECT 'top_coins' AS widget, trade_date::VARCHAR AS label, base_symbol AS series,
                   total_volume_usd AS value FROM ({TOP_COIN_SERIES_SQL})""",
        _widget_values_sql(
            "kpis", KPI_COMPARISON_SQL, "measure", "current_value", "percent_change"
        ),
        _widget_values_sql(
            "sparklines",
            KPI_SPARKLINES_SQL,
            "trade_date",
            "total_volume_usd",
            "unique_traders",
        ),
        _widget_values_sql(
            "sparklines",
            KPI_SPARKLINES_SQL,
            "trade_date",
            "total_pnl",
            "total_liquidations",
        ),
        _widget_values_sql("daily_pnl", DAILY_PNL_SQL, "trade_date", "total_pnl"),
        _widget_values_sql(
            "active_traders", DAILY_ACTIVE_TRADERS_SQL, "trade_date", "unique_traders"
        ),
        _widget_values_sql(
            "leaderboard",
            COIN_LEADERBOARD_SQL,
            "base_symbol",
            "total_volume_usd",
            "total_trades",
            "unique_traders",
        ),
        _widget_values_sql(
            "volume_tiers", TRADERS_BY_VOLUME_TIER_SQL, "volume_tier", "trader_count"
        ),
        _widget_values_sql(
            "pnl_cohorts", TRADERS_BY_PNL_COHORT_SQL, "pnl_cohort", "trader_count"
        ),
        _widget_values_sql(
            "retention",
            RETENTION_CURVE_SQL,
            "weeks_since_first_trade",
            "avg_retention_rate",
        ),
    ]
)
