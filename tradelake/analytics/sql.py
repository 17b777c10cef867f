"""Reference SQL (DuckDB dialect) for the analytics queries, used by the tests to validate the Spark jobs.

These queries favor simplicity, using the full-history windows and range joins that the Spark jobs avoid.
"""

from tradelake.sources.sql import (
    DAILY_POSITIONS_SQL,
    FILE_TIME_SQL,
    NEWEST_FILE_FIRST_SQL,
    PARSED_BOOKS_SQL,
    UNIQUE_CANDLES_SQL,
    UNIQUE_FILLS_SQL,
    UNIQUE_PERP_FILLS_SQL,
)

GROWTH_ACCOUNTING_SQL = f"""
WITH active AS (
    SELECT DISTINCT dex, address, week AS seen FROM ({UNIQUE_PERP_FILLS_SQL})
), weeks AS (
    SELECT dex, unnest(generate_series(min(seen), max(seen), INTERVAL 7 DAY))::DATE AS week FROM active GROUP BY dex
), states AS (
    SELECT dex, week, address, bool_or(seen = week) AS now, bool_or(seen = week - 7) AS last_week,
           bool_or(seen < week) AS earlier
    FROM weeks JOIN active USING (dex) GROUP BY ALL
)
SELECT dex, week, count(*) FILTER (now) AS active_traders, count(*) FILTER (now AND NOT earlier) AS new_traders,
       count(*) FILTER (now AND last_week) AS retained_traders,
       count(*) FILTER (now AND earlier AND NOT last_week) AS resurrected_traders,
       count(*) FILTER (last_week AND NOT now) AS churned_traders
FROM states GROUP BY ALL
"""

ROLLING_ACTIVE_TRADERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT dex, address, day FROM ({UNIQUE_PERP_FILLS_SQL})
), days AS (
    SELECT dex, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS trade_date
    FROM active GROUP BY dex
)
SELECT dex, trade_date, count(DISTINCT address) FILTER (day = trade_date) AS active_1d,
       count(DISTINCT address) FILTER (trade_date - day BETWEEN 0 AND 6) AS active_7d,
       count(DISTINCT address) FILTER (trade_date - day BETWEEN 0 AND 29) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM days JOIN active USING (dex) GROUP BY dex, trade_date
"""

BUILDER_REVENUE_SQL = f"""
WITH routed AS (
    SELECT *, min(week) OVER (PARTITION BY builder, address) AS first_week,
           sum(value) OVER (PARTITION BY week) AS week_volume
    FROM ({UNIQUE_FILLS_SQL})
)
SELECT builder, week, count(*) AS fill_count, count(DISTINCT address) AS traders,
       count(DISTINCT address) FILTER (week = first_week) AS new_traders, sum(value)::DOUBLE AS volume_usd,
       sum(ifnull(builder_fee, 0)) AS builder_fees, volume_usd / nullif(max(week_volume), 0) AS volume_share
FROM routed WHERE builder IS NOT NULL GROUP BY builder, week
"""

TRADER_DRAWDOWN_SQL = f"""
WITH daily AS (
    SELECT address AS trader, day, sum(realized_pnl - fee) AS net FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY ALL
), curve AS (
    SELECT *, sum(net) OVER to_date AS equity, count(*) FILTER (net >= 0) OVER to_date AS run
    FROM daily WINDOW to_date AS (PARTITION BY trader ORDER BY day)
), falls AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY trader ORDER BY day), 0) - equity AS fall,
           count(*) FILTER (net < 0) OVER (PARTITION BY trader, run) AS losses
    FROM curve
)
SELECT trader, count(*) AS active_days, sum(net) AS net_pnl, max(fall) AS max_drawdown,
       first(day ORDER BY fall DESC, day) FILTER (fall > 0) AS trough_date, max(losses) AS losing_streak
FROM falls GROUP BY trader
"""

POSITION_ROUND_TRIPS_SQL = f"""
WITH marked AS (
    SELECT *, start_position = 0 OR row_number() OVER (PARTITION BY address, coin ORDER BY timestamp, trade_id) = 1
               AS starts
    FROM ({UNIQUE_PERP_FILLS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY address, coin ORDER BY timestamp, trade_id) AS trip_number
    FROM marked
)
SELECT address AS trader, coin, trip_number, min(timestamp) AS opened_at, max(timestamp) AS last_fill_at,
       count(*) AS fill_count, max(greatest(abs(start_position), abs(end_position)))::DECIMAL(38, 10) AS max_position,
       sum(realized_pnl) AS realized_pnl, sum(fee) AS fees,
       last(end_position ORDER BY timestamp, trade_id) = 0 AS closed, bool_or(is_liquidation IS TRUE) AS liquidated
FROM numbered GROUP BY ALL
"""

FIFO_REALIZED_PNL_SQL = f"""
WITH lots AS (
    SELECT *, sum(size) OVER (PARTITION BY address, coin, side ORDER BY timestamp, trade_id) AS upto,
           upto - size AS since
    FROM ({UNIQUE_PERP_FILLS_SQL}) WHERE size > 0 AND side IN ('buy', 'sell')
), pairs AS (
    SELECT b.address, b.coin, (least(b.upto, s.upto) - greatest(b.since, s.since))::DECIMAL(20, 10) AS quantity,
           s.price - b.price AS gain, abs(epoch_ms(s.timestamp) - epoch_ms(b.timestamp)) / 1000 AS held
    FROM lots b JOIN lots s ON b.address = s.address AND b.coin = s.coin AND b.since < s.upto AND s.since < b.upto
    WHERE b.side = 'buy' AND s.side = 'sell'
), matched AS (
    SELECT address, coin, sum(quantity) AS quantity, round(sum(quantity * gain), 10) AS pnl,
           sum(quantity * held) / sum(quantity) AS held
    FROM pairs GROUP BY ALL
), traded AS (
    SELECT address, coin, sum(if(side = 'buy', size, -size)) AS open_size, sum(realized_pnl) AS reported_pnl
    FROM lots GROUP BY ALL
)
SELECT address AS trader, coin, ifnull(quantity, 0) AS matched_size, open_size,
       ifnull(pnl, 0)::DECIMAL(38, 10) AS fifo_pnl, held AS avg_hold_seconds, reported_pnl
FROM traded LEFT JOIN matched USING (address, coin)
"""

POSITION_HISTORY_SQL = f"""
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM perp_snapshots)
), held AS (
    SELECT "user" AS trader, market, size, entry_price, leverage, date, n,
           n - row_number() OVER (PARTITION BY "user", market, size, entry_price, leverage ORDER BY n) AS run
    FROM ({DAILY_POSITIONS_SQL}) JOIN days USING (date)
), versions AS (
    SELECT trader, market, size, entry_price, leverage, run, min(date) AS valid_from, min(n) AS opens, max(n) AS ends
    FROM held GROUP BY ALL
)
SELECT v.trader, v.market, valid_from, days.date AS valid_to, v.size, v.entry_price, v.leverage,
       if(earlier.n IS NULL, 'opened', 'changed') AS starts_as,
       if(days.n IS NULL, 'current', if(later.n IS NULL, 'closed', 'changed')) AS ends_as
FROM versions v
LEFT JOIN days ON days.n = ends + 1
LEFT JOIN held earlier ON earlier.trader = v.trader AND earlier.market = v.market AND earlier.n = opens - 1
LEFT JOIN held later ON later.trader = v.trader AND later.market = v.market AND later.n = ends + 1
"""

_NEWEST_SNAPSHOT = (
    f"QUALIFY rank() OVER (ORDER BY date DESC, {NEWEST_FILE_FIRST_SQL}) = 1"
)

TRADER_PROFILE_SQL = f"""
WITH trading AS (
    SELECT address AS trader, count(*) AS fills, sum(value) FILTER (asset_class = 'perp')::DOUBLE AS perp,
           sum(value) FILTER (asset_class = 'spot')::DOUBLE AS spot, max(timestamp) AS last_trade_at,
           first(coin ORDER BY in_coin DESC, coin) AS top_coin
    FROM (SELECT *, count(*) OVER (PARTITION BY address, coin) AS in_coin FROM ({UNIQUE_FILLS_SQL})) GROUP BY 1
), positions AS (
    SELECT "user" AS trader, count(*) AS held, sum(abs(notional)) AS gross
    FROM (FROM perp_snapshots {_NEWEST_SNAPSHOT}) GROUP BY 1
), accounts AS (
    SELECT "user" AS trader, max(account_value) AS largest_account_value
    FROM (FROM account_values {_NEWEST_SNAPSHOT}) GROUP BY 1
), balances AS (
    SELECT "user" AS trader, count(*) AS tokens, sum(entry_value) AS cost
    FROM (FROM spot_snapshots {_NEWEST_SNAPSHOT}) GROUP BY 1
)
SELECT trader, ifnull(fills, 0) AS fill_count, ifnull(perp, 0) AS perp_volume_usd, ifnull(spot, 0) AS spot_volume_usd,
       last_trade_at, top_coin, ifnull(held, 0) AS open_positions, ifnull(gross, 0) AS gross_notional,
       largest_account_value, ifnull(tokens, 0) AS tokens_held, ifnull(cost, 0) AS spot_entry_value
FROM trading FULL JOIN positions USING (trader) FULL JOIN accounts USING (trader) FULL JOIN balances USING (trader)
"""

MARKET_CONCENTRATION_SQL = f"""
WITH volumes AS (
    SELECT coin, address, sum(value)::DOUBLE AS volume FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY ALL HAVING volume > 0
), shares AS (
    SELECT *, volume / sum(volume) OVER market AS share, count(*) OVER market AS n,
           row_number() OVER (PARTITION BY coin ORDER BY volume) AS i
    FROM volumes WINDOW market AS (PARTITION BY coin)
)
SELECT coin, count(*) AS traders, sum(volume) AS volume_usd, max(share) AS top_1_share,
       sum(share) FILTER (i > n - 10) AS top_10_share, sum(share * share) AS hhi,
       sum((2 * i - n - 1) * share / n) AS gini
FROM shares GROUP BY coin
"""

MARKET_TRADER_OVERLAP_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY coin) AS traders FROM (SELECT DISTINCT coin, address FROM fills)
)
SELECT a.coin AS coin_a, b.coin AS coin_b, a.traders AS traders_a, b.traders AS traders_b,
       count(*) AS shared_traders, count(*) / (a.traders + b.traders - count(*)) AS jaccard
FROM members a JOIN members b ON a.address = b.address AND a.coin < b.coin GROUP BY 1, 2, 3, 4
"""

MARKET_DAILY_REPORT_SQL = f"""
WITH trading AS (
    SELECT coin AS market, day AS trade_date, count(DISTINCT address) AS traders,
           sum(if(crossed, value, 0))::DOUBLE AS taker_volume_usd, count(*) FILTER (is_liquidation) AS liquidations
    FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY ALL
), closes AS (
    SELECT coin AS market, day AS trade_date, arg_max(close, timestamp) AS close
    FROM ({UNIQUE_CANDLES_SQL}) GROUP BY ALL
), interest AS (
    SELECT market, date AS trade_date, sum(abs(notional)) AS gross_oi_usd FROM ({DAILY_POSITIONS_SQL}) GROUP BY ALL
), spreads AS (
    SELECT market, date AS trade_date, avg(spread) AS avg_spread
    FROM (SELECT DISTINCT * FROM ({PARSED_BOOKS_SQL})) GROUP BY ALL
)
SELECT * FROM trading NATURAL LEFT JOIN closes NATURAL LEFT JOIN interest NATURAL LEFT JOIN spreads
"""

CROSS_DEX_BASIS_SQL = f"""
WITH bars AS (
    SELECT DISTINCT ON (coin, minute) *, epoch_ms(timestamp) // 60000 AS minute
    FROM ({UNIQUE_CANDLES_SQL}) WHERE asset_class = 'perp' AND close > 0 ORDER BY timestamp DESC
), gaps AS (
    SELECT a.coin AS coin_a, b.coin AS coin_b, a.day AS trade_date, 10000 * (a.close - b.close) / b.close AS basis
    FROM bars a JOIN bars b USING (base_symbol, minute) WHERE a.dex <> b.dex AND a.coin < b.coin
)
SELECT coin_a, coin_b, trade_date, count(*) AS minutes, avg(basis) AS avg_basis_bps,
       max(abs(basis)) AS max_abs_basis_bps
FROM gaps GROUP BY ALL
"""

RETURN_CORRELATION_SQL = f"""
WITH closes AS (
    SELECT coin, day, arg_max(close, timestamp)::DOUBLE AS close FROM ({UNIQUE_CANDLES_SQL})
    WHERE close > 0 GROUP BY ALL
), returns AS (
    SELECT today.coin, today.day, ln(today.close / yesterday.close) AS r
    FROM closes today JOIN closes yesterday ON yesterday.coin = today.coin AND yesterday.day = today.day - 1
)
SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS days, stddev_samp(a.r) AS volatility_a,
       stddev_samp(b.r) AS volatility_b, if(volatility_a * volatility_b > 0, corr(a.r, b.r), NULL) AS correlation
FROM returns a JOIN returns b ON a.day = b.day AND a.coin < b.coin GROUP BY 1, 2 HAVING days >= 3
"""

TAKER_SLIPPAGE_SQL = f"""
WITH quoted AS (
    SELECT f.coin, day, side, price, size,
           CASE WHEN epoch_ms(timestamp) - block_time_ms <= 120000 AND bid_px[1] > 0 AND ask_px[1] > 0
                THEN 0.5 * (bids[1].px::DECIMAL(20, 10) + asks[1].px::DECIMAL(20, 10)) END AS mid
    FROM ({UNIQUE_FILLS_SQL}) f
    ASOF LEFT JOIN ({PARSED_BOOKS_SQL}) b ON b.market = f.coin AND epoch_ms(timestamp) >= block_time_ms
    WHERE crossed
)
SELECT coin, day AS trade_date, count(*) AS taker_fills, count(mid) AS quoted_fills,
       sum(if(side = 'buy', size, -size) * (price - mid))::DOUBLE AS slippage_usd,
       10000 * slippage_usd / nullif(sum(size * mid), 0) AS slippage_bps
FROM quoted GROUP BY 1, 2
"""

MAKER_MARKOUTS_SQL = f"""
WITH priced AS (
    SELECT address, trade_id, horizon_seconds, side, price, size, arg_max(close, c.timestamp) AS later
    FROM (SELECT *, unnest([5, 60, 300]::BIGINT[]) AS horizon_seconds FROM ({UNIQUE_FILLS_SQL}) WHERE NOT crossed) f
    LEFT JOIN candles c ON c.coin = f.coin AND c.timestamp > f.timestamp
     AND epoch_ms(c.timestamp) <= epoch_ms(f.timestamp) + 1000 * horizon_seconds
    GROUP BY ALL
)
SELECT address AS maker, horizon_seconds, count(*) AS maker_fills, count(later) AS priced_fills,
       sum(if(side = 'buy', size, -size) * (later - price))::DOUBLE AS markout_usd,
       10000 * markout_usd / nullif(sum(price * size) FILTER (later IS NOT NULL), 0) AS markout_bps
FROM priced GROUP BY 1, 2
"""

TWAP_EXECUTION_SQL = f"""
WITH orders AS (
    SELECT twap_id, address AS trader, coin, side, count(DISTINCT order_id) AS slices, min(timestamp) AS started_at,
           max(timestamp) AS ended_at, sum(size) AS total_size, sum(value) / nullif(sum(size), 0) AS avg_price
    FROM ({UNIQUE_FILLS_SQL}) WHERE twap_id IS NOT NULL GROUP BY ALL
)
SELECT orders.*, sum(volume_quote) / nullif(sum(volume), 0) AS market_vwap,
       max(total_size) / nullif(sum(volume), 0) AS participation
FROM orders LEFT JOIN ({UNIQUE_CANDLES_SQL}) c
  ON c.coin = orders.coin AND epoch_ms(c.timestamp) BETWEEN epoch_ms(started_at) // 1000 * 1000 AND epoch_ms(ended_at)
GROUP BY ALL
"""

LIQUIDATION_CASCADES_SQL = f"""
WITH paused AS (
    SELECT *, epoch_ms(timestamp) - lag(epoch_ms(timestamp)) OVER (PARTITION BY coin ORDER BY timestamp) AS pause
    FROM ({UNIQUE_FILLS_SQL}) WHERE is_liquidation
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY coin ORDER BY timestamp) AS run FROM paused
)
SELECT coin, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS fill_count,
       count(DISTINCT address) AS traders, sum(value)::DOUBLE AS volume_usd,
       sum(if(side = 'sell', value, 0))::DOUBLE AS long_volume_usd,
       first(price ORDER BY timestamp, trade_id, address) AS first_price,
       last(price ORDER BY timestamp, trade_id, address) AS last_price
FROM numbered GROUP BY coin, run
"""

LIQUIDATION_LADDER_SQL = """
WITH tested AS (
    SELECT *, if(size > 0, 'long', 'short') AS side, abs(notional / size) AS mark,
           sign(size) * (mark - liquidation_price) / mark AS distance, unnest([1, 2, 5, 10, 20]::BIGINT[]) AS move_pct
    FROM perp_snapshots WHERE size <> 0 AND notional <> 0
)
SELECT date, file_name, market, side, move_pct, count(*) AS positions,
       count(*) FILTER (distance <= move_pct / 100) AS positions_at_risk,
       sum(if(distance <= move_pct / 100, abs(notional), 0)) AS notional_at_risk
FROM tested GROUP BY ALL
"""

_RANK_ITERATIONS = ", ".join(f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT trader, taker_links, maker_links,
               (0.15 + 0.85 * sum(if(taker_links = 0, score, 0)) OVER ()) / count(*) OVER ()
                   + 0.85 * ifnull(received, 0) AS score
        FROM scores_{iteration} LEFT JOIN (
            SELECT maker AS trader, sum(score / taker_links) AS received
            FROM links JOIN scores_{iteration} ON trader = taker GROUP BY maker
        ) USING (trader)
    )""" for iteration in range(20))

COUNTERPARTY_RANK_SQL = f"""
WITH sides AS (
    SELECT DISTINCT trade_id, address, crossed FROM fills
), links AS MATERIALIZED (
    SELECT t.address AS taker, m.address AS maker FROM sides t JOIN sides m USING (trade_id)
    WHERE t.crossed AND NOT m.crossed
), scores_0 AS MATERIALIZED (
    SELECT trader, count(*) FILTER (takes) AS taker_links, count(*) FILTER (NOT takes) AS maker_links,
           1 / count(*) OVER () AS score
    FROM (SELECT unnest([taker, maker]) AS trader, unnest([true, false]) AS takes FROM links) GROUP BY trader
), {_RANK_ITERATIONS}
SELECT * FROM scores_20
"""

WASH_TRADING_RINGS_SQL = f"""
WITH RECURSIVE perps AS (
    SELECT *, count(*) OVER (PARTITION BY address) AS own_fills FROM ({UNIQUE_PERP_FILLS_SQL})
), purchases AS (
    SELECT b.address AS buyer, s.address AS seller, b.own_fills, count(*) AS n
    FROM perps b JOIN perps s USING (trade_id) WHERE b.side = 'buy' AND s.side = 'sell' GROUP BY ALL
), partners AS (
    SELECT there.buyer AS trader, there.seller AS partner
    FROM purchases there JOIN purchases back ON back.buyer = there.seller AND back.seller = there.buyer
    WHERE least(there.n, back.n) >= 3 AND 5 * (there.n + back.n) >= greatest(there.own_fills, back.own_fills)
), reached AS (
    FROM partners
    UNION SELECT reached.trader, partners.partner FROM reached JOIN partners ON partners.trader = reached.partner
)
SELECT trader, min(partner) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM partners WHERE partners.trader = reached.trader) AS partners
FROM reached GROUP BY trader
"""

_DOLLARS = "('QUSA', 'QUSB', 'QUSC')"

FEE_REVENUE_SQL = f"""
SELECT day AS trade_date, dex, asset_class, sum(value)::DOUBLE AS volume_usd,
       sum(if(paid > 0, paid, 0))::DOUBLE AS fees_usd, sum(if(paid < 0, -paid, 0))::DOUBLE AS rebates_usd,
       ifnull(sum(paid), 0)::DOUBLE AS net_fees_usd, count(*) - count(paid) AS unvalued_fees,
       10000 * net_fees_usd / nullif(volume_usd, 0) AS net_fee_bps
FROM (
    SELECT *, CASE WHEN fee_token IN {_DOLLARS} OR fee = 0 THEN fee
                   WHEN fee_token = base_symbol AND quote_symbol IN {_DOLLARS} THEN fee * price END AS paid
    FROM ({UNIQUE_FILLS_SQL})
) GROUP BY 1, 2, 3
"""

FUNDING_FLOWS_SQL = f"""
WITH held AS ({DAILY_POSITIONS_SQL}),
days AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM (SELECT DISTINCT date FROM held)),
changes AS (
    SELECT now.*, now.date - previous AS days_spanned, now.funding_pnl - was.funding_pnl AS earned
    FROM held now JOIN days USING (date)
    LEFT JOIN held was ON was."user" = now."user" AND was.market = now.market AND was.date = previous
         AND sign(was.size) = sign(now.size) AND (now.funding_pnl <> 0 OR was.funding_pnl = 0)
         AND (now.entry_price = was.entry_price OR abs(now.size) > abs(was.size))
    WHERE now.size <> 0
)
SELECT date AS snapshot_date, market, if(size > 0, 'long', 'short') AS side, days_spanned, count(earned) AS positions,
       count(*) - count(earned) AS unmeasured_positions, sum(if(earned IS NULL, 0, abs(notional))) AS notional_usd,
       sum(earned) AS funding_usd, 10000 * funding_usd / days_spanned / nullif(notional_usd, 0) AS funding_bps
FROM changes GROUP BY 1, 2, 3, 4
"""

MARK_TO_MARKET_PNL_SQL = f"""
WITH closes AS (
    SELECT DISTINCT ON (date) date, file_name, {FILE_TIME_SQL} AS ms FROM perp_snapshots
    WHERE ms IS NOT NULL ORDER BY {NEWEST_FILE_FIRST_SQL}
), periods AS (
    SELECT date AS period_end, ms, lag(date) OVER (ORDER BY date) AS opened, lag(ms) OVER (ORDER BY date) AS opened_ms
    FROM closes QUALIFY opened IS NOT NULL
), marks AS (
    SELECT date, "user" AS trader, abs(notional) * sign(size) - size * entry_price AS gain
    FROM perp_snapshots JOIN closes USING (date, file_name)
)
SELECT period_end, trader, ifnull(sum(pnl), 0) AS realized_pnl, ifnull(sum(fee), 0) AS fees,
       ifnull(sum(first_gain), 0) AS unrealized_start, ifnull(sum(last_gain), 0) AS unrealized_end,
       realized_pnl - fees + unrealized_end - unrealized_start AS net_pnl
FROM (
    SELECT period_end, address AS trader, realized_pnl AS pnl, fee
    FROM ({UNIQUE_PERP_FILLS_SQL}) JOIN periods ON epoch_ms(timestamp) > opened_ms AND epoch_ms(timestamp) <= ms
    UNION ALL BY NAME SELECT period_end, trader, gain AS first_gain FROM marks JOIN periods ON date = opened
    UNION ALL BY NAME SELECT period_end, trader, gain AS last_gain FROM marks JOIN periods ON date = period_end
) GROUP BY 1, 2
"""

SPOT_PORTFOLIO_VALUE_SQL = f"""
WITH prices AS (
    SELECT file_name, token, first(close ORDER BY timestamp DESC, coin)::DOUBLE AS last_close
    FROM (SELECT DISTINCT file_name, token, {FILE_TIME_SQL} AS ms FROM spot_snapshots)
    JOIN candles ON base_symbol = token AND epoch_ms(timestamp) < ms
    WHERE asset_class = 'spot' AND quote_symbol IN {_DOLLARS} AND close > 0 GROUP BY 1, 2
)
SELECT date, file_name, "user", count(*) AS tokens, count(*) - count(price) AS unpriced_tokens,
       ifnull(sum(balance * price), 0) AS value_usd, sum(if(token IN {_DOLLARS}, balance, 0)) AS cash_usd,
       sum(if(price IS NULL, 0, entry_value)) AS cost_usd, value_usd / nullif(cost_usd, 0) AS value_to_cost
FROM (
    SELECT *, if(token IN {_DOLLARS}, 1, last_close) AS price
    FROM spot_snapshots LEFT JOIN prices USING (file_name, token)
) GROUP BY 1, 2, 3
"""

ORDER_FLOW_IMBALANCE_SQL = f"""
SELECT coin, to_timestamp(epoch_ms(timestamp) // 3600000 * 3600) AS timestamp, count(*) AS trades,
       sum(if(side = 'buy', value, 0))::DOUBLE AS bought_usd, sum(if(side = 'sell', value, 0))::DOUBLE AS sold_usd,
       (bought_usd - sold_usd) / nullif(bought_usd + sold_usd, 0) AS imbalance
FROM ({UNIQUE_FILLS_SQL}) WHERE crossed GROUP BY 1, 2
"""

POSITION_FLOWS_SQL = f"""
WITH changes AS (
    SELECT day, coin, price * (greatest(end_position, 0) - greatest(start_position, 0)) AS long,
           price * (least(start_position, 0) - least(end_position, 0)) AS short
    FROM ({UNIQUE_PERP_FILLS_SQL})
)
SELECT day AS trade_date, coin, sum(greatest(long, 0))::DOUBLE AS longs_opened_usd,
       sum(greatest(-long, 0))::DOUBLE AS longs_closed_usd, sum(greatest(short, 0))::DOUBLE AS shorts_opened_usd,
       sum(greatest(-short, 0))::DOUBLE AS shorts_closed_usd
FROM changes GROUP BY ALL
"""
