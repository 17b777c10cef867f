"""Reference SQL (DuckDB dialect) over the raw tables, used by the tests to verify job output.

The first queries are base reads of the raw tables, shared by several packages.
"""

UNIQUE_FILLS_SQL = """
SELECT *, price * size AS value, CAST(timezone('UTC', timestamp) AS DATE) AS day,
       CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week,
       start_position + CASE side WHEN 'buy' THEN size ELSE -size END AS end_position
FROM (SELECT DISTINCT * FROM fills)
"""

UNIQUE_PERP_FILLS_SQL = f"SELECT * FROM ({UNIQUE_FILLS_SQL}) WHERE asset_class = 'perp'"

UNIQUE_CANDLES_SQL = """
SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM (SELECT DISTINCT * FROM candles)
"""

FILE_TIME_SQL = r"TRY_CAST(regexp_extract(file_name, '_(\d+)\.parquet', 1) AS BIGINT)"

NEWEST_FILE_FIRST_SQL = f"{FILE_TIME_SQL} DESC NULLS LAST, file_name DESC"

DAILY_POSITIONS_SQL = f"""
SELECT DISTINCT ON (date, "user", market) * FROM perp_snapshots ORDER BY {NEWEST_FILE_FIRST_SQL}
"""

PARSED_BOOKS_SQL = r"""
SELECT *, regexp_replace(file_name, '\.parquet$', '') AS coin,
       CASE dex WHEN 'core' THEN '' ELSE dex || ':' END || replace(coin, '%2F', '/') AS market,
       [if(isfinite(x), x, NULL) FOR x IN [TRY_CAST(l.px AS DOUBLE) FOR l IN bids]] AS bid_px,
       [if(isfinite(x), x, NULL) FOR x IN [TRY_CAST(l.sz AS DOUBLE) FOR l IN bids]] AS bid_sz,
       [if(isfinite(x), x, NULL) FOR x IN [TRY_CAST(l.px AS DOUBLE) FOR l IN asks]] AS ask_px,
       [if(isfinite(x), x, NULL) FOR x IN [TRY_CAST(l.sz AS DOUBLE) FOR l IN asks]] AS ask_sz,
       ask_px[1] - bid_px[1] AS spread, (bid_px[1] + ask_px[1]) / 2 AS mid
FROM order_books
"""

SPLIT_FILL_SUBSETS_SQL = """
WITH routed AS (
    SELECT date, price * size AS value, unnest(list_concat(
        ['global/fills/raw'],
        CASE asset_class
            WHEN 'spot' THEN ['global/fills/spot/' || s
                              FOR s IN ['all', if(builder IS NOT NULL, 'builder_fills', NULL)]]
            WHEN 'perp' THEN ['by_dex/' || dex || '/fills/perp/' || s FOR s IN [
                'all', if(is_liquidation, 'liquidations', NULL),
                if(direction = 'Auto-Deleveraging', 'adl', NULL),
                if(builder IS NOT NULL, 'builder_fills', NULL), if(twap_id IS NOT NULL, 'twap_fills', NULL)]]
        END)) AS folder
    FROM fills
)
SELECT folder, date, count(*) AS row_count, sum(value)::DOUBLE AS volume_usd
FROM routed WHERE folder IS NOT NULL GROUP BY ALL
"""
