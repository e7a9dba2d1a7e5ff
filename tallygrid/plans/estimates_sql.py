"""DuckDB reference queries that compute exact values for the jobs in `plans.estimates`.

The jobs return estimates, so tests check their error against these values instead of equality.
"""

from tallygrid.plans.common_sql import CELLS, COUNTED, history_range

LIVE_CELLS = f"SELECT proc_id, month_start, n FROM ({CELLS}) WHERE live ORDER BY ALL"

EXACT_USED_PROCS = f"""
    WITH counted AS ({COUNTED})
    SELECT block_id, month_start, count(*) AS n, count(DISTINCT proc_id) AS used_procs,
           (SELECT count(DISTINCT proc_id) FROM counted b
            WHERE b.block_id = a.block_id
              AND b.month_start BETWEEN a.month_start - INTERVAL 11 MONTH AND a.month_start
           ) AS used_procs_12m
    FROM counted a GROUP BY block_id, month_start"""

SORTED_RECORDING_DELAYS = f"""
    SELECT block_id, year, list(seconds ORDER BY seconds) AS delays
    FROM (SELECT *, greatest(epoch_us(recorded_at) - epoch_us(ts), 0) // 1000000 AS seconds
          FROM ({COUNTED}))
    GROUP BY ALL"""

EXACT_PROC_SHARES = """
    SELECT *, (sum(n) OVER (PARTITION BY year))::BIGINT AS year_total
    FROM (SELECT year(ts)::INTEGER AS year, proc_id, count(*) AS n
          FROM proc_tx WHERE active AND proc_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)"""

EXACT_BLOCK_YEAR_TOTALS = f"""
    WITH years AS (
        SELECT unnest(generate_series(year(range_start), year(range_end)))::INTEGER AS year
        FROM ({history_range()})
    )
    SELECT block_id, year, count(ts) AS n
    FROM (SELECT * FROM proc_blocks, years WHERE active)
    LEFT JOIN ({COUNTED}) USING (block_id, year)
    GROUP BY ALL"""

ACTUAL_AND_YEAR_EARLIER_COUNTS = f"""
    WITH live AS ({LIVE_CELLS})
    SELECT a.proc_id, a.month_start, a.n AS actual, b.n AS year_earlier
    FROM live a
    JOIN live b ON b.proc_id = a.proc_id AND b.month_start = a.month_start - INTERVAL 12 MONTH
    WHERE a.month_start BETWEEN DATE '2025-07-01' AND DATE '2026-06-01'
      AND a.proc_id IN (SELECT proc_id FROM live WHERE month_start = DATE '2024-07-01')"""

DORMANCY_OUTCOMES = f"""
    SELECT proc_id,
           count(*) FILTER (ts >= DATE '2024-07-01' AND ts < DATE '2025-07-01') AS n_last_year,
           count(*) FILTER (ts >= DATE '2025-07-01' AND ts < DATE '2026-07-01') = 0 AS went_dormant
    FROM ({COUNTED}) GROUP BY proc_id HAVING n_last_year > 0"""

COUNTS_BY_MONTH_OF_YEAR = f"""
    SELECT proc_id,
           [{", ".join(f"count(*) FILTER (month(ts) = {month})" for month in range(1, 13))}] AS counts
    FROM ({COUNTED}) GROUP BY proc_id HAVING count(*) >= 60"""

KNOWN_AND_FINAL_COUNTS = f"""
    SELECT block_id, month_start, count(*) FILTER (recorded_at < DATE '2025-07-01') AS n_known,
           count(*) AS n_final
    FROM ({COUNTED}) WHERE month_start BETWEEN DATE '2025-04-01' AND DATE '2025-06-01'
    GROUP BY ALL HAVING n_known > 0"""
