"""DuckDB reference queries for the jobs in `plans.analyses`."""

from tallygrid.plans.common_sql import (
    CELLS,
    COUNTED,
    MONTH_CELLS,
    history_range,
    visible_procs,
)

CATALOG_COVERAGE = f"""
    SELECT block_id, month_start, count(*) FILTER (NOT live) AS n_st,
           count(*) FILTER (live AND n = 0) AS n_idle, count(*) FILTER (n > 0) AS n_used,
           count(*) FILTER (date_trunc('month', enabled_on) = month_start) AS n_opened,
           n_used / nullif(n_idle + n_used, 0) AS used_share
    FROM ({CELLS}) GROUP BY block_id, month_start"""

BLOCK_STATUS_REPORT = f"""
    SELECT block_id, block_order, block_name, year, {MONTH_CELLS}, sum(total)::BIGINT AS total
    FROM (SELECT block_id, block_order, block_name, year, month_start, sum(n) AS total,
                 IF(bool_or(live), sum(n)::VARCHAR, 'ST') AS cell
          FROM ({CELLS}) GROUP BY ALL)
    GROUP BY ALL"""

REPORT_SUBTOTALS = f"""
    SELECT CASE grouping(block_id, proc_id, year)
               WHEN 1 THEN 'proc' WHEN 2 THEN 'block_year' WHEN 3 THEN 'block' WHEN 6 THEN 'year'
               ELSE 'all'
           END AS level,
           block_id, proc_id, year, sum(n)::BIGINT AS total, count(*) FILTER (live) AS live_cells,
           count(DISTINCT proc_id) FILTER (n > 0) AS used_procs
    FROM ({CELLS})
    GROUP BY GROUPING SETS ((block_id, proc_id), (block_id, year), (block_id), (year), ())
    HAVING count(*) > 0"""

FISCAL_QUARTER_STATUS_REPORT = f"""
    SELECT proc_id, fiscal_year, max(cell) FILTER (q = 1) AS q1, max(cell) FILTER (q = 2) AS q2,
           max(cell) FILTER (q = 3) AS q3, max(cell) FILTER (q = 4) AS q4,
           sum(total)::BIGINT AS total
    FROM (SELECT proc_id, year + IF(month(month_start) >= 10, 1, 0) AS fiscal_year,
                 [2, 3, 4, 1][quarter(month_start)] AS q, sum(n) AS total,
                 IF(bool_or(live), sum(n)::VARCHAR, 'ST') AS cell
          FROM ({CELLS}) GROUP BY ALL)
    GROUP BY ALL"""

WEEKLY_STATUS_REPORT = f"""
    WITH bounds AS (
        SELECT date_trunc('week', min(ts))::DATE AS first, date_trunc('week', max(ts))::DATE AS last
        FROM proc_tx WHERE active
    ), weeks AS (
        SELECT monday, isoyear(monday)::INTEGER AS iso_year,
               monday BETWEEN first AND last AS in_range
        FROM (SELECT *, unnest(generate_series(first - 7 * 53, last + 7 * 53, INTERVAL 7 DAY))::DATE
                        AS monday
              FROM bounds)
        WHERE isoyear(monday) BETWEEN isoyear(first) AND isoyear(last)
    ), counts AS (
        SELECT proc_id, date_trunc('week', ts)::DATE AS monday, count(*) AS n
        FROM proc_tx WHERE active GROUP BY ALL
    )
    SELECT proc_id, iso_year,
           list(CASE WHEN NOT in_range THEN NULL WHEN monday + 6 < enabled_on THEN 'ST'
                     ELSE coalesce(n, 0)::VARCHAR END ORDER BY monday) AS weeks,
           sum(IF(monday + 6 < enabled_on, 0, coalesce(n, 0)))::BIGINT AS total
    FROM (SELECT * FROM ({visible_procs()}), weeks) LEFT JOIN counts USING (proc_id, monday)
    GROUP BY proc_id, iso_year"""

BLOCK_DAILY_SERIES = f"""
    WITH days AS (
        SELECT unnest(generate_series(range_start, range_end, INTERVAL 1 DAY))::DATE AS day
        FROM ({history_range()})
    ), daily AS (
        SELECT b.block_id, day, count(c.ts) AS n
        FROM (SELECT * FROM proc_blocks, days WHERE active) b
        LEFT JOIN ({COUNTED}) c ON c.block_id = b.block_id AND c.ts::DATE = day
        GROUP BY ALL
    )
    SELECT *,
           sum(n) OVER (PARTITION BY block_id ORDER BY day ROWS 6 PRECEDING)::BIGINT AS n_7_days,
           sum(n) OVER (PARTITION BY block_id, last_day(day) ORDER BY day)::BIGINT AS month_to_date
    FROM daily"""

STATUS_TRANSITIONS = f"""
    WITH states AS (
        SELECT *, CASE WHEN NOT live THEN 'ST' WHEN n = 0 THEN 'IDLE' ELSE 'USED' END AS state
        FROM ({CELLS})
    ), moves AS (
        SELECT b.block_id, b.year, a.state AS from_state, b.state AS to_state, count(*) AS n
        FROM states a
        JOIN states b ON b.proc_id = a.proc_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
        GROUP BY ALL
    )
    SELECT *, n / sum(n) OVER (PARTITION BY block_id, year, from_state) AS share FROM moves"""

IDLE_STREAKS = f"""
    SELECT proc_id, min(month_start) AS first_month, max(month_start) AS last_month,
           count(*)::INTEGER AS n_months, last_day(max(month_start)) = max(range_end) AS ongoing,
           so_far > 0 AS used_before
    FROM (SELECT *, sum(n) OVER (PARTITION BY proc_id ORDER BY month_start) AS so_far
          FROM ({CELLS}) WHERE live)
    WHERE n = 0 GROUP BY proc_id, so_far HAVING count(*) >= 3"""

TIME_TO_FIRST_USE = f"""
    SELECT s.proc_id, block_id, enabled_on, count(ts) AS n_uses, min(ts) AS first_ts,
           (min(ts)::DATE - enabled_on)::INTEGER AS days_to_first,
           (list(ts ORDER BY ts)[10]::DATE - enabled_on)::INTEGER AS days_to_tenth
    FROM (SELECT * FROM ({visible_procs()}), ({history_range()})
          WHERE enabled_on BETWEEN range_start AND range_end) s
    LEFT JOIN (SELECT * FROM proc_tx WHERE active) t ON t.proc_id = s.proc_id AND ts >= enabled_on
    GROUP BY s.proc_id, block_id, enabled_on"""

ADOPTION_CURVE = f"""
    SELECT year(enabled_on)::INTEGER AS cohort_year,
           datediff('month', enabled_on, month_start)::INTEGER AS age_months, count(*) AS n_procs,
           count(*) FILTER (so_far > 0) AS n_started, sum(n)::BIGINT AS n_tx, avg(n) AS mean_tx
    FROM (SELECT *, sum(n) OVER (PARTITION BY proc_id ORDER BY month_start) AS so_far
          FROM ({CELLS}) WHERE live AND enabled_on BETWEEN range_start AND range_end)
    GROUP BY ALL"""

YEAR_OVER_YEAR_CHANGE = f"""
    WITH live AS (SELECT * FROM ({CELLS}) WHERE live)
    SELECT *, n - n_prior AS change, (n - n_prior) / nullif(n_prior, 0) AS growth
    FROM (SELECT a.proc_id, a.year, count(*)::INTEGER AS n_months, sum(a.n)::BIGINT AS n,
                 sum(b.n)::BIGINT AS n_prior
          FROM live a
          JOIN live b ON b.proc_id = a.proc_id AND b.month_start = a.month_start - INTERVAL 12 MONTH
          GROUP BY ALL)"""

RUNNING_TOTALS = f"""
    SELECT proc_id, month_start, n,
           (sum(n) OVER (PARTITION BY proc_id, year ORDER BY month_start))::BIGINT AS year_to_date,
           IF(count(*) OVER twelve = 12, sum(n) OVER twelve, NULL)::BIGINT AS trailing_12,
           (sum(n) OVER (PARTITION BY proc_id ORDER BY month_start))::BIGINT AS lifetime
    FROM ({CELLS}) WHERE live
    WINDOW twelve AS (PARTITION BY proc_id ORDER BY month_start ROWS 11 PRECEDING)"""

MONTHLY_VOLUME_OUTLIERS = f"""
    WITH judged AS (
        SELECT proc_id, month_start, n, list(n) OVER twelve AS recent,
               (median(n) OVER twelve)::DOUBLE AS baseline
        FROM ({CELLS}) WHERE live
        WINDOW twelve AS (
            PARTITION BY proc_id ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    ), scored AS (
        SELECT * EXCLUDE (recent), list_median([abs(x - baseline) FOR x IN recent]) AS spread
        FROM judged WHERE len(recent) = 12
    )
    SELECT *, (n - baseline) / greatest(spread, 1) AS score,
           IF(score > 0, 'HIGH', 'LOW') AS direction
    FROM scored WHERE abs(score) > 5"""

TOP_PROCS_PER_BLOCK = f"""
    WITH ranked AS (
        SELECT block_id, year,
               (row_number() OVER (PARTITION BY block_id, year ORDER BY n DESC, proc_id))::INTEGER
                   AS place,
               proc_id, proc_name, n, n / sum(n) OVER (PARTITION BY block_id, year) AS share
        FROM (SELECT block_id, year, proc_id, proc_name, count(*) AS n
              FROM ({COUNTED}) GROUP BY ALL)
    )
    SELECT a.*, b.place AS prior_place
    FROM ranked a LEFT JOIN ranked b ON b.proc_id = a.proc_id AND b.year = a.year - 1
    WHERE a.place <= 5"""

VOLUME_CONCENTRATION = f"""
    SELECT year, proc_id, n, place, so_far / whole AS cum_share,
           CASE WHEN (so_far - n) * 5 < whole * 4 THEN 'A'
                WHEN (so_far - n) * 20 < whole * 19 THEN 'B'
                ELSE 'C'
           END AS volume_class
    FROM (SELECT *, row_number() OVER ranking AS place, sum(n) OVER ranking AS so_far,
                 sum(n) OVER (PARTITION BY year) AS whole
          FROM (SELECT year, proc_id, count(*) AS n FROM ({COUNTED}) GROUP BY ALL)
          WINDOW ranking AS (PARTITION BY year ORDER BY n DESC, proc_id))"""
