"""Batch processing of report requests: validation, name matching and report generation.

A request is a row with an id column, `start_date`, `end_date`, `block_list` and `proc_list`.
Requests are matched to the catalogue with equi-joins on *selectors*, avoiding a cross join. A
request selects by procedure name, falling back to block name and then to "all". Each procedure
has one selector of each kind.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    last_day,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallygrid.functions.frames import ROWS_THROUGH_CURRENT
from tallygrid.functions.months import MonthSpan, month_index, month_start
from tallygrid.functions.names import folded, folded_sql, trim_name_list, tokens_sql
from tallygrid.operators.catalog import shown_procs, canonicalise_display_keys
from tallygrid.operators.counts import (
    checkpoint_with_span,
    count_by_year,
    filter_active_dated,
)
from tallygrid.operators.grid import build_year_rows
from tallygrid.operators.report import report_rows
from tallygrid.operators.sizing import repartition_by_key, task_count
from tallygrid.operators.skew import Lookup
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint

# A scope is a set of procedures that a request either fully includes or fully excludes: all
# procedures, those sharing a block name, or those sharing both a procedure name and a block name.
# `loose` is the matching mode: when true, name comparisons ignore case and trailing spaces.
_SELECTOR_KEY = ["loose", "kind", "name"]
_SCOPE_KEY = [*_SELECTOR_KEY, "scope_block"]

# Wide enough to contain any history, so a total over this span is a full-history total.
_ALL_TIME = MonthSpan(0, 300_000 * 12)


def validate_requests(
    requests: DataFrame, id_col: str, history: MonthSpan
) -> DataFrame:
    """Assign each request a `status` (OK or an error code) and trim its name lists.

    Valid requests get their effective `range_start`, `range_end` and `n_months`.
    """
    status = expr(f"""
        CASE WHEN start_date IS NULL AND end_date IS NULL
             THEN '{"OK" if history else "NO_ACTIVE_TRANSACTIONS"}'
             WHEN start_date IS NULL THEN 'RANGE_START_MISSING'
             WHEN end_date IS NULL THEN 'RANGE_END_MISSING'
             WHEN start_date > end_date THEN 'RANGE_INVERTED'
             WHEN end_date >= DATE '9999-12-31' THEN 'RANGE_END_TOO_LATE'
             ELSE 'OK'
        END""")
    start = coalesce("start_date", month_start(str(history.first)))
    end = coalesce("end_date", last_day(month_start(str(history.last))))
    is_valid = status == "OK"
    with_range = requests.withColumns(
        {
            "status": status,
            "range_start": when(is_valid, start),
            "range_end": when(is_valid, end),
        }
    )
    return with_range.select(
        id_col,
        "status",
        "range_start",
        "range_end",
        (month_index("range_end") - month_index("range_start") + 1).alias("n_months"),
        trim_name_list("block_list").alias("block_list"),
        trim_name_list("proc_list").alias("proc_list"),
    )


def count_name_matches(requests: DataFrame, tables: Tables) -> DataFrame:
    """Count the requests and the matching catalogue entries for each requested name.

    `n_loose_matches` ignores case and trailing spaces. When it exceeds `n_matches`, users are
    missing rows solely because of those differences.
    """
    requested_names = (
        requests.selectExpr(
            "stack(2, 'block', block_list, 'proc', proc_list) AS (list_kind, list)"
        )
        .selectExpr("list_kind", f"explode({tokens_sql('list')}) AS token")
        .groupBy("list_kind", "token")
        .agg(count("*").alias("n_calls"))
    )
    blocks = tables.read("proc_blocks").filter("active")
    names = blocks.selectExpr(
        "'block' AS list_kind", "block_name AS token"
    ).unionByName(
        shown_procs(tables).selectExpr("'proc' AS list_kind", "proc_name AS token")
    )
    exact_counts = names.groupBy("list_kind", "token").agg(count("*").alias("exact"))
    loose_counts = names.groupBy("list_kind", folded("token").alias("folded")).agg(
        count("*").alias("loose")
    )
    return (
        requested_names.join(exact_counts, ["list_kind", "token"], "left")
        .withColumn("folded", folded("token"))
        .join(loose_counts, ["list_kind", "folded"], "left")
        .selectExpr(
            "list_kind",
            "token",
            "n_calls",
            "coalesce(exact, 0) AS n_matches",
            "coalesce(loose, 0) AS n_loose_matches",
        )
    )


def run_requests(
    requests: DataFrame, id_col: str, tables: Tables, *, ignore_case: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the valid requests' status reports, built in one scan, and the rejected requests.

    Months are split into segments at every request boundary, and transactions are counted per
    segment. Each range then consists of whole segments, so partial months are exact to the day.
    `ignore_case` has the same meaning as in `status_report`.
    """
    segment_counts, history = checkpoint_with_span(
        _count_by_month_segment(tables.activity, requests), month_index("day")
    )
    validated = validate_requests(requests, id_col, history)
    catalog = (
        canonicalise_display_keys(shown_procs(tables))
        if ignore_case
        else shown_procs(tables)
    )
    matched_procs = checkpoint(
        Lookup.of(_explode_request_selectors(validated, [ignore_case]), *_SELECTOR_KEY)
        .join(
            _explode_selectors(_normalise_catalog_names(catalog, [ignore_case])),
            "inner",
            spread_by=["proc_id"],
        )
        .filter(_block_filter_sql("block_match"))
        .drop("blocks", "block_match", "proc_match", *_SELECTOR_KEY)
        .withColumn("range_first", month_index("range_start"))
        .withColumn("range_last", month_index("range_end"))
    )
    # Requests with the same range share their counts.
    range_key = ["proc_id", "range_start", "range_end"]
    range_segments = (
        matched_procs.select(range_key).distinct().join(segment_counts, "proc_id")
    )
    counts = count_by_year(
        range_segments.filter("day BETWEEN range_start AND range_end"), range_key, "n"
    )
    reports = report_rows(
        build_year_rows(matched_procs, counts, range_key), per=[id_col]
    )
    rejected = validated.filter("status != 'OK'").selectExpr(
        id_col, "status AS error_code"
    )
    return reports, requests.join(rejected, id_col)


def compute_request_totals(
    requests: DataFrame, id_col: str, tables: Tables, *, ignore_case: bool = False
) -> DataFrame:
    """Compute the row count `n_rows` and the grand `total` of each valid request's report.

    No report is built. A request's total for a scope is the scope's cumulative count at the end of
    the range minus its cumulative count on the day before the start, so the cost scales with
    requests plus transactions rather than their product.
    """
    return _compute_totals_by_mode(requests, id_col, tables, [ignore_case]).drop(
        "loose"
    )


def compute_collation_impact(
    requests: DataFrame, id_col: str, tables: Tables
) -> DataFrame:
    """Return the valid requests whose `compute_request_totals` result depends on `ignore_case`.

    The output includes the results for both matching modes, computed in one transaction scan.
    """
    agg_exprs = (
        expr(f"max(IF(loose = {loose}, {metric}, NULL)) AS {metric}{'_loose' * loose}")
        for loose in (False, True)
        for metric in ("n_rows", "total")
    )
    comparison = (
        _compute_totals_by_mode(requests, id_col, tables, [False, True])
        .groupBy(id_col)
        .agg(*agg_exprs)
    )
    return comparison.filter("n_rows != n_rows_loose OR total != total_loose")


def _compute_totals_by_mode(
    requests: DataFrame, id_col: str, tables: Tables, modes: Sequence[bool]
) -> DataFrame:
    """Return the `compute_request_totals` result for each of `modes`, identified by `loose`."""
    catalog = _normalise_catalog_names(shown_procs(tables), modes)
    display_keys = catalog.select(
        "loose", "block_order", "block_match", "proc_order", "proc_match"
    )
    scope_sizes = _explode_scopes(display_keys.distinct()).groupBy(*_SCOPE_KEY).count()
    scopes = Lookup.of(
        scope_sizes.withColumn("scope", monotonically_increasing_id()), *_SELECTOR_KEY
    )
    request_selectors = _explode_request_selectors(
        validate_requests(requests, id_col, _ALL_TIME), modes
    )
    endpoints_sql = "stack(2, range_end, 1, count, date_sub(range_start, 1), -1, 0L)"
    probes = checkpoint(
        scopes.join(request_selectors, "inner", spread_by=[id_col])
        .filter(_block_filter_sql("scope_block.name"))
        .selectExpr(id_col, "loose", "scope", f"{endpoints_sql} AS (day, sign, n_keys)")
    )
    members, cohorts = _build_cohort_lookups(
        _build_scope_memberships(catalog, scopes.rows, probes, modes)
    )
    probe_lookup = Lookup.of(
        _map_probes_to_cohorts(probes, id_col, cohorts.rows), id_col
    )
    cumulative_counts, history = _running_counts(
        tables.activity, members, cohorts, probe_lookup.rows
    )
    # The counts table grows with the probes, so broadcast it only if the probes fit the limit.
    totals = (
        Lookup(cumulative_counts, ["scope", "day"], probe_lookup.fits)
        .join(probe_lookup.rows, "inner", spread_by=[id_col])
        .groupBy(id_col, "loose")
        .agg(F.sum("n_keys").alias("n_keys"), expr("sum(sign * so_far) AS total"))
    )
    valid_requests = validate_requests(requests, id_col, history).filter(
        "status = 'OK'"
    )
    return (
        _explode_modes(valid_requests, modes)
        .join(totals, [id_col, "loose"], "left")
        .selectExpr(
            id_col,
            "loose",
            "coalesce(n_keys, 0) * (year(range_end) - year(range_start) + 1) AS n_rows",
            "coalesce(total, 0) AS total",
        )
    )


def _explode_modes(df: DataFrame, modes: Sequence[bool]) -> DataFrame:
    return df.withColumn("loose", explode(lit(list(modes))))


def _normalise_catalog_names(catalog: DataFrame, modes: Sequence[bool]) -> DataFrame:
    """Return one row per procedure and matching mode, with names normalised for that mode."""
    return _explode_modes(catalog, modes).selectExpr(
        "*",
        *(
            f"{_normalised_name_sql(f'{kind}_name')} AS {kind}_match"
            for kind in ("block", "proc")
        ),
    )


def _normalised_name_sql(name_sql: str) -> str:
    return f"IF(loose, {folded_sql(name_sql)}, {name_sql})"


def _explode_selectors(normalised_catalog: DataFrame) -> DataFrame:
    """Explode each row into one row per matching selector (`kind`, `name`)."""
    return normalised_catalog.selectExpr(
        "*",
        "stack(3, 'proc', proc_match, 'block', block_match, 'all', '') AS (kind, name)",
    ).filter("name IS NOT NULL")


def _explode_scopes(normalised_catalog: DataFrame) -> DataFrame:
    """Explode each row by scope. The block name is wrapped in a struct for null-safe joins."""
    return _explode_selectors(normalised_catalog).selectExpr(
        "*", "struct(IF(kind = 'all', NULL, block_match) AS name) AS scope_block"
    )


def _explode_request_selectors(
    validated: DataFrame, modes: Sequence[bool]
) -> DataFrame:
    """Return one row per valid request, mode and selector, with the request's `blocks` list."""
    tokenised = _explode_modes(validated.filter("status = 'OK'"), modes).selectExpr(
        "* EXCEPT (block_list, proc_list)",
        f"{tokens_sql(_normalised_name_sql('block_list'))} AS blocks",
        f"{tokens_sql(_normalised_name_sql('proc_list'))} AS procs",
    )
    return tokenised.selectExpr(
        "* EXCEPT (procs)",
        """CASE WHEN procs IS NOT NULL THEN 'proc' WHEN blocks IS NOT NULL THEN 'block' ELSE 'all'
           END AS kind""",
        "explode(coalesce(procs, blocks, array(''))) AS name",
    )


def _block_filter_sql(block_name: str) -> str:
    return f"blocks IS NULL OR array_contains(blocks, {block_name})"


def _count_by_month_segment(tx: DataFrame, requests: DataFrame) -> DataFrame:
    """Count transactions (`n`) per procedure and month segment; `day` is the segment start."""
    boundaries = (
        requests.selectExpr("explode(array(start_date, date_add(end_date, 1))) AS cut")
        .filter("day(cut) > 1")
        .distinct()
    )
    # Safe to broadcast: at most one row per calendar day, regardless of the number of requests.
    day_to_segment = (
        boundaries.selectExpr(
            "cut", "explode(sequence(0, day(last_day(cut)) - day(cut))) AS ahead"
        )
        .groupBy(date_add("cut", "ahead").alias("day"))
        .agg(F.max("cut").alias("cut"))
    )
    return (
        filter_active_dated(tx)
        .join(broadcast(day_to_segment), "day", "left")
        .groupBy("proc_id", expr("coalesce(cut, trunc(day, 'month')) AS day"))
        .agg(count("*").alias("n"))
    )


def _build_scope_memberships(
    catalog: DataFrame, scopes: DataFrame, probes: DataFrame, modes: Sequence[bool]
) -> DataFrame:
    """Map each procedure to a `scopes` struct of its requested scope ids, by kind and mode."""
    requested_scopes = Lookup.of(
        scopes.join(probes.select("scope").distinct(), "scope"), *_SCOPE_KEY
    )
    members = requested_scopes.join(
        _explode_scopes(catalog), "inner", spread_by=["proc_id"]
    )
    scope_exprs = [
        f"max(IF(kind = '{kind}' AND loose = {loose}, scope, NULL)) AS scope_{kind}_{loose:d}"
        for kind in ("proc", "block", "all")
        for loose in modes
    ]
    scopes_struct = struct(*map(expr, scope_exprs)).alias("scopes")
    return checkpoint(members.groupBy("proc_id", "live_from").agg(scopes_struct))


def _build_cohort_lookups(memberships: DataFrame) -> tuple[Lookup, Lookup]:
    """Build lookups from procedure to `cohort` and between cohorts and their `scopes`.

    A cohort groups procedures with identical scopes, so a single id can replace those scopes in a
    shuffle. A cohort is itself a scope, distinguished from the others by its negative id.
    """
    distinct_scopes = memberships.select("scopes").distinct()
    cohorts = Lookup.of(
        distinct_scopes.withColumn("cohort", -1 - monotonically_increasing_id()),
        "scopes",
    )
    members = cohorts.join(memberships, "inner", spread_by=["proc_id"]).drop("scopes")
    return Lookup.of(members, "proc_id"), cohorts


def _scope_fields(cohorts: DataFrame, *kinds: str) -> list[str]:
    """Return the field names of the `scopes` struct for the given scope kinds."""
    return [
        field
        for field in cohorts.select("scopes.*").columns
        if field.split("_")[1] in kinds
    ]


def _map_probes_to_cohorts(
    probes: DataFrame, id_col: str, cohorts: DataFrame
) -> DataFrame:
    """Map procedure-name probes to cohorts so that both matching modes can share their counts.

    A name has at most one cohort per spelling. Only the first keeps `n_keys`, to count it once.
    """
    proc_fields_sql = ", ".join(
        f"scopes.{field}" for field in _scope_fields(cohorts, "proc")
    )
    scope_cohorts = cohorts.selectExpr(
        "cohort", f"explode(array_compact(array({proc_fields_sql}))) AS scope"
    )
    scope_cohorts = scope_cohorts.selectExpr(
        "*", "cohort = min(cohort) OVER (PARTITION BY scope) AS is_first"
    )
    return (
        Lookup.of(scope_cohorts, "scope")
        .join(probes, "left", spread_by=[id_col])
        .selectExpr(
            id_col,
            "loose",
            "coalesce(cohort, scope) AS scope",
            "day",
            "sign",
            "IF(cohort IS NULL OR is_first, n_keys, 0L) AS n_keys",
        )
    )


def _running_counts(
    tx: DataFrame, members: Lookup, cohorts: Lookup, probes: DataFrame
) -> tuple[DataFrame, MonthSpan]:
    """Return the cumulative count `so_far` at each probed `scope` and `day`, and the history span.

    Transactions and probes are pre-aggregated by day, so window size is bounded by the number of
    calendar days regardless of input size. Each transaction is also counted under a null scope,
    whose days define the history span. There are nearly as many cohort-day rows as transactions,
    so their shuffles are sized by the transaction count.
    """
    rollup_fields = _scope_fields(cohorts.rows, "block", "all")
    tasks = task_count(tx, probes)
    is_live = month_index("day") >= col("live_from")
    cohort_tx = members.tally(
        filter_active_dated(tx).select("proc_id", "day"), "left", tasks=tasks
    ).select(when(is_live, col("cohort")).alias("scope"), "day", "n")
    daily_counts = (
        repartition_by_key(cohort_tx, ["scope", "day"], tasks)
        .groupBy("scope", "day")
        .agg(F.sum("n").alias("n"))
    )
    # Resolve the cohort probes and roll up daily counts to the wider scopes in a single pass.
    summary = checkpoint(
        _cumulative_daily_counts(daily_counts, probes.filter("scope < 0"), tasks)
        .join(cohorts.side, expr("scope = cohort"), "left")
        .selectExpr("*", "scopes.*", "IF(probed, scope, NULL) AS answers")
        .groupBy("answers", *rollup_fields, "day")
        .agg(expr("sum(IF(probed, so_far, n)) AS n"))
    )
    cohort_cumulative = summary.filter("answers IS NOT NULL").selectExpr(
        "answers AS scope", "day", "n AS so_far"
    )
    rollup_daily = (
        summary.filter("answers IS NULL")
        .selectExpr(
            "*", f"posexplode(array(NULL, {', '.join(rollup_fields)})) AS (i, scope)"
        )
        .filter("i = 0 OR scope IS NOT NULL")
        .groupBy("scope", "day")
        .agg(F.sum("n").alias("n"))
    )
    rollup_cumulative, history = checkpoint_with_span(
        _cumulative_daily_counts(
            rollup_daily, probes.filter("scope >= 0"), tasks
        ).filter("probed OR scope IS NULL"),
        month_index("IF(scope IS NULL, day, NULL)"),
    )
    return (
        cohort_cumulative.unionByName(
            rollup_cumulative.select(cohort_cumulative.columns)
        ),
        history,
    )


def _cumulative_daily_counts(
    daily_counts: DataFrame, probes: DataFrame, tasks: int | None
) -> DataFrame:
    """Union daily counts with the `probed` days and add each scope's cumulative count `so_far`."""
    probe_days = probes.selectExpr(
        "scope", "day", "0L AS n", "true AS probed"
    ).distinct()
    timeline = daily_counts.withColumn("probed", lit(False)).unionByName(probe_days)
    # Probes sort last within a day, so they include that day's counts.
    running_window = (
        Window.partitionBy("scope")
        .orderBy("day", "probed")
        .rowsBetween(*ROWS_THROUGH_CURRENT)
    )
    return repartition_by_key(timeline, ["scope"], tasks).withColumn(
        "so_far", F.sum("n").over(running_window)
    )
