"""Classify each URL capture against the blocklists and allowlists in effect at fetch time.

Effective-dated list entries are converted to validity intervals. The as-of join sorts interval
endpoints and captures into one timeline per list and target, where a running sum gives the active
entry. The timeline is range-partitioned evenly, so neither a host with a third of all captures nor
one with a long history causes task skew. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    collect_set,
    concat,
    expr,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
)

from tallygrid.llm.tasks import salted_join
from tallygrid.operators.skew import range_partitioned_window
from tallygrid.sources.workspace import checkpoint, checkpoint_with_metrics

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#\\]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#\\:\[\]]{1,254}+)(?::[0-9]*+)?(?=[/?#\\]|\s*+$)([^?#\s]*+)"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ENTRY_KEY = ["list_name", "target"]


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert list entries to validity intervals.

    Returns `list_name`, `target`, `action`, `valid_from` and exclusive `valid_to` (null if still
    valid).

    An entry has a `list_name`, a `target` (a domain, with or without a path), an `action` (`block`,
    `allow`, or `lift` to revoke the earlier entry), `effective_at` and `expires_at`. It is valid
    until it expires or its list has a newer entry for the target. Ties on `effective_at` are broken
    by action (`block`, then `allow`, then `lift`), then by latest expiry. Entries without a valid
    target, action or `effective_at` are ignored; those with a null `list_name` form a single list.
    """
    valid_df = entries_df.select(
        col("list_name").cast("string"),
        concat(_extract_host("target"), _path("target")).alias("target"),
        array_position(lit(["lift", "allow", "block"]), col("action")).alias(
            "strength"
        ),
        "action",
        col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        col("expires_at").cast("timestamp_ntz"),
    ).filter("target IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
    top_priority_entry = F.max(
        struct("strength", isnull("expires_at"), "expires_at", "action")
    )
    deduped_df = valid_df.groupBy(*_ENTRY_KEY, "valid_from").agg(
        top_priority_entry.alias("entry")
    )
    history_df = range_partitioned_window(
        deduped_df, _ENTRY_KEY, ["valid_from"], {}, {"replaced_at": "valid_from"}
    )
    return history_df.selectExpr(
        *_ENTRY_KEY,
        "entry.action",
        "valid_from",
        "least(replaced_at, entry.expires_at) AS valid_to",
    ).filter("action != 'lift' AND (valid_to IS NULL OR valid_to > valid_from)")


def classify_captures(
    captures_df: DataFrame, entries_df: DataFrame, id_column: str = "page_id"
) -> DataFrame:
    """Return one row per capture with its id, `url`, `fetched_at`, `host`, `verdict` and `kept`.

    A target also matches its subdomains and, by whole segments, its subpaths. Host matching is
    case-insensitive; path matching is exact. Among the entries valid at `fetched_at` (see
    `build_validity_intervals`), the longest domain takes precedence, then the longest path, then
    `block`, then the greatest list name. The output includes that entry's `list_name`, `target`
    and `listed_since`.

    The verdict is `malformed` if the URL is null or has no host, else `undated` if `fetched_at` is
    null, else `blocked`, `allowed` or `unlisted`. `kept` is true only for allowed and unlisted
    captures. Duplicate rows are each classified, and other columns are ignored. Timestamps are
    timezone-naive.
    """
    intervals_df, metrics = checkpoint_with_metrics(
        build_validity_intervals(entries_df),
        depth=F.max(regexp_count("target", lit("/"))),
    )
    captures_df = captures_df.select(
        col(id_column).alias("id"),
        "url",
        col("fetched_at").cast("timestamp_ntz"),
        _extract_host("url").alias("host"),
        monotonically_increasing_id().alias("capture"),
    )
    captures_df = checkpoint(captures_df)
    target_lists_df = checkpoint(
        intervals_df.groupBy("target").agg(collect_set(struct("list_name")).alias("in"))
    )
    candidates_df = _expand_candidate_targets(captures_df, metrics["depth"] or 0)
    probes_df = salted_join(
        candidates_df, target_lists_df, "target", "inner", ["capture"]
    )
    matches_df = _as_of_join(
        probes_df.select(*candidates_df.columns, inline("in")), intervals_df
    )

    best_match = F.max(
        struct("labels", "segments", "blocks", *_ENTRY_KEY, "listed_since")
    )
    verdict = expr("""
        CASE WHEN host IS NULL THEN 'malformed' WHEN fetched_at IS NULL THEN 'undated'
             WHEN entry IS NULL THEN 'unlisted' WHEN entry.blocks THEN 'blocked' ELSE 'allowed'
        END""")
    best_matches_df = matches_df.groupBy("capture").agg(best_match.alias("entry"))
    return captures_df.join(best_matches_df, "capture", "left").select(
        col("id").alias(id_column),
        "url",
        "fetched_at",
        "host",
        verdict.alias("verdict"),
        verdict.isin("allowed", "unlisted").alias("kept"),
        "entry.list_name",
        "entry.target",
        "entry.listed_since",
    )


def _extract_host(url_column: str) -> Column:
    host = btrim(lower(regexp_extract(url_column, _URL, 1)), lit("."))
    return nullif(host, lit(""))


def _path(url_column: str) -> Column:
    """Extract the URL path without empty segments, either as `/a/b` or as an empty string."""
    return rtrim(
        regexp_replace(regexp_extract(url_column, _URL, 2), r"[/\\]+", "/"), lit("/")
    )


def _expand_candidate_targets(captures_df: DataFrame, max_depth: int) -> DataFrame:
    """Explode each capture into every target that could match it.

    `max_depth` is the largest number of path segments in any listed target.
    """
    url_parts_df = captures_df.filter(
        "host IS NOT NULL AND fetched_at IS NOT NULL"
    ).select(
        "capture",
        col("fetched_at").alias("at"),
        split("host", r"\.").alias("names"),
        F.slice(split(_path("url"), "/"), 1, max_depth + 1).alias("steps"),
    )
    return (
        url_parts_df.withColumn("labels", expr("explode(sequence(1, size(names)))"))
        .withColumn("segments", expr("explode(sequence(1, size(steps)))"))
        .selectExpr(
            "* EXCEPT (names, steps)",
            "array_join(slice(names, -labels, labels), '.')"
            " || array_join(slice(steps, 1, segments), '/') AS target",
        )
    )


def _as_of_join(probes_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Inner-join each probe to the interval that was active for its list and target at that time.

    An interval's values are added at its start and subtracted at its end. Intervals don't overlap,
    so the running sums equal the active interval's values. Endpoints have a null `capture`, so they
    sort before probes with the same timestamp.
    """
    endpoints_df = intervals_df.selectExpr(
        "*", "stack(2, valid_from, 1, valid_to, -1) AS (at, sign)"
    )
    endpoints_df = endpoints_df.filter("at IS NOT NULL").drop("valid_to")
    timeline_df = range_partitioned_window(
        checkpoint(probes_df.unionByName(endpoints_df, allowMissingColumns=True)),
        by=_ENTRY_KEY,
        order=["at", "capture", "sign"],
        sums={
            "open": "coalesce(sign, 0)",
            "blocking": "IF(action = 'block', sign, 0)",
            "since": f"coalesce(sign * ((valid_from - {_EPOCH}) div {_MICROSECOND}), 0)",
        },
    )
    return timeline_df.filter("capture IS NOT NULL AND open = 1").selectExpr(
        *probes_df.columns,
        "blocking = 1 AS blocks",
        f"{_EPOCH} + since * {_MICROSECOND} AS listed_since",
    )
