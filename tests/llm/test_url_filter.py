"""All sites and lists in this file are synthetic test data."""

import random
from datetime import datetime, timedelta

from tallygrid.llm.url_filter import classify_captures, build_validity_intervals
from tests.llm.support import make_df, with_clashing_columns
from tests.support import assert_same_rows, executed_plan, collect_rows

ACTIONS = ["lift", "allow", "block"]
ENTRY_SCHEMA = (
    "list_name string, target string, action string, effective_at {0}, expires_at {0}"
)


def day(offset):
    return datetime(2018, 11, 1) + timedelta(offset)


def make_lists_df(spark, entries):
    return with_clashing_columns(
        make_df(spark, entries, ENTRY_SCHEMA.format("timestamp_ntz"))
    )


def run_url_filter(spark, captures, entries):
    captures = make_df(
        spark, captures, "page_id long, url string, fetched_at timestamp_ntz"
    )
    return classify_captures(
        with_clashing_columns(captures), make_lists_df(spark, entries)
    )


def reference_verdict(url, fetched_at, entries):
    """Replay all entries up to `fetched_at` and return (verdict, list, target, effective_at)."""
    latest, matches = {}, []
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or datetime.max)
    ):
        if entry[3] <= fetched_at:
            latest[entry[:2]] = entry
    host, *segments = url.split("/")
    for list_name, target, action, effective_at, expires_at in latest.values():
        domain, *path = target.split("/")
        matches_url = (
            f".{host}".endswith(f".{domain}") and segments[: len(path)] == path
        )
        if (
            matches_url
            and action != "lift"
            and fetched_at < (expires_at or datetime.max)
        ):
            matches.append(
                (len(domain), len(path), f"{action}ed", list_name, target, effective_at)
            )
    return max(matches)[2:] if matches else ("unlisted", None, None, None)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTP://A.example./", "block", day(1), None),
        ("spam", "a.example", "lift", day(3), None),
        ("spam", "a.example", "allow", day(5), day(9)),
        ("spam", "a.example", "block", day(5), day(6)),
        (None, "a.example/x//", "allow", day(2), None),
        ("spam", "b.example", "block", day(2), day(2)),
        ("spam", None, "block", day(1), None),
        ("spam", "c.example", None, day(1), None),
        ("spam", "c.example", "block", None, None),
    ]
    assert_same_rows(
        build_validity_intervals(make_lists_df(spark, entries * 2)),
        [
            ("spam", "a.example", "block", day(1), day(3)),
            ("spam", "a.example", "block", day(5), day(6)),
            (None, "a.example/x", "allow", day(2), None),
        ],
    )


def test_as_of_join_matches_reference_implementation(large_spark):
    rng = random.Random(0)
    hosts = [
        "a.example",
        "a.example",
        "www.a.example",
        "ba.example",
        "x.y.b.example",
        "b.example",
    ]

    def random_url():
        return rng.choice(hosts) + rng.choice(
            ["", "", "/en", "/en/1", "/english", "/en/1/2"]
        )

    def random_timestamp():
        return day(rng.randrange(20)) + timedelta(microseconds=rng.randrange(2))

    expiries = [rng.choice([None, random_timestamp()]) for _ in range(80)]
    entries = [
        (rng.choice("pq"), random_url(), rng.choice(ACTIONS), random_timestamp(), e)
        for e in expiries
    ]
    captures = [(i, random_url(), random_timestamp()) for i in range(4000)]
    classified_df = run_url_filter(large_spark, captures, entries).drop("host", "kept")
    assert_same_rows(
        classified_df,
        [(*row, *reference_verdict(*row[1:], entries)) for row in captures],
    )
    assert not any(
        node in executed_plan(classified_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


def test_classifies_edge_case_captures(spark):
    cases = [
        (" https://user:pw@WWW.A.Example.:8080//x/?q=1#top", day(1), "blocked"),
        ("http://a.example/" + "x/" * 100_000, day(1), "blocked"),
        ("http://b.example/?next=a.example/x", day(1), "unlisted"),
        ("http://a.example@b.example/x", day(1), "unlisted"),
        ("http://[::1]:80/x", day(1), "unlisted"),
        ("http://a.example/x", None, "undated"),
        *(
            (url, day(1), "malformed")
            for url in [None, "", "http:///x", "no url", "a" * 100_000]
        ),
    ] * 2
    captures = [(None, url, fetched_at) for url, fetched_at, _ in cases]
    entries = [(None, "a.example/x", "block", day(1), None)]
    assert_same_rows(
        run_url_filter(spark, captures, entries).select("url", "fetched_at", "verdict"),
        cases,
    )
    assert collect_rows(
        run_url_filter(spark, captures[:1], []).select("verdict", "kept")
    ) == [("unlisted", True)]
    assert collect_rows(run_url_filter(spark, [], entries)) == []
