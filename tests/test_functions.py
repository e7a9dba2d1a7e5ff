from datetime import date, datetime, timedelta
from itertools import combinations_with_replacement

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tallygrid import DateRange
from tallygrid.functions.cells import COUNT_COLUMNS, merged_cells_sql, merged_counts_sql
from tallygrid.functions.months import MonthSpan, date_to_month_index
from tallygrid.functions.names import parse_names, tokens_sql
from tests.support import collect_rows

property_settings = settings(database=None, deadline=None, derandomize=True)
spans = st.builds(MonthSpan, st.integers(24000, 24060), st.integers(24000, 24060))


def months_in_span(span):
    return list(range(span.first, span.last + 1))


@property_settings
@given(spans)
def test_splitting_span_by_year_preserves_all_months(span):
    by_year = [
        month for year in span.years for month in months_in_span(span.within(year))
    ]
    assert by_year == months_in_span(span)
    assert all(span.within(year) for year in span.years)


@property_settings
@given(spans, spans)
def test_covering_returns_shortest_span_containing_both(left, right):
    months = months_in_span(left) + months_in_span(right)
    expected = list(range(min(months), max(months) + 1)) if months else []
    assert months_in_span(left.covering(right)) == expected


@property_settings
@given(st.dates(date(2023, 11, 1), date(2024, 3, 31)), st.integers(0, 100))
def test_whole_months_excludes_partial_months(start, length):
    days = [start + timedelta(offset) for offset in range(-1, length + 2)]
    whole_month_days = [
        day
        for day in days
        if date_to_month_index(day)
        not in (date_to_month_index(days[0]), date_to_month_index(days[-1]))
    ]
    expected = (
        DateRange(whole_month_days[0], whole_month_days[-1])
        if whole_month_days
        else None
    )
    assert DateRange(days[1], days[-2]).whole_months == expected


def test_date_range_accepts_strings_and_datetimes():
    requested = DateRange.requested("2024-02-01", datetime(2024, 2, 29, 18))
    assert (
        requested
        == requested.whole_months
        == DateRange(date(2024, 2, 1), date(2024, 2, 29))
    )


def test_name_list_parsing_matches_in_python_and_spark(spark):
    name_lists = [
        None,
        "",
        "  ",
        "|",
        " | ",
        "\t",
        " a |a||b\t| c",
        "a.b|[c]|d\\|e",
        "é|😀|",
    ]
    tokens_df = spark.createDataFrame(pa.table({"names": name_lists})).selectExpr(
        "*", tokens_sql("names")
    )
    assert {
        names: tokens and sorted(tokens) for names, tokens in collect_rows(tokens_df)
    } == {names: parse_names(names) for names in name_lists}


def test_merged_cell_is_lexicographic_max_for_counts_of_any_size(spark):
    counts = [0, 1, 2, 9, 10, 11, 19, 90, 99, 100, 101, 2**31, 10**15, 10**16 - 1]
    pairs = list(combinations_with_replacement(counts, 2))
    exploded_df = spark.createDataFrame(pa.table({"pair": pairs})).selectExpr(
        "pair", "explode(pair) AS n"
    )
    yearly_df = exploded_df.selectExpr(
        "pair",
        "1 AS first_in_range",
        "12 AS last_in_range",
        "1 AS first_live",
        *(f"n AS {column}" for column in COUNT_COLUMNS),
    )
    merged_df = yearly_df.groupBy("pair").agg(*map(expr, merged_counts_sql()))
    rows = collect_rows(merged_df.selectExpr("pair", *merged_cells_sql()))
    assert {tuple(pair): set(cells) for pair, *cells in rows} == {
        pair: {max(map(str, pair))} for pair in pairs
    }
