"""Validate models against brute-force reference implementations and held-out months."""

import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallygrid import StatusGrid, Tables
from tallygrid.functions.cells import COUNT_COLUMNS
from tallygrid.models.dormancy import score_dormancy
from tallygrid.models.forecast import (
    _estimate_growth,
    _summarise_history,
    forecast_year,
)
from tallygrid.models.level_shifts import segment_by_level
from tallygrid.models.nowcast import nowcast
from tallygrid.models.seasons import cluster_by_seasonality
from tallygrid.plans import estimates, estimates_sql
from tallygrid.plans.estimates import PREDICTED_FROM
from tests.support import (
    assert_same_rows,
    at,
    rows_by_key,
    monthly_tables,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Tables.in_folder(spark, sample_dir)


def with_fewer_rows_from_july_2025(tables, timestamp_col):
    predicate = f"{timestamp_col} < DATE '2025-07-01' OR tx_id % 3 = 0"
    return tables.replacing(proc_tx=tables.read("proc_tx").filter(predicate))


def test_demand_index_matches_reference_fit(any_input):
    session, data_dir = any_input
    cells = collect_rows(run_sql(data_dir, estimates_sql.LIVE_CELLS))

    def fit_factors(group_axis, weight_axis, weights):
        counts, exposure = Counter(), Counter()
        for cell in cells:
            counts[cell[group_axis]] += cell[2]
            exposure[cell[group_axis]] += weights[cell[weight_axis]]
        return {
            key: counts[key] / exposure[key] if exposure[key] else 0.0
            for key in exposure
        }

    factors = {month: 1.0 for _, month, _ in cells}
    for _ in range(20):
        factors = fit_factors(1, 0, fit_factors(0, 1, factors))

    actual = rows_by_key(estimates.monthly_demand_index(session, data_dir), 1)
    assert len(actual) == len(factors)
    for month, factor in factors.items():
        counts = [n for _, cell_month, n in cells if cell_month == month]
        expected_index = factor * len(factors) / sum(factors.values())
        assert actual[month,] == (
            len(counts),
            sum(counts),
            pytest.approx(expected_index, rel=1e-9),
        )


def reference_segmentation(counts, start=0):
    """Return (start, length) per segment, using recursive binary splits and exact fractions."""

    def split_gain(n_left):
        n_right = len(counts) - n_left
        left_sum = sum(counts[:n_left])
        right_sum = sum(counts[n_left:])
        return (
            Fraction(
                (left_sum * n_right - right_sum * n_left) ** 2,
                n_left * n_right * (left_sum + right_sum),
            )
            if left_sum + right_sum
            else 0
        )

    split = max(range(12, len(counts) - 11), key=split_gain, default=None)
    if split is None or split_gain(split) <= 30:
        return [(start, len(counts))]
    return reference_segmentation(counts[:split], start) + reference_segmentation(
        counts[split:], start + split
    )


def expected_runs(proc_id, months, counts):
    for start, length in reference_segmentation(counts):
        total = sum(counts[start : start + length])
        yield proc_id, months[start], length, total, total / length


def test_level_shifts_match_reference_segmentation(any_input):
    session, data_dir = any_input
    series = defaultdict(dict)
    for proc_id, month, n in collect_rows(run_sql(data_dir, estimates_sql.LIVE_CELLS)):
        series[proc_id][month] = n
    expected = [
        segment
        for proc_id, cells in series.items()
        for segment in expected_runs(proc_id, list(cells), list(cells.values()))
    ]
    assert_same_rows(estimates.volume_level_shifts(session, data_dir), expected)


def test_level_shifts_handle_ties_thresholds_and_multiple_change_points(make_tables):
    rng = random.Random(3)
    series = {
        1: [0] * 43
        + [40] * 10
        + [0] * 43,  # Two splits tie for best, but only one can be applied
        2: [0] * 48 + [1] * 30 + [0] * 18,
        3: [0] * 48 + [30] + [0] * 47,
        4: [level for step in range(8) for level in [step % 2 * 20] * 12],
        5: [0] * 96,
        6: [1] * 96,
    }
    for proc_id in range(7, 40):
        levels = [rng.choice([0, 1, 4, 9]) for _ in range(8)]
        series[proc_id] = [rng.randint(0, levels[month // 13]) for month in range(96)]
    months = [date(2020 + month // 12, month % 12 + 1, 1) for month in range(96)]
    expected = [
        segment
        for proc_id, counts in series.items()
        for segment in expected_runs(proc_id, months, counts)
    ]
    assert_same_rows(
        segment_by_level(StatusGrid.of(make_tables(**monthly_tables(series)))), expected
    )


def test_gain_equal_to_threshold_does_not_split(make_tables):
    series = {1: [30] + [0] * 23, 2: [0] * 23 + [31]}
    segments_df = segment_by_level(StatusGrid.of(make_tables(**monthly_tables(series))))
    assert_same_rows(
        segments_df.select("proc_id", "n_months"), [(1, 24), (2, 12), (2, 12)]
    )


def test_forecast_outperforms_seasonal_naive_baseline(any_input):
    session, data_dir = any_input
    forecasts = rows_by_key(estimates.monthly_volume_forecast(session, data_dir), 2)
    baseline = rows_by_key(
        run_sql(data_dir, estimates_sql.ACTUAL_AND_YEAR_EARLIER_COUNTS), 2
    )
    assert forecasts.keys() == baseline.keys()
    assert all(forecasts[key][0] == baseline[key][0] for key in baseline)
    assert all(0 <= forecast < np.inf for _, forecast in forecasts.values())
    error, naive_error = (
        sum(abs(actual - predicted) for actual, predicted in rows.values())
        for rows in (forecasts, baseline)
    )
    assert error <= 0.95 * naive_error


def test_forecast_ignores_data_in_forecast_period(sample):
    def compute_forecasts(tables):
        return forecast_year(tables, PREDICTED_FROM).drop("actual")

    assert_same_rows(
        compute_forecasts(with_fewer_rows_from_july_2025(sample, "ts")),
        compute_forecasts(sample),
    )


def test_forecast_extrapolates_stable_seasonal_pattern(make_tables):
    monthly_counts = [100] * 6 + [300] * 6
    tables = make_tables(**monthly_tables({1: monthly_counts * 3}))
    rows = forecast_year(tables, date(2023, 1, 1)).orderBy("month_start").collect()
    assert [row.actual for row in rows] == [None] * 12
    assert [row.forecast for row in rows] == pytest.approx(monthly_counts, rel=0.03)


def test_forecast_ignores_outliers_but_follows_level_shifts(make_tables):
    series = {
        1: [20] * 30 + [5000] + [20] * 17,
        2: [20] * 40 + [5000] + [20] * 7,
        3: [20] * 36 + [60] * 12,
        **{proc_id: [40] * 48 for proc_id in range(4, 40)},
    }
    rows = forecast_year(
        make_tables(**monthly_tables(series)), date(2024, 1, 1)
    ).collect()
    yearly_totals = [
        sum(row.forecast for row in rows if row.proc_id == proc_id)
        for proc_id in (1, 2, 3, 4)
    ]
    assert yearly_totals == pytest.approx([240, 240, 720, 480], rel=0.2)


def test_growth_does_not_depend_on_volume(sample):
    grid = StatusGrid.of(sample)
    scaled_grid = replace(
        grid,
        counts=grid.counts.withColumns(
            {column: col(column) * 100 for column in COUNT_COLUMNS}
        ),
    )
    assert _estimate_growth(_summarise_history(scaled_grid, 2026)) == pytest.approx(
        _estimate_growth(_summarise_history(grid, 2026))
    )


def test_dormancy_outcomes_and_score_range(any_input):
    session, data_dir = any_input
    actual = collect_rows(estimates.dormancy_prediction(session, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], run_sql(data_dir, estimates_sql.DORMANCY_OUTCOMES)
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_dormancy_scores_meet_auc_threshold_without_label_leakage(sample):
    rows = score_dormancy(sample, PREDICTED_FROM).collect()
    dormant_scores = np.array([row.score for row in rows if row.went_dormant])
    active_scores = np.array([row.score for row in rows if not row.went_dormant])
    assert (np.sign(dormant_scores[:, None] - active_scores).mean() + 1) / 2 >= 0.7

    downsampled_rows = score_dormancy(
        with_fewer_rows_from_july_2025(sample, "ts"), PREDICTED_FROM
    ).collect()
    assert {row.proc_id: row.score for row in downsampled_rows} == pytest.approx(
        {row.proc_id: row.score for row in rows}, rel=1e-9
    )


def test_dormancy_scoring_works_without_prior_years(make_tables):
    tables = make_tables(**monthly_tables({1: [1], 2: [9]}, first_year=2025))
    scores = {
        row.proc_id: row.score
        for row in score_dormancy(tables, PREDICTED_FROM).collect()
    }
    assert 0 < scores[2] < scores[1] < 1


@pytest.mark.parametrize(
    "series",
    [
        {1: [5] * 66, 2: [1], 3: [0] * 54 + [1]},  # The classes are perfectly separable
        {
            1: [1] + [0] * 11 + [1],
            2: [1],
            3: [0] * 60 + [1],
        },  # Most features have zero variance
    ],
)
def test_dormancy_scoring_handles_degenerate_training_data(make_tables, series):
    rows = score_dormancy(
        make_tables(**monthly_tables(series)), PREDICTED_FROM
    ).collect()
    scores = {row.proc_id: row.score for row in rows}
    assert 0 <= scores.get(1, 0) < scores[3] <= 1


def test_seasonal_clusters_match_reference_profiles(any_input, sample_dir):
    session, data_dir = any_input
    actual = rows_by_key(estimates.seasonal_profile_clusters(session, data_dir), 1)
    expected = rows_by_key(run_sql(data_dir, estimates_sql.COUNTS_BY_MONTH_OF_YEAR), 1)
    assert actual.keys() == expected.keys()
    profiles = {
        key: np.array(counts) / sum(counts) for key, (counts,) in expected.items()
    }
    for key, (n, peak_month, cluster, distance) in actual.items():
        assert (n, peak_month) == (sum(expected[key][0]), profiles[key].argmax() + 1)
        assert cluster in range(4)
        centroid = np.mean(
            [profiles[other] for other in actual if actual[other][2] == cluster], axis=0
        )
        assert distance == pytest.approx(np.linalg.norm(profiles[key] - centroid))
    if data_dir == sample_dir:
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(
            profiles
        )
        assert sum(row[3] ** 2 for row in actual.values()) <= 0.4 * total_sum_of_squares


def test_fewer_profiles_than_clusters(make_tables):
    tables = make_tables(**monthly_tables({1: [30, 30], 2: [40, 40], 3: [59]}))
    assert_same_rows(
        cluster_by_seasonality(tables), [(1, 60, 1, 0, 0.0), (2, 80, 1, 0, 0.0)]
    )


def test_nowcast_has_lower_error_than_known_counts(any_input, sample_dir):
    session, data_dir = any_input
    actual = collect_rows(estimates.open_month_nowcast(session, data_dir))
    expected = run_sql(data_dir, estimates_sql.KNOWN_AND_FINAL_COUNTS)
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(known <= estimate < np.inf for _, _, known, _, estimate in actual)
    if data_dir == sample_dir:
        error = sum(abs(final - estimate) for *_, final, estimate in actual)
        assert error < sum(final - known for _, _, known, final, _ in actual)


def test_nowcast_halves_error_given_enough_late_arriving_rows(spark):
    rows = collect_rows(
        estimates.open_month_nowcast(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    )
    baseline_error = sum(final - known for _, _, known, final, _ in rows)
    assert (
        baseline_error >= 400
        and sum(abs(final - estimate) for *_, final, estimate in rows)
        < baseline_error / 2
    )


def test_delay_factors_do_not_depend_on_volume(awkward_tables):
    def compute_delay_factors(n_copies):
        tx_df = awkward_tables.read("proc_tx").selectExpr(
            "*", f"explode(sequence(1, {n_copies}))"
        )
        nowcast_df = nowcast(awkward_tables.replacing(proc_tx=tx_df), PREDICTED_FROM)
        return {row[:2]: row.estimate / row.n_known for row in nowcast_df.collect()}

    assert compute_delay_factors(100) == pytest.approx(compute_delay_factors(1))


def test_nowcast_ignores_rows_recorded_after_cutoff(sample):
    downsampled_tables = with_fewer_rows_from_july_2025(sample, "recorded_at")
    assert_same_rows(
        nowcast(downsampled_tables, PREDICTED_FROM).drop("n_final"),
        nowcast(sample, PREDICTED_FROM).drop("n_final"),
    )


def test_nowcast_is_robust_to_single_bulk_load(sample):
    bulk_df = sample.spark.range(30_000).selectExpr(
        "-id", "1L", "TIMESTAMP_NTZ '2023-02-10'", "true", "TIMESTAMP_NTZ '2023-02-10'"
    )

    def estimate_late_arrivals(tables):
        return sum(
            row.estimate - row.n_known
            for row in nowcast(tables, PREDICTED_FROM).collect()
        )

    tables_with_bulk = sample.replacing(proc_tx=sample.read("proc_tx").union(bulk_df))
    assert estimate_late_arrivals(tables_with_bulk) == pytest.approx(
        estimate_late_arrivals(sample), rel=0.05
    )


def test_nowcast_recovers_stable_delay_distribution(make_tables):
    lags = [0] * 6 + [1] * 3 + [3]
    month_pairs = [(month, month + lag) for month in range(1, 7) for lag in lags]
    tx_rows = [
        (
            tx_id,
            1,
            at(f"2025-{event_month:02}-10"),
            True,
            at(f"2025-{recorded_month:02}-20"),
        )
        for tx_id, (event_month, recorded_month) in enumerate(month_pairs)
    ]
    tables = make_tables(**monthly_tables({1: []}) | {"proc_tx": tx_rows})
    nowcast_df = nowcast(tables, PREDICTED_FROM).select(
        "n_known", "n_final", "estimate"
    )
    assert_same_rows(nowcast_df, [(9, 10, 10.0), (9, 10, 10.0), (6, 10, 10.0)])
