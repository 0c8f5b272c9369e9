"""Tests for built-in queries with no SQL equivalent, checked against exact counts, brute force or held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from math import isfinite, log1p, sqrt
from statistics import fmean, linear_regression

import pytest
from pyspark.sql.functions import col, when

from skipscan.plans.estimates import find_hot_keys
from skipscan.plans.models import (
    fit_id_by_time_models,
    scan_time_window,
    load_or_fit_id_models,
)
from skipscan.plans.requests import find_route_candidates
from skipscan.queries import dumps, intervals, sizes
from skipscan.queries.tables import CHANNEL_KEY_COLUMNS, SERIES_COLUMNS
from tests.support import to_multiset, run_sql

PAIR_NOT_NULL_CONDITION = "device_id IS NOT NULL AND channel IS NOT NULL"


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=2)


def count_distinct(data_dir, columns, condition="true"):
    return len(
        run_sql(
            data_dir,
            f"SELECT DISTINCT {', '.join(columns)} FROM readings WHERE {condition}",
        )
    )


def test_step_sizes(spark, data_dir):
    steps = sizes.approx_step_sizes(spark, data_dir).collect()
    assert sorted(step[:2] for step in steps) == list(enumerate(SERIES_COLUMNS, 1))
    for step_no, _, est_lines in steps:
        not_null_condition = " AND ".join(
            f"{column} IS NOT NULL" for column in SERIES_COLUMNS[: max(1, step_no - 1)]
        )
        assert est_lines == approx_count(
            count_distinct(data_dir, SERIES_COLUMNS[:step_no], not_null_condition)
        )


def test_dump_growth(spark, data_dir):
    month_expr = "date_trunc('month', received_at)::DATE"
    growth = sizes.approx_dump_growth(spark, data_dir).collect()
    months = run_sql(
        data_dir,
        f"SELECT DISTINCT {month_expr} FROM readings WHERE {PAIR_NOT_NULL_CONDITION}",
    )
    assert to_multiset(row[:1] for row in growth) == to_multiset(months)
    for month_start, monthly_count, cumulative_count in growth:
        assert monthly_count == approx_count(
            count_distinct(
                data_dir,
                CHANNEL_KEY_COLUMNS,
                f"{PAIR_NOT_NULL_CONDITION} AND {month_expr} = '{month_start}'",
            )
        )
        assert cumulative_count == approx_count(
            count_distinct(
                data_dir,
                CHANNEL_KEY_COLUMNS,
                f"{PAIR_NOT_NULL_CONDITION} AND {month_expr} <= '{month_start}'",
            )
        )


def assert_even_split(spark, data_dir):
    times = sorted(
        time
        for (time,) in run_sql(data_dir, "SELECT measured_at FROM readings")
        if time
    )
    split_points = sorted(intervals.approx_split_points(spark, data_dir).collect())
    assert [percentile for percentile, _ in split_points] == (
        list(range(1, 100)) if times else []
    )
    assert [time for _, time in split_points] == sorted(
        time for _, time in split_points
    )
    for percentile, time in split_points:
        lower_rank = bisect_left(times, time)
        upper_rank = bisect_right(times, time)
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * len(times) + 1
        assert upper_rank >= (percentile / 100 - 0.001) * len(times) - 1


def test_split_points(spark, data_dir):
    assert_even_split(spark, data_dir)


def test_split_points_beyond_sketch_capacity(spark, data_root):
    assert_even_split(spark, str(data_root / "sf0.1"))


def test_hot_keys_are_exact_within_sketch_capacity(spark, data_dir):
    counts = Counter(
        device
        for (device,) in run_sql(data_dir, "SELECT device_id FROM readings")
        if device is not None
    )
    expected = [
        (device, count)
        for device, count in counts.items()
        if 100 * count > counts.total()
    ]
    assert to_multiset(sizes.approx_hot_keys(spark, data_dir)) == to_multiset(expected)


def test_hot_keys_beyond_sketch_capacity(spark):
    id_col = col("id")
    key_col = (
        when(id_col % 90 == 0, -1)
        .when(id_col % 180 == 1, -2)
        .otherwise(id_col)
        .alias("k")
    )
    ((key, est_rows),) = find_hot_keys(
        spark.range(900_000).select(key_col), "k", share=0.01
    ).collect()
    assert key == -1
    assert 10_000 <= est_rows <= 10_000 + 0.0003 * 900_000


def test_prefilter(spark, data_dir):
    candidate_counts = Counter(
        run_sql(
            data_dir,
            f"SELECT device_id, channel FROM readings WHERE {PAIR_NOT_NULL_CONDITION}",
        )
    )
    matching_keys = candidate_counts.keys() & run_sql(
        data_dir, "SELECT device_id, channel FROM wanted_keys"
    )
    filtered_counts = {
        row[:2]: row.n_rows
        for row in dumps.approx_key_prefilter(spark, data_dir).collect()
    }
    assert filtered_counts.items() <= candidate_counts.items()
    assert matching_keys <= filtered_counts.keys()
    assert (
        len(filtered_counts) - len(matching_keys)
        <= 0.02 * (len(candidate_counts) - len(matching_keys)) + 5
    )


def test_sampled_dump(spark, data_dir):
    pairs = run_sql(
        data_dir,
        "SELECT DISTINCT device_id, channel FROM readings WHERE device_id IS NOT NULL",
    )
    sampled_rows = dumps.sample_keys_trial_dump(spark, data_dir).collect()
    sampled_keys = {device for device, _ in sampled_rows}
    n_keys = len({device for device, _ in pairs})
    assert to_multiset(sampled_rows) == to_multiset(
        pair for pair in pairs if pair[0] in sampled_keys
    )
    assert abs(len(sampled_keys) - 0.1 * n_keys) <= 1.5 * sqrt(n_keys) + 1


def test_cheapest_column_order(spark, data_dir):
    remaining = {"billed_on", "channel", "device_id", "is_estimated", "quality"}
    selected = []
    expected = []
    while remaining:
        n_tuples, column = min(
            (count_distinct(data_dir, [*selected, column]), column)
            for column in remaining
        )
        remaining.remove(column)
        selected.append(column)
        expected.append((len(selected), column, n_tuples))
    assert to_multiset(sizes.cheapest_column_order(spark, data_dir)) == to_multiset(
        expected
    )


def test_id_models_match_least_squares_fit_with_safety_margin(spark, data_dir):
    months = run_sql(
        data_dir,
        """SELECT month::DATE, list((epoch_us(received_at) - epoch_us(month)) / 1e6), list(reading_id)
           FROM (SELECT *, date_trunc('month', received_at) AS month FROM readings) GROUP BY 1 ORDER BY 1""",
    )
    models = sorted(sizes.learn_id_from_time(spark, data_dir).collect())
    for model, (month_start, seconds, ids) in zip(models, months, strict=True):
        slope, intercept = (
            linear_regression(seconds, ids)
            if len(set(seconds)) > 1
            else (0.0, fmean(ids))
        )
        margin = 1 + max(abs(y - intercept - slope * x) for x, y in zip(seconds, ids))
        assert model[:2] == (month_start, len(ids))
        assert model[2:] == pytest.approx((slope, intercept, margin), rel=1e-6)


def test_margin_bounds_residuals_for_ids_beyond_double_precision(table):
    points = [
        (2**62 + 77 + second, datetime(2024, 5, 1) + timedelta(seconds=second))
        for second in range(400)
    ]
    (model,) = fit_id_by_time_models(
        table(points, "id long, at timestamp_ntz"), "id", "at"
    ).collect()
    predictions = (
        Fraction(model.intercept) + Fraction(model.slope) * second
        for second in range(400)
    )
    assert model.slope == pytest.approx(1)
    assert (
        model.margin - 2
        < max(
            abs(actual_id - predicted_id)
            for (actual_id, _), predicted_id in zip(points, predictions)
        )
        < model.margin
    )


@pytest.mark.parametrize("n_known", [0, 100])
def test_saved_id_models_are_reused_without_dropping_newer_rows(
    table, tmp_path, n_known
):
    points = [
        (day**2, datetime(2024, 1, 1) + timedelta(days=day)) for day in range(300)
    ]
    df = table(points, "id long, at timestamp_ntz")
    path = str(tmp_path / "lines")
    window_rows = points[80:200]
    load_or_fit_id_models(df.where(col("id") < n_known**2), "id", "at", path)
    stale_models_df = load_or_fit_id_models(df, "id", "at", path)
    assert sum(model.n_rows for model in stale_models_df.collect()) == n_known
    assert to_multiset(
        scan_time_window(
            df, stale_models_df, "id", "at", window_rows[0][1], points[200][1]
        )
    ) == to_multiset(window_rows)


def test_route_candidates_join_on_rarest_requested_column(table, as_if_large):
    column_lists = [["a", f"b_{i}", "m", "z"] for i in range(300)]
    indexes_df = table(
        [("t", columns) for columns in column_lists],
        "table_name string, names array<string>",
    )
    requests_df = table(
        [("t", columns) for columns in [*column_lists, ["a", "unknown"]]],
        "table_name string, wanted array<string>",
    )
    assert to_multiset(
        find_route_candidates(requests_df, indexes_df).select("wanted", "names")
    ) == to_multiset(zip(column_lists, column_lists))


def test_every_held_out_meter_gets_a_valid_prediction(spark, data_dir):
    predictions = sizes.learn_key_load(spark, data_dir).collect()
    row_counts_sql = "SELECT device_id, count(reading_id) FROM devices LEFT JOIN readings USING (device_id) GROUP BY 1"
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        row for row in run_sql(data_dir, row_counts_sql) if row[0] % 5 == 0
    )
    assert all(
        isfinite(row.predicted_rows) and row.predicted_rows >= 0 for row in predictions
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_load_model_beats_mean_baseline_on_held_out_meters(spark, data_root, scale):
    data_dir = str(data_root / scale)
    row_counts_sql = "SELECT device_id, count(reading_id) FROM devices LEFT JOIN readings USING (device_id) GROUP BY 1"
    baseline = fmean(
        log1p(n_rows)
        for device, n_rows in run_sql(data_dir, row_counts_sql)
        if device % 5
    )
    predictions = sizes.learn_key_load(spark, data_dir).collect()
    model_error = fmean(
        abs(log1p(predicted) - log1p(actual)) for _, actual, predicted in predictions
    )
    assert model_error <= 0.8 * fmean(
        abs(baseline - log1p(actual)) for _, actual, _ in predictions
    )
