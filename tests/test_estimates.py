"""Tests that compare sketches and models with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.models.expected_values import predict_values
from daytally.models.trends import fit_product_trends, forecast_daily_totals
from daytally.queries import analyses
from daytally.queries.common import DATED_FEED_SQL
from daytally.reports import estimates
from tests.support import assert_rows, connect_duckdb


def read_dated_feed(inputs):
    return (
        connect_duckdb(inputs)
        .sql(f"SELECT id, value, date FROM {DATED_FEED_SQL}")
        .fetchall()
    )


def day(offset: int) -> str:
    """Return the ISO date `offset` days from 2025-05-01."""
    return (date(2025, 5, 1) + timedelta(offset)).isoformat()


def test_approx_distinct_products_is_within_tolerance(spark, inputs):
    ids_by_period = defaultdict(list, all=[])
    for product_id, _, date_str in read_dated_feed(inputs):
        for period in (date_str, date_str[:7], "all"):
            ids_by_period[period] += [] if product_id is None else [product_id]
    result_df = analyses.approx_distinct_products(spark, inputs)
    assert_rows(
        result_df.drop("distinct_products"),
        [(period, len(ids)) for period, ids in ids_by_period.items()],
    )
    for row in result_df.collect():
        assert row.distinct_products == pytest.approx(
            len(set(ids_by_period[row.period])), rel=0.05
        )


def test_approx_distinct_products_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(900_000).selectExpr(
        "id % 500000 AS id", "concat('2025-05-0', id DIV 300000 + 1) AS date"
    )
    result_df = estimates.estimate_distinct_products(
        estimates.sketch_daily_products(df)
    )
    expected = {
        day(0): 300_000,
        day(1): 300_000,
        day(2): 300_000,
        "2025-05": 500_000,
        "all": 500_000,
    }
    assert {
        row.period: row.distinct_products for row in result_df.collect()
    } == pytest.approx(expected, rel=0.05)


def assert_quantiles(df, values_by_date):
    def rank_key(value):
        return (1, 0.0) if math.isnan(value) else (0, value)

    assert_rows(
        df.select("date", "value_count"),
        [(date_str, len(values)) for date_str, values in values_by_date.items()],
    )
    for row in df.collect():
        keys = [rank_key(value) for value in values_by_date[row.date]]
        for name, quantile in estimates.PERCENTILES.items():
            if not keys:
                assert row[name] is None
                continue
            estimate = rank_key(row[name])
            assert estimate in keys
            assert sum(key < estimate for key in keys) <= math.ceil(
                (quantile + 0.005) * len(keys)
            )
            assert sum(key <= estimate for key in keys) >= math.floor(
                (quantile - 0.005) * len(keys)
            )


def test_quantiles_are_within_rank_error_bound(spark, inputs):
    values_by_date = defaultdict(list)
    for _, value, date_str in read_dated_feed(inputs):
        values_by_date[date_str] += [] if value is None else [value]
    assert_quantiles(analyses.approx_value_quantiles(spark, inputs), values_by_date)


def test_quantiles_rank_nan_above_infinity(records):
    numbers = [float(number) for number in range(20_000)]
    values_by_date = {
        day(0): numbers + [math.inf] * 4000 + [math.nan] * 1000,
        day(1): numbers + [math.nan] * 9000,
    }
    rows = [
        (1, None, value, date_str)
        for date_str, values in values_by_date.items()
        for value in values
    ]
    random.Random(1).shuffle(rows)
    assert_quantiles(
        estimates.estimate_quantiles(records(*rows).repartition(7)), values_by_date
    )


def assert_frequent_items(df, counts: Counter):
    total = counts.total()
    rows_by_id = {row.id: row for row in df.collect()}
    assert {
        product_id for product_id, count in counts.items() if count >= 0.01 * total
    } <= set(rows_by_id)
    for product_id, row in rows_by_id.items():
        assert counts[product_id] >= 0.005 * total
        assert abs(row.estimated_rows - counts[product_id]) <= 0.005 * total
        assert row.total_rows == total


def test_frequent_products_are_within_error_bounds(spark, inputs):
    ids = (
        connect_duckdb(inputs)
        .sql("SELECT id FROM product_feed WHERE id IS NOT NULL")
        .fetchall()
    )
    assert_frequent_items(
        analyses.approx_frequent_products(spark, inputs),
        Counter(product_id for (product_id,) in ids),
    )


@pytest.mark.parametrize("tasks", [1, 300])
def test_frequent_products_are_detected_in_long_tailed_data(spark, tasks):
    is_clustered = F.col("id") < 3100
    is_scattered = F.col("id") % 98 == 0
    is_infrequent = F.col("id") % 201 == 1
    product_id = (
        F.when(is_clustered, -1)
        .when(is_scattered, -2)
        .when(is_infrequent, -3)
        .otherwise(F.col("id"))
    )
    df = spark.range(300_000, numPartitions=tasks).select(product_id.alias("id"))
    result_df = estimates.find_frequent_products(df)
    assert_rows(result_df.select("id"), [(-1,), (-2,)])
    assert_frequent_items(result_df, Counter(df.toArrow()["id"].to_pylist()))


def test_forecast_matches_numpy_least_squares_fit(records):
    rng = random.Random(2)
    totals = {offset: rng.uniform(1, 100) for offset in rng.sample(range(-60, 0), 40)}

    def build_features(offset):
        return [offset, *(offset % 7 == weekday for weekday in range(7))]

    weights = np.linalg.lstsq(
        [build_features(offset) for offset in totals],
        np.log(list(totals.values())),
        rcond=None,
    )[0]
    df = records(
        *((1, None, total, day(offset)) for offset, total in totals.items()),
        (1, None, 1e9, day(0)),
    )
    assert_rows(
        forecast_daily_totals(df, day(0)).drop("training_days"),
        [
            (day(offset), math.exp(weights @ build_features(offset)))
            for offset in range(14)
        ],
    )


def test_forecast_has_no_trend_without_repeated_weekday(records):
    df = records(
        (1, None, 5.0, day(-7)), (1, None, 9.0, day(-6)), (1, None, -1.0, day(-5))
    )
    assert_rows(
        forecast_daily_totals(df, day(0), days=3),
        [(day(0), 1, 5.0), (day(1), 1, 9.0), (day(2), 0, None)],
    )


def test_product_trends_match_hand_computed_values(records):
    rising_rows = [
        (1, None, 1.0, day(-3)),
        (1, None, 3.0, day(-2)),
        (1, None, math.inf, day(-1)),
    ]
    constant_rows = [(2, None, 1e12 + 0.1, day(-offset)) for offset in range(1, 30)]
    single_day_rows = [(3, None, 1.0, day(-9)), (3, None, 4.0, day(-9))]
    assert_rows(
        fit_product_trends(
            records(*rising_rows, *constant_rows, *single_day_rows), day(0)
        ),
        [(1, 2, 2, 2.0, 7.0), (2, 29, 29, 0.0, 1e12 + 0.1), (3, 2, 1, None, 2.5)],
    )


def test_prediction_error_is_within_tolerance_of_median_baseline(spark, inputs):
    training = defaultdict(list)
    holdout = defaultdict(list)
    for product_id, value, date_str in read_dated_feed(inputs):
        if date_str >= day(0):
            holdout[product_id, date_str].append(value)
        elif value is not None and math.isfinite(value):
            training[product_id].append(value)
    result_df = analyses.expected_value_model(spark, inputs)
    expected_counts = [
        (*key, len(values), values.count(None)) for key, values in holdout.items()
    ]
    assert_rows(result_df.drop("expected_value"), expected_counts)
    if not holdout:
        return
    global_median = median(value for values in training.values() for value in values)
    errors, baseline_errors = [], []
    for row in result_df.collect():
        assert math.isfinite(row.expected_value)
        baseline = (
            median(training[row.id])
            if row.id is not None and row.id in training
            else global_median
        )
        actuals = [
            value
            for value in holdout[row.id, row.date]
            if value is not None and math.isfinite(value)
        ]
        errors += [abs(value - row.expected_value) for value in actuals]
        baseline_errors += [abs(value - baseline) for value in actuals]
    assert median(errors) <= 1.1 * median(baseline_errors)


def test_predictions_follow_drift_and_ignore_holdout_values(records):
    training = [
        (1, None, 100 * 1.001**offset + noise, day(offset))
        for offset in range(-60, 0)
        for noise in range(-9, 10)
    ]

    def get_predictions(holdout_value):
        holdout = [
            (product_id, None, holdout_value, day(offset))
            for product_id in (1, 2)
            for offset in (0, 5)
        ]
        result_df = predict_values(records(*training, *holdout), day(0))
        return [row.expected_value for row in result_df.sort("id", "date").collect()]

    seen_day_0, seen_day_5, unseen_day_0, unseen_day_5 = get_predictions(1e9)
    assert seen_day_0 == pytest.approx(100, rel=0.01) and seen_day_5 > seen_day_0
    assert (
        unseen_day_0
        == unseen_day_5
        == pytest.approx(median(row[2] for row in training), rel=0.001)
    )
    assert get_predictions(None) == pytest.approx(
        [seen_day_0, seen_day_5, unseen_day_0, unseen_day_5]
    )


def test_prediction_is_null_without_training_values(records):
    df = records((1, None, math.nan, day(-1)), (1, None, 2.0, day(0)))
    assert_rows(predict_values(df, day(0)), [(1, day(0), 1, 0, None)])
