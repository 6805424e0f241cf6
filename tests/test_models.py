"""Test that the models beat naive baselines on held-out data, avoid data leakage, and handle edge cases."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from plumeline.models import fault_risk
from plumeline.models.forecasts import hourly_forecast, waste_forecast
from plumeline.models.regression import fit_per_group
from plumeline.models.soft_sensor import soft_sensor_estimates
from plumeline.queries import predictions
from plumeline.schemas import READINGS, SERIES_KEYS, WASTE
from plumeline.sources.inputs import read_input
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_ts,
    data_folder,
    make_df,
    reading,
    collect_sorted,
    write_inputs,
)

KEYS = list(SERIES_KEYS)


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def rows(folder):
    return pd.read_parquet(f"{folder}/readings.parquet").dropna(subset=[*KEYS, "ts"])


@pytest.fixture(scope="module")
def hourly(rows):
    """Reference hourly means of deduplicated Good readings, computed with pandas."""
    cleaned = rows.assign(value=rows.value.where(np.isfinite(rows.value)))
    ordered = cleaned.sort_values(["run_ts", "status", "value"], na_position="first")
    points = (
        ordered.drop_duplicates([*KEYS, "ts"], keep="last")
        .query("status == 'Good'")
        .dropna(subset="value")
    )
    return (
        points.groupby([*KEYS, points.ts.dt.floor("h").rename("hour_start")])
        .value.mean()
        .reset_index()
    )


def error_ratio(result, prediction_col, baseline):
    """Return the total absolute error of ``prediction_col`` relative to ``baseline``, which must have the same keys."""
    assert set(result.set_index(baseline.index.names).index) == set(baseline.index)
    assert np.isfinite(result[prediction_col]).all()
    joined = result.join(baseline.rename("naive"), on=baseline.index.names)
    return (joined[prediction_col] - joined.actual).abs().sum() / (
        joined.naive - joined.actual
    ).abs().sum()


def assert_actuals(result, expected, keys):
    joined = result.merge(expected, on=keys, how="left", validate="one_to_one")
    np.testing.assert_allclose(joined.actual, joined.value)


def test_hourly_forecast_beats_weekly_mean_baseline(spark, folder, hourly):
    last_week = (
        hourly[hourly.hour_start.between("2024-01-22", "2024-01-29", "left")]
        .groupby(KEYS)
        .value
    )
    baseline = last_week.mean()[last_week.size() >= 72]
    result = predictions.hourly_value_forecast(spark, folder).toArrow().to_pandas()
    assert len(result) == 48 * len(baseline)
    assert_actuals(result, hourly, [*KEYS, "hour_start"])
    assert error_ratio(result, "forecast", baseline) <= 0.9


def test_soft_sensor_beats_training_mean_baseline(spark, folder, hourly):
    emissions = hourly[hourly.type == "Emission"]
    parsed = emissions.join(
        emissions.tag.str.extract(r"(?s)(?P<station>.*)\.(?P<quantity>SO2|NOX|DUST)\Z")
    ).dropna()
    keys = ["plant", "station", "hour_start"]
    pivoted = (
        parsed.pivot(index=keys, columns="quantity", values="value")
        .dropna(subset=["NOX", "DUST"])
        .reset_index()
    )
    training = (
        pivoted[pivoted.hour_start < "2024-01-24"].groupby(["plant", "station"]).SO2
    )
    baseline = training.mean()[training.count() >= 48].rename("naive")
    holdout = pivoted[pivoted.hour_start >= "2024-01-24"].join(
        baseline, on=keys[:2], how="inner"
    )

    result = predictions.soft_sensor_estimates(spark, folder).toArrow().to_pandas()
    assert len(result) == len(holdout)
    assert_actuals(result, holdout.rename(columns={"SO2": "value"}), keys)
    assert (
        error_ratio(result, "estimate", holdout.groupby(keys[:2]).naive.first()) <= 0.8
    )


@pytest.mark.parametrize(("hours_since_step", "expected"), [(40, 100.0), (120, 200.0)])
def test_soft_sensor_evaluates_step_change_against_full_history(
    spark, hours_since_step, expected
):
    rows = [
        reading(parse_ts("00:00") - timedelta(hours=age), value, tag=f"S.{quantity}")
        for age in range(400)
        for quantity, value in {
            "SO2": 200 if age <= hours_since_step else 100,
            "NOX": 5,
            "DUST": 7,
        }.items()
    ]
    estimates = soft_sensor_estimates(
        make_df(spark, rows, READINGS), parse_ts("00:00").date()
    )
    assert collect_sorted(estimates, "estimate") == [(expected,)]


def test_waste_forecast_beats_last_value_baseline(spark, folder):
    waste = pd.read_parquet(f"{folder}/waste.parquet")
    monthly = (
        waste[np.isfinite(waste.value)]
        .groupby(["plant", "tag", "month_end"])
        .value.max()
        .reset_index()
    )
    training = (
        monthly[monthly.month_end < date(2023, 10, 1)].groupby(["plant", "tag"]).value
    )
    baseline = training.last()[training.size() >= 24]
    result = predictions.waste_forecast(spark, folder).toArrow().to_pandas()
    assert len(result) == 3 * len(baseline)
    assert_actuals(result, monthly, ["plant", "tag", "month_end"])
    assert error_ratio(result, "forecast", baseline) <= 0.85


def test_fault_risk_meets_min_auc_and_saved_model_reproduces_scores(
    spark, folder, rows, store
):
    scored = predictions.next_day_fault_risk(spark, folder, store).toArrow()
    result = scored.to_pandas()
    fault_flags = (
        (rows.status == "Bad")
        .groupby([*(rows[key] for key in KEYS), rows.ts.dt.date])
        .any()
        .to_dict()
    )
    assert result.set_index([*KEYS, "day"]).faulted.to_dict() == {
        (*series, day): fault_flags.get((*series, day + timedelta(days=1)))
        for *series, day in fault_flags
        if day >= date(2024, 1, 24)
    }
    assert result.risk.between(0, 1).all()
    positives, negatives = (
        result.risk[result.faulted.eq(label)].to_numpy() for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.65

    history = fault_risk.health_history(read_input(spark, folder, "readings")).where(
        "day >= '2024-01-24'"
    )
    assert_same_rows(
        fault_risk.score(
            history, store.model_folder("fault_risk_2024-01-24").path
        ).toArrow(),
        scored,
    )


def test_clusters_are_compact_and_centroids_are_stored(spark, folder, hourly, store):
    days = hourly.assign(day=hourly.hour_start.dt.date, hour=hourly.hour_start.dt.hour)
    curves = days.pivot(index=[*KEYS, "day"], columns="hour", values="value").dropna()
    curves = curves[curves.max(axis=1) - curves.min(axis=1) > 1e-6]
    profiles = curves.sub(curves.mean(axis=1), axis=0).div(
        curves.std(axis=1, ddof=0), axis=0
    )

    result = (
        predictions.daily_profile_clusters(spark, folder, store).toArrow().to_pandas()
    )
    assert len(result) == len(profiles)
    result = result.set_index([*KEYS, "day"]).loc[profiles.index]
    centroids = profiles.groupby(result.cluster).mean().loc[[0, 1, 2, 3]].to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    stored = spark.read.parquet(f"{store.root.path}/derived/mean_profiles")
    np.testing.assert_allclose(
        [profile for _, profile in collect_sorted(stored, "cluster", "mean_profile")],
        centroids,
    )


@pytest.mark.parametrize(
    ("table", "future", "predict"),
    [
        (
            "readings",
            "ts >= '2024-01-29'",
            lambda rows: hourly_forecast(rows, date(2024, 1, 29)),
        ),
        (
            "readings",
            "ts >= '2024-01-24' AND endswith(tag, '.SO2')",
            lambda rows: soft_sensor_estimates(rows, date(2024, 1, 24)),
        ),
        (
            "readings",
            "ts >= '2024-01-26'",
            lambda rows: fault_risk.health_history(rows).where("day < '2024-01-26'"),
        ),
        (
            "waste",
            "month_end >= '2023-10-01'",
            lambda rows: waste_forecast(rows, date(2023, 10, 1)),
        ),
    ],
    ids=["hourly", "soft sensor", "fault features", "waste"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, folder, table, future, predict
):
    full_df = read_input(spark, folder, table)
    history_df = full_df.where(f"NOT ({future})")
    with_future, without_future = (
        predict(df).drop("actual", "faulted") for df in (full_df, history_df)
    )
    assert_same_rows(with_future.toArrow(), without_future.toArrow())


def test_fault_model_excludes_labels_on_or_after_cutoff(spark, tmp_path):
    def predict_risk(status_on_cutoff):
        rows = [
            reading(f"2024-01-{day} 10:00", status="Bad" if day % 2 else "Good")
            for day in range(20, 24)
        ]
        rows += [
            reading("2024-01-24 10:00", status=status_on_cutoff),
            reading("2024-01-24 10:00", tag="new"),
        ]
        folder = write_inputs(tmp_path / status_on_cutoff, readings=rows)
        return (
            predictions.next_day_fault_risk(spark, folder)
            .where(col("tag") == "new")
            .toArrow()
        )

    assert_same_rows(predict_risk("Good"), predict_risk("Bad"))


def test_group_regression_recovers_coefficients_per_group(spark):
    rng = random.Random(13)
    coefs_by_group = {"a": (1.0, 2.0, -3.0), "b": (-5.0, 0.5, 0.25)}
    samples = [(rng.random(), rng.random()) for _ in range(20)]
    data = [
        (key, x, y, 7.0, c + a * x + b * y)
        for key, (c, a, b) in coefs_by_group.items()
        for x, y in samples
    ]
    data = make_df(
        spark,
        [*data, ("a", 99.0, 99.0, 99.0, None)],
        "key string, x double, y double, flat double, z double",
    )
    models = fit_per_group(data, ["key"], "z", ["x", "flat", "y"], 0.0)
    assert collect_sorted(
        models, "key", "intercept", "weight_x", "weight_y", "weight_flat"
    ) == [
        (key, *map(pytest.approx, coefs), 0.0) for key, coefs in coefs_by_group.items()
    ]


def test_degenerate_histories_get_finite_predictions(spark):
    hours = [parse_ts("00:00") + timedelta(hours=hour) for hour in range(100)]
    tags = ["S.SO2", "S.NOX", "S.DUST"]
    constant_df = make_df(
        spark, [reading(ts, 5, tag=tag) for ts in hours for tag in tags], READINGS
    )
    assert (
        collect_sorted(hourly_forecast(constant_df, date(2024, 1, 19)), "forecast")
        == [(pytest.approx(5.0),)] * 3 * 48
    )
    assert (
        collect_sorted(
            soft_sensor_estimates(constant_df, date(2024, 1, 19)), "estimate"
        )
        == [(5.0,)] * 4
    )

    months = [date(year, month, 15) for year in (2021, 2022) for month in range(1, 13)]
    tag_values = {
        "zero": 0.0,
        "negative": -3.0,
        "never measured": math.nan,
        "steady": 2.0,
    }
    waste = [
        (month, "North", "waste", tag, value, None)
        for month in months
        for tag, value in tag_values.items()
    ]
    assert collect_sorted(
        waste_forecast(make_df(spark, waste * 2, WASTE), date(2023, 10, 1), months=1),
        "tag",
        "forecast",
    ) == [
        ("negative", 0.0),
        ("steady", pytest.approx(2.0)),
        ("zero", 0.0),
    ]


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (predictions.next_day_fault_risk, "risk"),
        (predictions.daily_profile_clusters, "distance"),
        (predictions.tag_day_anomalies, "score"),
    ],
)
def test_fleet_models_handle_edge_cases_and_empty_input(
    spark, tmp_path, query, measure
):
    result = (
        query(spark, write_inputs(tmp_path / "odd", **generate_edge_case_tables(3)))
        .toArrow()
        .to_pandas()
    )
    assert len(result) > 0
    assert np.isfinite(result[measure]).all()
    assert not result.duplicated([*KEYS, "day"]).any()
    assert query(spark, write_inputs(tmp_path / "empty")).isEmpty()


def test_daily_profile_uses_history_older_than_one_month(spark):
    old_hours = [
        parse_ts("2023-12-01 00:00") + timedelta(hours=hour) for hour in range(240)
    ]
    recent_hours = [
        parse_ts("00:00") + timedelta(hours=hour)
        for hour in range(96)
        if hour % 24 != 12
    ]
    df = make_df(
        spark,
        [reading(ts, 50 if ts.hour == 12 else 10) for ts in old_hours + recent_hours],
        READINGS,
    )
    forecasts = dict(
        collect_sorted(hourly_forecast(df, date(2024, 1, 19)), "hour_start", "forecast")
    )
    assert forecasts[parse_ts("2024-01-19 12:00")] > 35
    assert forecasts[parse_ts("2024-01-19 13:00")] == pytest.approx(10, abs=0.1)


def test_waste_forecast_tracks_level_shifts_and_ignores_outliers(spark):
    rng = random.Random(5)
    months = [date(2021 + i // 12, i % 12 + 1, 15) for i in range(33)]
    tag_values = {
        "step": [10] * 21 + [60] * 12,
        "slip": [10] * 32 + [10_000],
        "stopped": [10] * 21 + [0] * 12,
    }
    tag_values["noisy step"] = [
        value * rng.uniform(0.95, 1.05) for value in tag_values["step"]
    ]
    records = [
        (month, tag, float(value))
        for tag in tag_values
        for month, value in zip(months, tag_values[tag])
    ]
    waste = make_df(
        spark,
        [(month, "North", "waste", tag, value, None) for month, tag, value in records],
        WASTE,
    )
    forecasts = dict(
        collect_sorted(
            waste_forecast(waste, date(2023, 10, 1), months=1), "tag", "forecast"
        )
    )
    assert forecasts == pytest.approx(
        {"step": 60, "noisy step": 60, "slip": 10, "stopped": 0}, rel=0.1, abs=0.01
    )


@pytest.mark.parametrize(
    ("model", "query"),
    [("fault_risk", "next_day_fault_risk"), ("profiles", "daily_profile_clusters")],
)
def test_model_raises_on_non_convergence(spark, monkeypatch, model, query):
    monkeypatch.setattr(f"plumeline.models.{model}.MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        getattr(predictions, query)(spark, data_folder("sf0.001"))
