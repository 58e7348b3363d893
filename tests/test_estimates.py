"""Test sketches against exact counts, and fitted distributions and models against error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import NormalDist, fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, conv, lit, when

from rainledger.analytics import forecasts, sketches
from rainledger.analytics.anomalies import gauge_anomaly_scores
from rainledger.analytics.climate import drought_index
from rainledger.analytics.kriging import Variogram, kriged_rain_map, fit_variogram
from rainledger.analytics.regimes import station_regimes
from rainledger.queries import estimates
from rainledger.queries.scenario import FORECAST_FROM, NOWCAST_FROM, REPORT_DAY
from rainledger.sources.dataset import Dataset
from tests.rows import (
    SINGAPORE,
    collect_sorted,
    make_df,
    hours,
    local,
    readings,
    stations,
)


def table(data_dir: str, name: str, timestamp_col: str) -> pd.DataFrame:
    """Read an input table into pandas, adding local time (``wall``), ``day`` and ``month``."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    local_ts = pdf[timestamp_col].dt.tz_convert(SINGAPORE).dt.tz_localize(None)
    return pdf.assign(
        wall=local_ts,
        day=local_ts.dt.date,
        month=local_ts.dt.to_period("M").dt.start_time,
    )


def test_intensity_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    wet_pdf = table(data_dir, "hourly_totals", "hour_ts").query("value_mm > 0")
    by_month = {
        month.date(): group.to_numpy()
        for month, group in wet_pdf.groupby("month").value_mm
    }
    result = collect_sorted(estimates.approx_intensity_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (month, len(values)) for month, values in by_month.items()
    ]
    for month, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in by_month[month]
            assert (by_month[month] < value).sum() <= (probability + 0.005) * count + 1
            assert (by_month[month] <= value).sum() >= (probability - 0.005) * count - 1


def test_active_station_counts_are_exact_at_low_cardinality(spark, data_dir):
    hourly_pdf = table(data_dir, "hourly_totals", "hour_ts")
    wet_pdf = hourly_pdf[hourly_pdf.value_mm > 0]
    station_sets = [
        pdf.groupby("day").station_id.agg(set).to_dict()
        for pdf in (hourly_pdf, wet_pdf)
    ]

    def count_distinct_30d(by_day: dict, day: date) -> int:
        return len(
            set().union(*(by_day.get(day - timedelta(lag), ()) for lag in range(30)))
        )

    assert collect_sorted(estimates.approx_active_stations(spark, data_dir)) == [
        (day, count, *(count_distinct_30d(by_day, day) for by_day in station_sets))
        for day, count in hourly_pdf.groupby("day").size().items()
    ]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id, bucket = col("id"), col("id") % 100
    hot_key = (
        when(row_id % 3 == 0, "HOT").when(bucket < 8, "WARM").when(bucket < 13, "MILD")
    )
    df = spark.range(0, 90_000, 1, 6).select(
        hot_key.otherwise(conv(row_id.cast("string"), 10, 36)).alias("station_id"),
        lit(local("2025-05-01 00:00")).alias("hour_ts"),
        lit(0).alias("value_mm"),
    )
    counts = dict(df.groupBy("station_id").count().collect())

    active = sketches.active_stations(df).first()
    assert (active.reporting_30d, active.wet_30d) == (
        pytest.approx(len(counts), rel=0.05),
        0,
    )
    heavy_hitters_df = sketches.heavy_hitter_stations(
        df.withColumnRenamed("hour_ts", "reading_ts")
    )
    assert dict(collect_sorted(heavy_hitters_df, "station_id", "estimated_rows")) == {
        key: pytest.approx(counts[key], abs=900) for key in ("HOT", "WARM")
    }


def test_heavy_sender_threshold_is_between_four_and_five_percent(spark, data_dir):
    pdf = table(data_dir, "gauge_readings", "reading_ts")
    counts = Counter(zip(pdf.day, pdf.station_id, strict=True))
    daily_counts = Counter(pdf.day)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_heavy_senders(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.05 * daily_counts[key[0]]
    }
    for key, (daily_count, estimate) in actual.items():
        assert daily_count == daily_counts[key[0]]
        assert (
            counts[key] >= 0.04 * daily_count
            and abs(estimate - counts[key]) <= 0.01 * daily_count
        )


def test_drought_index_matches_likelihood_search_and_numerical_integration(spark):
    rng = random.Random(1)
    histories = {
        f"R{n}": [int(rng.gammavariate(n, 40)) for _ in range(9)] for n in range(1, 6)
    }
    histories |= {
        "DRY": [0, -99, 0, 1, 2, 3, 900, 40],
        "FLAT": [500, 500, 500, 501, 500],
    }
    unfittable = {"SAME": [7] * 6, "FEW": [0, 0, 1, 2, 3, 4]}
    rows = [
        (station, f"{2016 + n}-03-01", total)
        for station, totals in (histories | unfittable).items()
        for n, total in enumerate(totals)
    ]
    result = collect_sorted(drought_index(hours(spark, rows), REPORT_DAY))
    assert Counter(row[0] for row in result) == {
        station: len(mm) for station, mm in histories.items()
    }

    for station, _, total, shape, scale, spi in result:
        wet_totals = np.array([mm for mm in histories[station] if mm > 0])

        def log_density(x, k, mean=wet_totals.mean()):
            return (
                (k - 1) * np.log(x)
                - x * k / mean
                + k * math.log(k / mean)
                - math.lgamma(k)
            )

        assert shape * scale == pytest.approx(wet_totals.mean())
        nearby_log_likelihoods = [
            log_density(wet_totals, shape * factor).sum() for factor in (0.999, 1.001)
        ]
        assert log_density(wet_totals, shape).sum() > max(nearby_log_likelihoods)

        log_x = math.log(total or 1e-300) - np.geomspace(80, 1e-12, 200_000)
        gamma_cdf = (
            np.trapezoid(np.exp(log_density(np.exp(log_x), shape) + log_x), log_x)
            if total
            else 0
        )
        mixed_cdf = 1 - (1 - gamma_cdf) * len(wet_totals) / len(histories[station])
        assert spi == pytest.approx(
            np.clip(NormalDist().inv_cdf(mixed_cdf), -3.09, 3.09), abs=1e-5
        )


def test_regimes_converge_and_outperform_quarter_day_baseline(spark, data_dir):
    wet_pdf = table(data_dir, "hourly_totals", "hour_ts").query("value_mm > 0")
    rain_by_hour = wet_pdf.pivot_table(
        "value_mm", "station_id", wet_pdf.wall.dt.hour, "sum"
    )
    rain_by_hour = rain_by_hour.reindex(columns=range(24)).fillna(0)
    profiles = rain_by_hour.div(rain_by_hour.sum(axis=1), axis=0)
    regimes_df = estimates.station_regimes(spark, data_dir)
    actual = regimes_df.toPandas().set_index("station_id").sort_index()

    assert actual.rain_mm.to_dict() == rain_by_hour.sum(axis=1).to_dict()
    assert set(actual.regime) == {0, 1, 2, 3}
    centroids = profiles.groupby(actual.regime).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(actual)), actual.regime]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == actual.regime).mean() >= 0.95
    quarters = rain_by_hour.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_sse = (
        ((profiles - profiles.groupby(quarters).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (actual.distance**2).sum() <= baseline_sse + 1e-12


@pytest.mark.parametrize("different", [1, 3, 4])
def test_regime_count_matches_distinct_profile_count(spark, different):
    rows = [(f"S{n}", f"2025-05-01 0{n % different}:00", 3) for n in range(12)]
    regimes_df = station_regimes(hours(spark, [*rows, ("DRY", "2025-05-01", 0)]))
    assert len(set(collect_sorted(regimes_df, "regime"))) == different
    assert collect_sorted(regimes_df, "distance") == [(0.0,)] * 12


def test_nowcast_outperforms_persistence_on_held_out_hours(spark, sample_dir):
    pdf = table(sample_dir, "gauge_readings", "reading_ts")
    group_keys = [pdf.station_id, pdf.reading_ts.dt.floor("h")]
    is_wet = (pdf.value_mm > 0).groupby(group_keys).any().to_dict()
    hour = timedelta(hours=1)
    cutoff = local(str(NOWCAST_FROM))
    labels = {
        (key, ts): is_wet[key, ts + hour]
        for key, ts in is_wet
        if (key, ts + hour) in is_wet
    }
    training = [example for example in labels if example[1] + hour < cutoff]
    persistence = {
        state: fmean(
            labels[example] for example in training if is_wet[example] == state
        )
        for state in (False, True)
    }

    predictions = collect_sorted(estimates.rain_nowcast(spark, sample_dir))
    held_out = {key: rained for key, rained in labels.items() if key[1] >= cutoff}
    assert {row[:2]: row[2] for row in predictions} == held_out
    brier_score = fmean(
        (probability - rained) ** 2 for _, _, rained, probability in predictions
    )
    assert brier_score < fmean(
        (persistence[is_wet[key, ts]] - rained) ** 2
        for key, ts, rained, _ in predictions
    )


def test_nowcast_does_not_leak_future_data(spark, sample_dir):
    readings_df = Dataset(spark, sample_dir).readings
    cutoff = local("2025-05-26 15:00")
    perturbed_mm = when(col("reading_ts") >= cutoff, 9).otherwise(col("value_mm"))

    def predict_before_cutoff(df) -> list[tuple]:
        predictions_df = forecasts.rain_nowcast(df, NOWCAST_FROM).drop("rained_next")
        return collect_sorted(predictions_df.where(col("hour_ts") < cutoff))

    perturbed_df = readings_df.withColumn("value_mm", perturbed_mm).repartition(5)
    assert (
        predict_before_cutoff(readings_df) == predict_before_cutoff(perturbed_df) != []
    )


def test_mid_month_forecast_outperforms_base_rate_without_data_leakage(
    spark, sample_dir
):
    pdf = table(sample_dir, "hourly_totals", "hour_ts").query("month < '2025-05-01'")
    first_half_keys = set(
        pdf[pdf.wall.dt.day <= 15].groupby(["station_id", "month"]).groups
    )
    labels, history = {}, defaultdict(list)
    for (station, month), total in (
        pdf.groupby(["station_id", "month"]).value_mm.sum().items()
    ):
        prior_totals = history[station, month.month]
        if prior_totals and (station, month) in first_half_keys:
            labels[station, month.date()] = total > round(fmean(prior_totals), 2)
        prior_totals.append(total)
    base_rate = fmean(
        exceeded for key, exceeded in labels.items() if key[1] < FORECAST_FROM
    )

    predictions = collect_sorted(estimates.exceedance_forecast(spark, sample_dir))
    held_out = {
        key: exceeded for key, exceeded in labels.items() if key[1] >= FORECAST_FROM
    }
    assert {row[:2]: row[2] for row in predictions} == held_out
    brier_score = fmean(
        (probability - exceeded) ** 2 for _, _, exceeded, probability in predictions
    )
    assert brier_score < 0.9 * fmean(
        (base_rate - exceeded) ** 2 for exceeded in held_out.values()
    )

    perturbed_mm = when(col("hour_ts") >= local("2024-06-16"), 99).otherwise(
        col("value_mm")
    )
    hourly_df = Dataset(spark, sample_dir).hourly.withColumn("value_mm", perturbed_mm)
    perturbed = collect_sorted(
        forecasts.exceedance_forecast(hourly_df, FORECAST_FROM, REPORT_DAY)
    )
    june = date(2024, 6, 1)
    before, after = (
        [row[3] for row in run if row[1] <= june] for run in (predictions, perturbed)
    )
    assert before == after


def test_nowcast_returns_probabilities_without_positive_training_examples(spark):
    dry_rows = [
        ("A", local("2025-05-21 20:00") + timedelta(hours=n), 0) for n in range(8)
    ]
    probabilities = collect_sorted(
        forecasts.rain_nowcast(readings(spark, dry_rows), NOWCAST_FROM), "probability"
    )
    assert probabilities == [(0.2,)] * 3


def test_injected_anomalies_rank_first_with_expected_causes(spark):
    rng = random.Random(2)
    sites = {f"S{n}": (1.3 + n / 200, 103.8) for n in range(8)}
    start = local("2025-05-01")
    daily_rain = {
        start + timedelta(days=n): rng.choice([0, 0, 4, 9, 25]) for n in range(-200, 10)
    }
    daily_rain[start] = 25
    history = [
        (station, day, mm)
        for station in sites
        for day, mm in daily_rain.items()
        if day < start
    ]
    recent = {
        (station, day + timedelta(hours=hour)): mm * (hour == 0)
        for station in [*sites, "LONE"]
        for day, mm in daily_rain.items()
        for hour in range(24)
        if day >= start
        and not (station == "S2" and day == start + timedelta(days=2) and hour > 2)
    }
    recent["S0", start] = 0
    recent |= {
        ("S4", start + timedelta(days=4, hours=hour)): -99 for hour in range(1, 12)
    }
    readings_df = readings(spark, [(*key, mm) for key, mm in recent.items()])

    scores_df = gauge_anomaly_scores(
        readings_df, hours(spark, history), stations(spark, sites)
    )
    ranked = collect_sorted(
        scores_df, "inspection_rank", "station_id", "local_day", "main_cause"
    )
    assert [row[0] for row in ranked] == list(range(1, 91))
    assert {row[1:] for row in ranked[:3]} == {
        ("S0", date(2025, 5, 1), "neighbours"),
        ("S2", date(2025, 5, 3), "reporting"),
        ("S4", date(2025, 5, 5), "faults"),
    }


def test_variogram_fit_recovers_known_model():
    expected = Variogram(0.8, 6.0, 25_000.0)
    distances = np.linspace(2_000, 60_000, 25)
    fitted = Variogram.fit(distances, expected(distances), np.full(25, 100))
    np.testing.assert_allclose(fitted(distances), expected(distances), rtol=0.05)


def test_kriging_recovers_known_field_at_ungauged_locations(spark):
    rng = np.random.default_rng(4)
    sites = {
        f"S{n}": tuple(rng.uniform((1.0, 103.0), (1.8, 103.8)).tolist())
        for n in range(90)
    }
    phases = {
        date(2025, 1, 1) + timedelta(days=n): rng.uniform(0, 7, 2) for n in range(40)
    }

    def compute_true_rain(day, latitude, longitude):
        waves = np.sin(6 * np.array([latitude, longitude]) + phases[day]).sum()
        return float(4 * (2 + waves) ** 2)

    valid_rows = [
        (station, str(day), round(compute_true_rain(day, *site)))
        for station, site in sites.items()
        for day in phases
        if rng.random() < 0.85
    ]
    faulty_rows = [("OFF", "2025-01-01", 500), ("S0", "2025-01-01 05:00", -99)]
    stations_df = stations(spark, sites | {"OFF": (103.0, 1.0)})
    actual = kriged_rain_map(
        hours(spark, valid_rows + faulty_rows), stations_df
    ).toPandas()

    points = zip(
        actual.local_day, actual.lat_index / 10, actual.lon_index / 10, strict=True
    )
    expected = pd.Series([compute_true_rain(*point) for point in points])
    error = (actual.rain_mm - expected).abs()
    assert not actual.duplicated(["local_day", "lat_index", "lon_index"]).any()
    baseline_error = (
        expected - expected.groupby(actual.local_day).transform("mean")
    ).abs()
    assert error.mean() < 0.3 * baseline_error.mean()
    assert (
        0.85 < (error <= 2 * actual.std_mm).mean()
        and (error <= actual.std_mm / 4).mean() < 0.6
    )
    relative_std = actual.std_mm / np.sqrt(1 + actual.rain_mm)
    assert (
        relative_std[actual.cells <= 3].mean()
        > 1.2 * relative_std[actual.cells >= 10].mean()
    )


def test_variogram_fit_recovers_short_range_for_single_cell_network(spark):
    rng = np.random.default_rng(5)
    sites = rng.uniform((1.305, 103.805), (1.395, 103.895), (40, 2))
    distances_m = np.linalg.norm(sites[:, None] - sites, axis=2) * 111_195
    rain = rng.multivariate_normal(
        np.full(40, 100), 400 * np.exp(-distances_m / 3_000), 300
    ).round()
    daily_rows = [
        (f"S{gauge}", date(2024, 1, 1) + timedelta(days=day), int(mm))
        for (day, gauge), mm in np.ndenumerate(rain)
    ]
    stations_df = stations(
        spark, {f"S{n}": tuple(site) for n, site in enumerate(sites.tolist())}
    )
    totals_df = make_df(
        spark, "station_id string, local_day date, total_mm long", daily_rows
    )
    variogram = fit_variogram(totals_df, stations_df)
    assert variogram.range_m == pytest.approx(3_000, rel=0.2)
    assert variogram.sill == pytest.approx(400 / 101, rel=0.2)
