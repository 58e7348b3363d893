"""Anomaly scoring: rank station-days for inspection by deviation from each gauge's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lit,
    log,
    median,
    nullif,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from rainledger.analytics.gauge_health import sensor_fault_flags
from rainledger.functions.amounts import clamp_negative_to_zero
from rainledger.functions.days import Days
from rainledger.functions.localtime import local_day
from rainledger.operators.neighbours import SITE
from rainledger.operators.numbering import with_row_number
from rainledger.operators.rollups import aggregate_daily, clamp_negative_values
from rainledger.operators.tiles import compute_neighbourhood_sums, join_station_sites
from rainledger.workspace import materialize

_STATION_DAY = ["station_id", "local_day"]
# Prior standard deviation for a gauge with no history, in sqrt(mm), and the weight of that prior,
# in equivalent days of history.
_PRIOR_STDDEV = 3.0
_PRIOR_DAYS = 10
# Assumed standard deviation of the log of the daily reading count.
_REPORTING_STDDEV = 0.25


def gauge_anomaly_scores(
    readings: DataFrame, hourly: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return an anomaly score, main cause and ``inspection_rank`` per station-day with readings.

    Days with no readings are also ranked if the gauge had reported earlier and its neighbours
    reported on that day.

    The score combines four z-scores, each relative to the gauge's own baseline:

    - ``neighbours_z``: rainfall compared with the mean of neighbouring gauges. The baseline comes
      from the hourly history, so a gauge is not flagged just for being in a wetter location.
    - ``amount_z``: unusually high rainfall given the gauge's history.
    - ``reporting_z``: an unusually low or high reading count.
    - ``faults_z``: an unusually high number of negative, spike or stuck readings.
    """
    station_window = Window.partitionBy("station_id")
    median_readings = median(nullif("readings", lit(0))).over(station_window)
    reporting_z = (
        log(greatest("readings", lit(0.5)) / median_readings) / _REPORTING_STDDEV
    )
    # Variance-stabilizing transform: 2 * sqrt(Poisson count) has a standard deviation of about 1.
    faults_z = 2 * (sqrt("faults") - sqrt(median("faults").over(station_window)))
    z_scores = {
        "neighbours_z": _historical_z_score(col("above_neighbours")),
        "amount_z": greatest(_historical_z_score(col("root_mm")), lit(0.0)),
        "reporting_z": reporting_z,
        "faults_z": greatest(faults_z, lit(0.0)),
    }
    abs_z = {
        name.removesuffix("_z"): F.abs(coalesce(name, lit(0.0))) for name in z_scores
    }
    causes = (struct(z, lit(cause).alias("cause")) for cause, z in abs_z.items())
    scored = (
        _add_neighbour_deviation(_build_station_days(readings, hourly), stations)
        .withColumns({name: F.round(value, 4) for name, value in z_scores.items()})
        .filter((col("readings") > 0) | ((col("readings") == 0) & (col("senders") > 0)))
        .select(
            *_STATION_DAY,
            "total_mm",
            "readings",
            *z_scores,
            F.round(sqrt(sum(z * z for z in abs_z.values())), 4).alias("score"),
            greatest(*causes)["cause"].alias("main_cause"),
        )
    )
    return with_row_number(
        materialize(scored), [desc("score"), *_STATION_DAY], "inspection_rank"
    )


def _build_station_days(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one row per station-day. Historical days (hourly totals only) have null ``readings``.

    If the network has readings but the station has no data, ``readings`` is 0 and the total null.
    """
    group_keys = ["station_id", local_day("reading_ts").alias("local_day")]
    faults = (
        sensor_fault_flags(readings)
        .groupBy(*group_keys)
        .agg(count("*").alias("faults"))
    )
    recent_days = materialize(
        readings.groupBy(*group_keys)
        .agg(
            F.sum(clamp_negative_to_zero("value_mm")).alias("reading_mm"),
            count("*").alias("readings"),
        )
        .join(faults, _STATION_DAY, "left")
        .fillna(0, "faults")
    )
    network_days = Days.touched_by(readings, "reading_ts")
    exploded_day = explode(lit(sorted(network_days.numbers)).cast("array<int>"))
    expected_days = (
        recent_days.groupBy("station_id")
        .agg(unix_date(F.min("local_day")).alias("first_day"))
        .withColumn("day", exploded_day)
        .filter(col("day") > col("first_day"))
        .select("station_id", date_from_unix_date("day").alias("local_day"))
    )
    station_days = (
        recent_days.join(
            aggregate_daily(clamp_negative_values(hourly)), _STATION_DAY, "full_outer"
        )
        .join(expected_days, _STATION_DAY, "full_outer")
        .withColumn("readings", coalesce("readings", when(col("total_mm").isNull(), 0)))
    )
    total = coalesce("reading_mm", "total_mm")
    return station_days.select(
        *_STATION_DAY, "readings", "faults", total.alias("total_mm")
    )


def _add_neighbour_deviation(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``root_mm`` and its difference from the neighbours' mean, ``above_neighbours``.

    The square-root transform reduces the right skew of rainfall totals.
    """
    with_sites = materialize(join_station_sites(station_days, stations, "left"))
    with_sites = with_sites.withColumn("root_mm", sqrt("total_mm"))
    sqrt_mm = col("root_mm")
    measures = {
        "gauges": sqrt_mm.isNotNull(),
        "roots": sqrt_mm,
        "senders": col("readings") > 0,
    }
    neighbourhood_sums = compute_neighbourhood_sums(
        with_sites.dropna(subset=SITE), measures
    )
    neighbour_mean = try_divide(col("roots") - col("root_mm"), col("gauges") - 1)
    joined = with_sites.join(neighbourhood_sums, [*SITE, "local_day"], "left")
    return joined.withColumn("above_neighbours", col("root_mm") - neighbour_mean)


def _historical_z_score(value: Column) -> Column:
    """Return the z-score of ``value`` against the station's history, smoothed by the prior."""
    station_window = Window.partitionBy("station_id")
    historical = when(col("readings").isNull(), value)

    def station_sum(column: Column) -> Column:
        return coalesce(F.sum(column).over(station_window), lit(0.0))

    num_days = count(historical).over(station_window) + _PRIOR_DAYS
    mean = station_sum(historical) / num_days
    mean_square = (
        station_sum(historical * historical) + _PRIOR_DAYS * _PRIOR_STDDEV**2
    ) / num_days
    return (value - mean) / sqrt(mean_square - mean * mean)
