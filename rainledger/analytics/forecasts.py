"""Logistic regression forecasts of next-hour rain and monthly exceedance alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    cos,
    dayofmonth,
    exp,
    greatest,
    lead,
    lit,
    radians,
    shiftright,
    sin,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rainledger.functions.localtime import (
    SECONDS_PER_HOUR,
    to_bitmask,
    day_start,
    hour_of_day,
    hour_start,
    local_day,
    month_start,
    slot_of_hour,
)
from rainledger.operators.rollups import (
    filter_to_completed_months,
    prior_years_window,
    with_prior_years_mean,
)
from rainledger.workspace import materialize, staged

MID_MONTH = 15

_RIDGE = 1e-4
# Round coefficients so that results do not depend on the order of distributed summation.
_COEFFICIENT_DECIMALS = 4


def fit_probability(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``.

    Identical examples are first aggregated into weighted rows. With low-cardinality features, the
    solver then iterates over a small table regardless of the training set size.
    """
    feature_array = array(*(feature.cast("double") for feature in features)).alias(
        "features"
    )
    weighted = train_df.groupBy(
        feature_array, col(label_col).cast("double").alias("label")
    ).count()
    with staged(weighted) as examples:
        class_counts = dict(examples.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            return lit(
                (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
            )
        estimator = LogisticRegression(weightCol="count", regParam=_RIDGE)
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )

    logit = lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for feature, coefficient in zip(
        features, model.coefficients.toArray().tolist(), strict=True
    ):
        logit += round(coefficient, _COEFFICIENT_DECIMALS) * feature.cast("double")
    return 1 / (1 + exp(-logit))


def rain_nowcast(readings: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict the probability of next-hour rain for each station-hour from ``train_cutoff`` on.

    Features are the hour's wet slot count, how recently it rained, whether the previous hour was
    wet and the time of day. The model is trained only on readings before the cutoff, with
    ``rained_next`` as the label.
    """
    wet_bit = when(
        col("value_mm") > 0, to_bitmask(slot_of_hour("reading_ts"))
    ).otherwise(0)
    station_hours = readings.groupBy(
        "station_id", hour_start("reading_ts").alias("hour_ts")
    ).agg(bit_or(wet_bit).alias("wet_slots"))

    def is_wet_at(hour_offset: int) -> Column:
        station_window = Window.partitionBy("station_id").orderBy("hour_ts")
        lead_seconds = unix_seconds(lead("hour_ts", hour_offset).over(station_window))
        is_adjacent = (
            lead_seconds - unix_seconds("hour_ts") == hour_offset * SECONDS_PER_HOUR
        )
        return when(
            is_adjacent, lead("wet_slots", hour_offset).over(station_window) > 0
        )

    examples = materialize(
        station_hours.withColumns(
            {"rained_next": is_wet_at(1), "rained_before": is_wet_at(-1)}
        )
        .dropna(subset="rained_next")
        .fillna(False, "rained_before")
    )
    wet_slots = col("wet_slots")
    hour_angle = radians(hour_of_day("hour_ts") * 15)
    features = [
        *(shiftright(wet_slots, start_slot) > 0 for start_slot in (0, 6, 9, 11)),
        bit_count(wet_slots),
        col("rained_before"),
        sin(hour_angle),
        cos(hour_angle),
    ]
    cutoff = day_start(lit(train_cutoff))
    next_hour_end = timestamp_seconds(unix_seconds("hour_ts") + 2 * SECONDS_PER_HOUR)
    probability = fit_probability(
        examples.filter(next_hour_end <= cutoff), "rained_next", features
    )
    return examples.filter(col("hour_ts") >= cutoff).select(
        "station_id", "hour_ts", "rained_next", probability.alias("probability")
    )


def exceedance_forecast(
    hourly: DataFrame, train_cutoff: date, today: date
) -> DataFrame:
    """Predict the mid-month alert probability for each completed month from ``train_cutoff`` on.

    Features are the rainfall so far, the amount still needed to exceed the station's average, and
    the historical mean for the second half of that month. ``exceeded`` is the label.
    """
    day = local_day("hour_ts")
    station_months = (
        filter_to_completed_months(hourly, today)
        .groupBy("station_id", month_start(day).alias("month_start"))
        .agg(
            F.sum("value_mm").alias("total_mm"),
            F.sum(when(dayofmonth(day) <= MID_MONTH, col("value_mm"))).alias(
                "so_far_mm"
            ),
        )
    )
    second_half_mm = col("total_mm") - coalesce("so_far_mm", lit(0))
    examples = materialize(
        with_prior_years_mean(station_months)
        .withColumn("usual_rest_mm", avg(second_half_mm).over(prior_years_window()))
        .withColumn("exceeded", col("total_mm") > col("avg_value"))
        .dropna(subset=["so_far_mm", "exceeded"])
    )

    def binned_sqrt(amount_mm: Column) -> Column:
        return F.round(sqrt(greatest(amount_mm.cast("double"), lit(0.0))) * 2) / 2

    deficit = col("avg_value") - col("so_far_mm")
    features = [
        deficit < 0,
        binned_sqrt(deficit),
        binned_sqrt(col("so_far_mm")),
        binned_sqrt(col("usual_rest_mm")),
    ]
    is_train = col("month_start") < lit(train_cutoff.replace(day=1))
    probability = fit_probability(examples.filter(is_train), "exceeded", features)
    return examples.filter(~is_train).select(
        "station_id", "month_start", "exceeded", probability.alias("probability")
    )
