"""Audits of batch loads and reconciliation checks across the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    min_by,
    when,
)

from rainledger.functions.amounts import round_to_whole_mm
from rainledger.functions.days import Days
from rainledger.functions.localtime import local_day, whole_seconds_between
from rainledger.operators.deliveries import (
    ARRIVAL_ORDER,
    validate_readings,
    filter_valid_rows,
)
from rainledger.operators.keyed import (
    DeliveryScope,
    first_per_key,
    hint_sort_merge_join,
)
from rainledger.operators.quantiles import compute_exact_percentiles
from rainledger.operators.rollups import aggregate_hourly
from rainledger.workspace import materialize

_READING_KEY = ["station_id", "reading_ts"]


def load_audit(incoming: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Count the rows that a load would reject, skip or insert for each incoming batch.

    ``conflicting`` counts the skipped duplicates whose value differs from the retained row's.
    """
    validated = validate_readings(incoming).withColumn(
        "value_mm", round_to_whole_mm(col("value_mm"))
    )
    rows = materialize(
        validated.select(
            "row_id", "batch_id", *_READING_KEY, "value_mm", "is_bad"
        ).distinct()
    )
    batches = materialize(
        rows.groupBy("batch_id").agg(
            count("*").alias("row_count"), bool_or("is_bad").alias("is_rejected")
        )
    )
    accepted = rows.join(batches.filter("is_rejected"), "batch_id", "left_anti")

    duplicates = accepted.join(
        _resolve_key_conflicts(accepted, stored_readings), _READING_KEY
    ).filter(~col("row_id").eqNullSafe(col("winning_row")))
    skipped_counts = duplicates.groupBy("batch_id").agg(
        count_if(col("winning_row").isNull()).alias("already_stored"),
        count("winning_row").alias("repeated"),
        count_if(col("value_mm") != col("winning_mm")).alias("conflicting"),
    )
    rejected = when(col("is_rejected"), col("row_count")).otherwise(0)
    inserted = col("row_count") - rejected - col("already_stored") - col("repeated")
    return (
        batches.join(skipped_counts, "batch_id", "left")
        .fillna(0)
        .select(
            "batch_id",
            "row_count",
            rejected.alias("rejected"),
            "already_stored",
            inserted.alias("inserted"),
            "repeated",
            "conflicting",
        )
    )


def _resolve_key_conflicts(
    accepted: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Return the row to retain for each duplicate key. Its row id is null if already stored."""
    with DeliveryScope.of(accepted, "reading_ts") as scope:
        stored_in_scope = scope.narrow(
            stored_readings.filter(scope.days.hold_instant("reading_ts"))
        )
        existing = stored_in_scope.select(
            *_READING_KEY, col("value_mm").alias("stored_mm")
        )
        stored_mm = F.max("stored_mm")
        retained = (
            accepted.unionByName(existing, allowMissingColumns=True)
            .groupBy(*_READING_KEY)
            .agg(
                count("*").alias("claims"),
                when(stored_mm.isNull(), F.min("row_id")).alias("winning_row"),
                coalesce(stored_mm, min_by("value_mm", "row_id")).alias("winning_mm"),
            )
        )
        return hint_sort_merge_join(
            materialize(retained.filter(col("claims") > 1).drop("claims"))
        )


def rounding_loss(incoming: DataFrame) -> DataFrame:
    """Compare each station's raw daily rainfall with the total after rounding every reading."""
    readings = first_per_key(
        filter_valid_rows(validate_readings(incoming)), _READING_KEY, ARRIVAL_ORDER
    )
    raw = col("value_mm")
    rounded = round_to_whole_mm(col("value_mm"))
    # Sum as decimals so that the result does not depend on task order.
    decimal_sum = F.sum(when(raw != 0, raw.cast("decimal(28,18)")))
    return readings.groupBy(
        "station_id", local_day("reading_ts").alias("local_day")
    ).agg(
        count("*").alias("readings"),
        coalesce(decimal_sum.cast("double"), lit(0.0)).alias("raw_mm"),
        F.sum(rounded).alias("rounded_mm"),
        count_if((raw > 0) & (rounded == 0)).alias("vanished"),
    )


def hourly_reconciliation(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the hours whose stored total is ``missing``, ``stale`` or ``orphan`` (no readings).

    Old readings are not retained, so each station is compared only on days that have readings.
    """
    recomputed = materialize(
        aggregate_hourly(readings).select(
            "station_id", "hour_ts", col("total_mm").alias("reading_mm")
        )
    )
    stored = hourly.filter(
        Days.touched_by(recomputed, "hour_ts").hold_instant("hour_ts")
    ).select("station_id", "hour_ts", col("value_mm").alias("stored_mm"))
    station_day_window = Window.partitionBy("station_id", local_day("hour_ts"))
    problem = (
        when(col("stored_mm").isNull(), "missing")
        .when(col("reading_mm").isNull(), "orphan")
        .otherwise("stale")
    )
    return (
        recomputed.join(stored, ["station_id", "hour_ts"], "full_outer")
        .withColumn(
            "day_has_readings", count("reading_mm").over(station_day_window) > 0
        )
        .filter(
            col("day_has_readings") & ~col("reading_mm").eqNullSafe(col("stored_mm"))
        )
        .select(
            "station_id", "hour_ts", "reading_mm", "stored_mm", problem.alias("problem")
        )
    )


def daily_balance(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compare readings with hourly rows per station and day. Totals match after a rollup."""

    def aggregate_daily(
        df: DataFrame, ts_col: str, count_alias: str, sum_alias: str
    ) -> DataFrame:
        grouped = df.groupBy("station_id", local_day(ts_col).alias("local_day"))
        return grouped.agg(
            count("*").alias(count_alias), F.sum("value_mm").alias(sum_alias)
        )

    raw = aggregate_daily(readings, "reading_ts", "readings", "reading_mm")
    rolled_up = aggregate_daily(hourly, "hour_ts", "hours", "hourly_mm")
    return raw.join(rolled_up, ["station_id", "local_day"], "full_outer").fillna(0)


def backfill_plan(hourly: DataFrame) -> DataFrame:
    """Return the missing date ranges to backfill between each station's first and last day."""
    days = hourly.select("station_id", local_day("hour_ts").alias("day")).distinct()
    previous_day = lag("day").over(Window.partitionBy("station_id").orderBy("day"))
    gaps = days.select(
        "station_id",
        date_add(previous_day, 1).alias("start_day"),
        date_sub("day", 1).alias("end_day"),
        (datediff("day", previous_day) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def arrival_lateness(readings: DataFrame) -> DataFrame:
    """Summarize ingestion latency per station and count readings that missed their daily run."""
    delay = whole_seconds_between("reading_ts", "extraction_ts").alias("delay_s")
    is_late = datediff(local_day("extraction_ts"), local_day("reading_ts")) > 1
    totals = readings.groupBy("station_id").agg(
        count("*").alias("readings"),
        F.max(delay).alias("max_delay_s"),
        count_if(is_late).alias("late_readings"),
    )
    percentiles = {"median_delay_s": 50, "p95_delay_s": 95}
    delays = readings.select("station_id", delay)
    delay_percentiles = compute_exact_percentiles(
        delays, "station_id", "delay_s", percentiles
    )
    return totals.join(delay_percentiles, "station_id").select(
        "station_id", "readings", *percentiles, "max_delay_s", "late_readings"
    )


def station_registry_audit(
    stations: DataFrame, readings: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Report registration status, row counts and time range for every station id in any table."""

    def summarize_by_station(df: DataFrame, table: str, timestamp: Column) -> DataFrame:
        return df.groupBy("station_id").agg(
            lit(table).alias("table"),
            count("*").alias("rows"),
            F.min(timestamp).alias("first_ts"),
            F.max(timestamp).alias("last_ts"),
        )

    def count_rows(table: str) -> Column:
        return F.sum(when(col("table") == table, col("rows")).otherwise(0))

    summaries = [
        summarize_by_station(stations, "stations", lit(None).cast("timestamp")),
        summarize_by_station(readings, "readings", col("reading_ts")),
        summarize_by_station(hourly, "hours", col("hour_ts")),
    ]
    return (
        reduce(DataFrame.unionByName, summaries)
        .groupBy("station_id")
        .agg(
            (count_rows("stations") > 0).alias("registered"),
            count_rows("readings").alias("readings"),
            count_rows("hours").alias("hours"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
