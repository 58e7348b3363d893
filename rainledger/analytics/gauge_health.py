"""Gauge health checks on raw readings: gaps, completeness, duplicate gauges and sensor faults."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from rainledger.functions.localtime import (
    MICROS_PER_SECOND,
    REPORTING_SECONDS,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_bitmask,
    hour_start,
    local_day,
    slot_of_hour,
    whole_seconds_between,
)
from rainledger.operators.timeline import (
    BLOCK_KEY,
    with_time_block,
    with_run_start,
    block_window,
)
from rainledger.workspace import materialize

SLOTS_PER_HOUR = SECONDS_PER_HOUR // REPORTING_SECONDS
SLOTS_PER_DAY = SECONDS_PER_DAY // REPORTING_SECONDS

# A single reading above this threshold is physically implausible.
SPIKE_MM = 50
# Minimum number of consecutive identical positive readings that indicates a stuck counter.
STUCK_READINGS = 12


def _is_gap(start_ts: Column | str, end_ts: Column | str) -> Column:
    return (
        unix_micros(end_ts) - unix_micros(start_ts)
        > REPORTING_SECONDS * MICROS_PER_SECOND
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps longer than one reporting interval between a station's consecutive readings.

    A gap cannot fit within a five-minute slot, so only each slot's first and last timestamps are
    needed. These are aggregated into one row per station-hour, which avoids sorting raw readings.
    """
    slots = range(SLOTS_PER_HOUR)
    slot_bounds = [
        agg_fn(when(col("slot") == slot, col("reading_ts"))).alias(f"{name}_{slot}")
        for slot in slots
        for name, agg_fn in (("first", F.min), ("last", F.max))
    ]

    def last_ts_before(slot: int) -> Column:
        prior_cols_desc = (f"last_{prior_slot}" for prior_slot in reversed(range(slot)))
        return coalesce(*prior_cols_desc, lit(None).cast("timestamp"))

    candidate_gaps = [
        struct(
            last_ts_before(slot).alias("gap_start"),
            col(f"first_{slot}").alias("gap_end"),
        )
        for slot in slots
    ]
    is_gap = _is_gap("gap_start", "gap_end")
    is_first_in_hour = col("gap_start").isNull() & col("gap_end").isNotNull()
    prev_hour_last_ts = lag("last_ts").over(
        Window.partitionBy("station_id").orderBy("gap_end")
    )
    gap_seconds = whole_seconds_between("gap_start", "gap_end")
    return (
        readings.withColumn("slot", slot_of_hour("reading_ts"))
        .groupBy("station_id", hour_start("reading_ts"))
        .agg(*slot_bounds)
        .withColumn("last_ts", last_ts_before(SLOTS_PER_HOUR))
        .select("station_id", "last_ts", inline(array(*candidate_gaps)))
        .filter(is_first_in_hour | is_gap)
        .withColumn("gap_start", coalesce("gap_start", prev_hour_last_ts))
        .filter(is_gap)
        .select("station_id", "gap_start", "gap_end", gap_seconds.alias("gap_seconds"))
    )


def daily_completeness(readings: DataFrame) -> DataFrame:
    """Count the five-minute slots with readings and the complete hours for each station-day."""
    slot_bit = to_bitmask(slot_of_hour("reading_ts"))
    station_hours = readings.groupBy(
        "station_id", hour_start("reading_ts").alias("hour_ts")
    ).agg(count("*").alias("readings"), bit_count(bit_or(slot_bit)).alias("slots"))
    return station_hours.groupBy(
        "station_id", local_day("hour_ts").alias("local_day")
    ).agg(
        F.sum("readings").alias("readings"),
        F.sum("slots").cast("int").alias("slots_filled"),
        (F.sum("slots") / SLOTS_PER_DAY).alias("completeness"),
        count_if(col("slots") == SLOTS_PER_HOUR).cast("int").alias("full_hours"),
    )


def duplicate_gauges(readings: DataFrame) -> DataFrame:
    """Find stations that duplicate another station's readings, such as a gauge registered twice.

    ``rainy_days`` counts the days on which both stations reported and either had rain. They are
    duplicates if their positive readings are identical on more than half of those days, and on at
    least two. Each station-day is fingerprinted, and a station is compared only with the lowest
    station id (``twin_id``) that shares each of its rainy-day fingerprints.
    """
    is_wet = col("value_mm") > 0
    fingerprints = materialize(
        readings.groupBy("station_id", local_day("reading_ts").alias("day")).agg(
            bit_xor(when(is_wet, xxhash64("reading_ts", "value_mm"))).alias("rain")
        )
    )
    min_ids = fingerprints.groupBy("day", "rain").agg(
        F.min("station_id").alias("twin_id")
    )
    matches = fingerprints.join(min_ids, ["day", "rain"]).filter(
        col("station_id") != col("twin_id")
    )
    identical_days = col("identical_days")
    return (
        matches.select("station_id", "twin_id")
        .distinct()
        .join(fingerprints, "station_id")
        .join(fingerprints.toDF("twin_id", "day", "twin_rain"), ["twin_id", "day"])
        .groupBy("station_id", "twin_id")
        .agg(
            count(coalesce("rain", "twin_rain")).alias("rainy_days"),
            count_if(col("rain") == col("twin_rain")).alias("identical_days"),
        )
        .filter((identical_days > 1) & (2 * identical_days > col("rainy_days")))
    )


def sensor_fault_flags(readings: DataFrame) -> DataFrame:
    """Return readings that are negative, implausibly high or part of a stuck-counter run."""
    nonzero = materialize(_segment_nonzero_readings(readings))
    stuck_segments = _find_stuck_segments(nonzero.filter(col("value_mm") > 0))
    flagged = nonzero.join(
        stuck_segments, ["station_id", "piece_start"], "left"
    ).select(
        "station_id",
        "reading_ts",
        "value_mm",
        (col("value_mm") < 0).alias("is_negative"),
        (col("value_mm") > SPIKE_MM).alias("is_spike"),
        col("run_length").isNotNull().alias("is_stuck"),
    )
    return flagged.filter(col("is_negative") | col("is_spike") | col("is_stuck"))


def _repeats_previous_value(window: WindowSpec, end_col: str, start_col: str) -> Column:
    """Check whether a row has the same value as the previous row, with no gap between them."""
    same_value = col("value_mm") == lag("value_mm").over(window)
    return same_value & ~_is_gap(lag(end_col).over(window), start_col)


def _segment_nonzero_readings(readings: DataFrame) -> DataFrame:
    """Return non-zero readings with the start of their segment in ``piece_start``.

    A segment is a gap-free run of equal values within one time block.
    """
    with_blocks = with_time_block(readings, "reading_ts")
    is_nonzero = col("value_mm") != 0
    # Most blocks contain only zeros, so filter them out before sorting.
    nonzero_blocks = materialize(
        with_blocks.filter(is_nonzero).select(*BLOCK_KEY).distinct()
    )
    window = block_window("reading_ts")
    with_boundaries = with_blocks.join(
        nonzero_blocks, BLOCK_KEY, "left_semi"
    ).withColumns(
        {
            "starts_block": lag("reading_ts").over(window).isNull(),
            "ends_block": lead("reading_ts").over(window).isNull(),
        }
    )
    is_repeat = _repeats_previous_value(window, "reading_ts", "reading_ts")
    segmented = with_run_start(
        with_boundaries, window, "reading_ts", is_repeat, "piece_start"
    )
    return segmented.filter(is_nonzero).select(
        "station_id",
        "reading_ts",
        "value_mm",
        "piece_start",
        "starts_block",
        "ends_block",
    )


def _find_stuck_segments(wet_readings: DataFrame) -> DataFrame:
    """Return the segments that belong to a run of at least ``STUCK_READINGS`` readings.

    Only segments at a block boundary can merge into a longer run.
    """
    segments = wet_readings.groupBy("station_id", "piece_start", "value_mm").agg(
        F.max("reading_ts").alias("piece_end"),
        count("*").alias("run_length"),
        bool_or("starts_block").alias("starts_block"),
        bool_or("ends_block").alias("ends_block"),
    )
    at_boundary = col("starts_block") | col("ends_block")
    window = Window.partitionBy("station_id").orderBy("piece_start")
    is_adjacent = col("starts_block") & lag("ends_block").over(window)
    continues_run = is_adjacent & _repeats_previous_value(
        window, "piece_end", "piece_start"
    )
    boundary_runs = with_run_start(
        segments.filter(at_boundary), window, "piece_start", continues_run, "run"
    )
    run_length = F.sum("run_length").over(Window.partitionBy("station_id", "run"))
    boundary_segments = boundary_runs.withColumn("run_length", run_length).drop("run")
    return (
        boundary_segments.unionByName(segments.filter(~at_boundary))
        .filter(col("run_length") >= STUCK_READINGS)
        .select("station_id", "piece_start", "run_length")
    )
