"""Import exported tables into an empty store and compute statistics to reconcile the import."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit, when

from rainledger.functions.constraints import bad_id
from rainledger.functions.localtime import local_month
from rainledger.plans.together import run_concurrently
from rainledger.sources.store import Store
from rainledger.sources.table import Table, TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of their target table."""


def check_constraints(spec: TableSpec, rows: DataFrame) -> None:
    """Raise :class:`ConstraintError` for a null, an overlong id or a repeated key."""
    has_null = reduce(or_, (col(name).isNull() for name in spec.schema.names))
    key_stats = rows.groupBy(*spec.key).agg(
        F.count("*").alias("copies"), bool_or(has_null).alias("has_null")
    )
    violation = (
        when(col("has_null"), "a null")
        .when(bad_id(col("station_id")), "an overlong id")
        .when(col("copies") > 1, "more than one row")
    )
    violation_counts = (
        key_stats.select(violation.alias("fault"))
        .dropna()
        .groupBy("fault")
        .count()
        .collect()
    )
    if violation_counts:
        details = ", ".join(
            f"{count} key(s) with {reason}"
            for reason, count in sorted(violation_counts)
        )
        raise ConstraintError(f"{spec.name}: {details}")


def import_tables(
    store: Store, readings: DataFrame, hourly: DataFrame, stations: DataFrame
) -> None:
    """Import three tables into an empty store. Nothing is written unless all pass validation."""
    loads = [
        (store.readings, readings),
        (store.hourly, hourly),
        (store.stations, stations),
    ]
    for table, _ in loads:
        if table.read().inputFiles():
            raise ConstraintError(f"{table.spec.name}: the table is not empty")
    checks = (partial(check_constraints, table.spec, df) for table, df in loads)
    run_concurrently(store.spark, *checks)
    run_concurrently(
        store.spark,
        partial(store.readings.append, readings),
        partial(store.hourly.import_history, hourly),
        partial(store.stations.append, stations),
    )


def compute_store_inventory(store: Store) -> DataFrame:
    """Return row count, station count, time range and total rainfall per table and local month."""
    inventories = [
        _compute_table_inventory(store.readings, "reading_ts", col("value_mm")),
        _compute_table_inventory(store.hourly, "hour_ts", col("value_mm")),
        _compute_table_inventory(
            store.stations, "extraction_ts", lit(None).cast("int")
        ),
    ]
    return reduce(DataFrame.unionByName, inventories)


def _compute_table_inventory(
    table: Table, ts_col: str, rainfall_mm: Column
) -> DataFrame:
    by_month = table.read().groupBy(local_month(ts_col).alias("month_start"))
    monthly_stats = by_month.agg(
        F.count("*").alias("row_count"),
        count_distinct("station_id").alias("station_count"),
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
        F.sum(rainfall_mm).alias("total_mm"),
    )
    return monthly_stats.select(lit(table.spec.name).alias("table_name"), "*")
