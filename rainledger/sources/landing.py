"""Append-only landing directories for raw input, readable as streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from rainledger import schemas
from rainledger.folders import Folder

# Stream options for processing a backlog in 1 GB micro-batches. File order is not guaranteed, so
# this is safe for sums and maxima, but not for first-write-wins jobs.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(1 << 30)}

# The date is stored in each record as well as in the partition path, because a stream that starts
# on an empty directory never discovers partition columns.
_LANDING_SCHEMA = schemas.extend_schema(schemas.FEED_PAGES, date=DateType())
_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Fail on malformed records instead of returning rows of nulls, and allow bodies of any length.
_READ_OPTIONS = {**_FORMAT_OPTIONS, "mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Landing:
    """Feed responses stored as JSON Lines with unmodified bodies, partitioned by date.

    A page may be written more than once; all downstream consumers deduplicate it.
    """

    folder: Folder

    def append(self, pages: DataFrame) -> None:
        """Append pages to the landing zone."""
        pages_with_date = pages.select(
            *schemas.FEED_PAGES.names, col("feed_date").alias("date")
        )
        writer = (
            pages_with_date.hint("rebalance", "date")
            .write.options(**_FORMAT_OPTIONS)
            .partitionBy("date")
        )
        writer.json(self.folder.path, mode="append")

    def read(self) -> DataFrame:
        """Read all landed pages. Filtering on ``feed_date`` enables partition pruning."""
        reader = self.folder.spark.read.schema(_LANDING_SCHEMA).options(**_READ_OPTIONS)
        return (
            reader.json(self.folder.path)
            .withColumn("feed_date", col("date"))
            .drop("date")
        )

    def stream(self, **options: str) -> DataFrame:
        """Read pages as a stream. ``options`` are passed to Spark's file source."""
        reader = self.folder.spark.readStream.schema(_LANDING_SCHEMA).options(
            **_READ_OPTIONS, **options
        )
        return reader.json(self.folder.make().path).drop("date")


@dataclass(frozen=True)
class ParquetInbox:
    """Landing directory for flat records stored as Parquet files."""

    folder: Folder
    schema: StructType

    def append(self, df: DataFrame) -> None:
        """Append rows to the inbox."""
        df.select(*self.schema.names).write.parquet(self.folder.path, mode="append")

    def stream(self, **options: str) -> DataFrame:
        """Read rows as a stream. ``options`` are passed to Spark's file source."""
        reader = self.folder.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.folder.make().path)
