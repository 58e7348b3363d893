"""Read-only access to a directory of input tables, each stored at ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainledger import schemas


@dataclass(frozen=True)
class Dataset:
    """Reader for the four raw input tables and a snapshot of the three stored tables."""

    spark: SparkSession
    path: str

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table from a single Parquet file or a directory of files."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, schema: StructType, **options: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).options(**options)
        # The file source accepts globs but not single-file paths, so wrap the name in a glob.
        return reader.parquet(f"{self.path}/{{{name}}}.parquet")

    @property
    def feed_pages(self) -> DataFrame:
        """Raw feed pages, one row per response."""
        return self.read("feed_pages", schemas.FEED_PAGES)

    @property
    def incoming_readings(self) -> DataFrame:
        """Batches of flat readings staged for ingestion."""
        return self.read("incoming_readings", schemas.INCOMING_READINGS)

    @property
    def incoming_stations(self) -> DataFrame:
        """Batches of flat station records staged for ingestion."""
        return self.read("incoming_stations", schemas.INCOMING_STATIONS)

    @property
    def run_requests(self) -> DataFrame:
        """Requests for daily runs and backfills."""
        return self.read("run_requests", schemas.RUN_REQUESTS)

    @property
    def readings(self) -> DataFrame:
        """The stored readings."""
        return self.read("gauge_readings", schemas.GAUGE_READINGS)

    @property
    def hourly(self) -> DataFrame:
        """The stored hourly totals."""
        return self.read("hourly_totals", schemas.HOURLY_TOTALS)

    @property
    def stations(self) -> DataFrame:
        """The stored stations."""
        return self.read("stations", schemas.STATIONS)
