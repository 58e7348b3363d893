"""Queries over run requests, feed fetches and response pages."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analytics import feed_health
from rainledger.operators import attempts, pages, pagination, requests
from rainledger.plans import extract, quarantine
from rainledger.queries.scenario import create_snapshot_store
from rainledger.sources.dataset import Dataset
from rainledger.sources.landing import Landing
from rainledger.sources.store import FETCH_FAILURES
from rainledger.workspace import new_temp_folder


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each backfill request into one fetch per day, quarantining unparseable requests."""
    run_requests = Dataset(spark, data_dir).run_requests
    quarantine.quarantine_requests(create_snapshot_store(spark, data_dir), run_requests)
    return requests.build_date_spine(run_requests)


def daily_run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business date, alert month and baseline refresh flag for each daily trigger."""
    return requests.build_daily_run_calendar(Dataset(spark, data_dir).run_requests)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fully fetched, failed and unattempted days of each request."""
    dataset = Dataset(spark, data_dir)
    return feed_health.request_coverage(dataset.run_requests, dataset.feed_pages)


def feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every recorded feed and date with retries, land successful pulls and report each result."""
    landing = Landing(new_temp_folder(spark, "landing"))
    return extract.extract_recorded(Dataset(spark, data_dir).feed_pages, landing).drop(
        "outcome"
    )


def fetch_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each failed fetch attempt per feed and date, with its URL, failure reason and response."""
    dataset = Dataset(spark, data_dir)
    failure_log = create_snapshot_store(spark, data_dir).table(FETCH_FAILURES)
    outcomes = attempts.summarize_pulls(dataset.feed_pages)
    endpoints = requests.get_latest_endpoints(dataset.run_requests)
    failure_log.insert_new(
        attempts.fetch_failures(outcomes, dataset.feed_pages, endpoints)
    )
    return failure_log.read()


def feed_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each pull's pagination tokens and report the pages reached and the outcome."""
    return pagination.traverse_token_chains(Dataset(spark, data_dir).feed_pages)


def landed_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pages as JSON, read them back and flatten the valid pages into raw readings."""
    landing = Landing(new_temp_folder(spark, "landing"))
    landing.append(Dataset(spark, data_dir).feed_pages)
    readings = pages.flatten_readings(
        pages.get_valid_pages(pages.deduplicate_raw_pages(landing.read()))
    )
    return readings.drop("feed_id", "feed_date", "pull_id")


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed or unparseable responses and return them with the rejection reason."""
    responses = Dataset(spark, data_dir).feed_pages
    quarantined = quarantine.quarantine_pages(
        create_snapshot_store(spark, data_dir), responses
    )
    return quarantined.select("page_id", "pull_id", "feed_id", "feed_date", "reason")


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, station count and timestamp range of each valid page."""
    stats = pages.compute_page_stats(Dataset(spark, data_dir).feed_pages)
    return stats.drop("feed_id", "feed_date", "pull_id")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields observed in each feed, with their first and last seen dates."""
    return feed_health.profile_json_fields(Dataset(spark, data_dir).feed_pages)


def refetch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings added, removed or updated between each feed's first and last fetch of a date."""
    return feed_health.refetch_revisions(Dataset(spark, data_dir).feed_pages)


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feed's pulls can be loaded, with rejection counts by reason."""
    return feed_health.feed_reliability(Dataset(spark, data_dir).feed_pages)
