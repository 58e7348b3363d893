"""Templates and formatting for alert messages."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, replace

# Recipients and their mail filters depend on these exact subject, heading and field templates.
SUBJECT = "🚨 Rainfall Alert: Station(s) Exceeding Monthly Average in %s"
HEADING = "The following station(s) exceeded the monthly average rainfall in %s:"
FIELDS = {
    "station_id": "Station ID: %s",
    "location": "Location: %s",
    "total_value": "Cumulative Rainfall: %smm",
    "avg_value": "Historical Monthly Avg: %smm",
}

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def _format_fields(alert: Column, separator: str, ending: str) -> Column:
    values = (alert[name].cast("string") for name in FIELDS)
    return format_string(separator.join(FIELDS.values()) + ending, *values)


def text_block(alert: Column) -> Column:
    """Format an alert struct with one line per field."""
    return _format_fields(alert, separator="\n", ending="\n")


def log_line(alert: Column) -> Column:
    """Format an alert struct as a single log line."""
    return _format_fields(alert, separator="; ", ending=";")


def subject(month_label: Column) -> Column:
    """Format the message subject for a month."""
    return format_string(SUBJECT, month_label)


def format_heading(month_label: Column) -> Column:
    """Format the message heading for a month."""
    return format_string(HEADING, month_label)


def as_html(text: Column, escape: bool = False) -> Column:
    """Convert newlines to HTML line breaks. Set ``escape`` if station names are untrusted."""
    replacements = {**(_HTML_ENTITIES if escape else {}), "\n": "<br>"}
    for plain, html in replacements.items():
        text = replace(text, lit(plain), lit(html))
    return text
