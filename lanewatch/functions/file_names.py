"""File names of feed pulls, which encode the UTC pull time: ``rss-2025-03-09_08-09-16.xml``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate, try_to_timestamp, unix_seconds

from lanewatch.functions.clock import format_time
from lanewatch.functions.periods import utc_date
from lanewatch.functions.text import regexp_extract_or_null


def format_pull_file_name(timestamp: Column | str) -> Column:
    """Build the file name for a pull made at ``timestamp``."""
    date_text = utc_date(timestamp).cast("string")
    time_text = translate(format_time(unix_seconds(timestamp)), ":", "-")
    return concat(lit("rss-"), date_text, lit("_"), time_text, lit(".xml"))


def parse_pull_timestamp(file_name: Column | str) -> Column:
    """Parse the timestamp from a name ending in :func:`format_pull_file_name` format, else null."""
    timestamp_text = regexp_extract_or_null(
        file_name, r"rss-(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.xml\z"
    )
    return try_to_timestamp(
        concat(timestamp_text, lit("Z")), lit("yyyy-MM-dd_HH-mm-ssX")
    )
