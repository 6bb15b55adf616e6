"""Border wait times on Spark: load the feed, keep history and state, report and predict delays."""

__version__ = "0.1.0"
