"""Data quality checks on port records: invalid values, unknown ports and unmatched lane keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from lanewatch.functions.clock import parse_date
from lanewatch.functions.numbers import parse_non_negative_int
from lanewatch.functions.text import normalize_text, has_text, strip
from lanewatch.jobs import job
from lanewatch.operators.joins import join_lookup
from lanewatch.operators.lane_merge import LANE_KEY, lane_key
from lanewatch.operators.lookups import (
    PORT_KEY,
    attach_record_ports,
    filter_known_ports,
)
from lanewatch.operators.normalize import to_observations
from lanewatch.operators.reshape import with_pull_slots
from lanewatch.operators.similar_names import fuzzy_join_names
from lanewatch.runtime import checkpoint
from lanewatch.sources.tables import read_port_records, read_ports, read_table


def _invalid_value_conditions() -> dict[str, Column]:
    """Return a predicate for each type of invalid value that normalization converts to null."""

    def is_null(name: str) -> Column:
        return col(name).isNull()

    def is_unparseable(name: str) -> Column:
        return has_text(name) & parse_non_negative_int(name).isNull()

    return {
        "clock_unmatched": has_text("update_time") & is_null("time_zone"),
        "clock_invalid": ~is_null("time_zone") & is_null("time"),
        "zone_unknown": ~is_null("time") & is_null("time_mdt"),
        "date_invalid": parse_date("date").isNull(),
        "delay_unreadable": is_unparseable("delay_minutes"),
        "lanes_open_unreadable": is_unparseable("lanes_open"),
    }


def count_invalid_values(observations: DataFrame) -> DataFrame:
    """Count invalid rows per ``port_number`` and check in a single pass, omitting zero counts."""
    check_aggregates = [
        struct(
            lit(check_name).alias("problem"),
            count_if(col(check_name)).alias("bad_rows"),
            count("*").alias("all_rows"),
            F.min(when(col(check_name), col("snapshot_ts"))).alias("first_seen"),
            F.max(when(col(check_name), col("snapshot_ts"))).alias("last_seen"),
        )
        for check_name in _invalid_value_conditions()
    ]
    return (
        observations.withColumns(_invalid_value_conditions())
        .groupBy("port_number")
        .agg(array(*check_aggregates).alias("tallies"))
        .select("port_number", inline("tallies"))
        .filter(col("bad_rows") > 0)
    )


def suggest_ports(
    records: DataFrame, ports: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unknown port with the closest known port by edit distance on the same border."""
    unknown_ports = checkpoint(
        attach_record_ports(records, ports)
        .filter(col("port_id").isNull())
        .groupBy(*PORT_KEY)
        .agg(
            count("*").alias("records"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )
    join_keys = {"border": strip("border"), "name": normalize_text("port_name")}
    unknown_names = unknown_ports.withColumns(join_keys).select(*join_keys).distinct()
    known_names = (
        ports.withColumns(join_keys).groupBy(*join_keys).agg(F.min("id").alias("id"))
    )
    best_matches = (
        fuzzy_join_names(
            unknown_names, known_names, within="border", max_distance=max_distance
        )
        .groupBy(*join_keys)
        .agg(
            min_by("id", struct("distance", "id")).alias("suggested_port_id"),
            F.min("distance").alias("distance"),
        )
    )
    return join_lookup(unknown_ports, best_matches, join_keys)


def reconcile_lane_keys(observations: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return every lane key in the feed or the state table, with its row count in each."""

    def select_keys(df: DataFrame, in_feed: bool) -> DataFrame:
        resolved = df.filter(col("port_id").isNotNull())
        return resolved.withColumns(lane_key()).select(
            *LANE_KEY, lit(in_feed).alias("in_feed")
        )

    key_columns = ("crossing_name", "port_id", "lane_type", "lane_subtype")
    merge_key = concat_ws(
        "|", *(coalesce(col(c).cast("string"), lit("")) for c in key_columns)
    )
    presence = (
        when(col("state_rows") == 0, "feed_only")
        .when(col("feed_rows") == 0, "state_only")
        .otherwise("both")
    )
    return (
        select_keys(observations, True)
        .union(select_keys(lanes, False))
        .groupBy(*LANE_KEY)
        .agg(
            count_if(col("in_feed")).alias("feed_rows"),
            count_if(~col("in_feed")).alias("state_rows"),
        )
        .withColumns({"merge_key": merge_key, "presence": presence})
        .select(*LANE_KEY, "merge_key", "presence", "feed_rows", "state_rows")
    )


@job
def feed_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid values that normalization converts to null, per crossing and check."""
    return count_invalid_values(
        to_observations(with_pull_slots(read_port_records(spark, data_dir)))
    )


@job
def unknown_port_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed ports that are missing from the ports table, each with its closest match."""
    return suggest_ports(
        read_port_records(spark, data_dir), read_ports(spark, data_dir)
    )


@job
def lane_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lane key appears in the feed, the state table or both."""
    records = with_pull_slots(read_port_records(spark, data_dir))
    observations = to_observations(
        filter_known_ports(records, read_ports(spark, data_dir))
    )
    return reconcile_lane_keys(observations, read_table(spark, data_dir, "lanes"))
