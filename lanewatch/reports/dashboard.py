"""Dashboard aggregates: total delay and open lanes by date and Mountain Time hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lanewatch.functions.clock import parse_date, hour_of_day
from lanewatch.functions.numbers import whole_number
from lanewatch.jobs import job
from lanewatch.operators.normalize import to_observations
from lanewatch.operators.sequences import with_row_numbers
from lanewatch.schemas import LANE_SLOTS, STANDARD, LaneSlot, port_schema
from lanewatch.sinks.csv_export import read_current_extract
from lanewatch.sources.csv_files import (
    parse_extract_records,
    build_extract_rows,
    cast_to_dashboard_types,
)
from lanewatch.sources.feed import parse_pulls, port_records
from lanewatch.sources.tables import read_files, read_history, read_pulls

CATEGORIES = ("port_name", "crossing_name", "lane_type", "lane_subtype")
SUMMARY_KEY = (*CATEGORIES, "date", "hour_mdt")

FilterValue = str | Sequence[str] | None


@dataclass(frozen=True)
class Filters:
    """The dashboard's five filters, with the saved view as defaults.

    Each categorical filter accepts one value, several, or ``None`` for all, and matches exactly.
    ``port_numbers`` is an inclusive range that also keeps rows with a null port number.
    """

    port_name: FilterValue = "Valdorra"
    crossing_name: FilterValue = "Grey Heron Bridge"
    lane_type: FilterValue = "passenger"
    lane_subtype: FilterValue = STANDARD
    port_numbers: Sequence[int] = (10401, 535504)

    def _chosen(self) -> dict[str, list[str]]:
        selections = ((name, getattr(self, name)) for name in CATEGORIES)
        return {
            name: [selection] if isinstance(selection, str) else list(selection)
            for name, selection in selections
            if selection is not None
        }

    def condition(self) -> Column:
        """Build the filter predicate for rows with an integer ``port_number``."""
        predicate = coalesce(col("port_number").between(*self.port_numbers), lit(True))
        for name, values in self._chosen().items():
            predicate &= col(name).isin(values)
        return predicate

    def admits(self, slot: LaneSlot) -> bool:
        """Return whether the slot matches the lane type and subtype filters."""
        labels = {name: getattr(slot, name) for name in ("lane_type", "lane_subtype")}
        return all(
            label in self._chosen().get(name, [label]) for name, label in labels.items()
        )


SAVED_VIEW = Filters()
ALL_LANES = Filters(**dict.fromkeys(CATEGORIES))


def cast_count_columns(observations: DataFrame) -> DataFrame:
    """Cast the three columns that the dashboard treats as integers."""
    int_columns = ("port_number", "delay_minutes", "lanes_open")
    return observations.withColumns({name: whole_number(name) for name in int_columns})


def measure_aggregates() -> list[Column]:
    """Return sum expressions for delay and open lanes over :func:`cast_count_columns` output.

    Repeated readings are not deduplicated.
    """
    return [
        F.sum(name).alias(f"total_{name}") for name in ("delay_minutes", "lanes_open")
    ]


def _apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    return df.filter(filters.condition()).withColumn(
        "hour_mdt", hour_of_day("time_mdt")
    )


def compute_hourly_totals(df: DataFrame, filters: Filters) -> DataFrame:
    """Sum the measures by the ``date`` string and ``hour_mdt``.

    The date does not roll over with the hour.
    """
    return (
        _apply_filters(df, filters)
        .groupBy("date", "hour_mdt")
        .agg(*measure_aggregates())
    )


def hourly_summary(observations: DataFrame, filters: Filters = ALL_LANES) -> DataFrame:
    """Compute hourly totals for every combination of port, crossing and lane."""
    return (
        _apply_filters(cast_count_columns(observations), filters)
        .groupBy(*SUMMARY_KEY)
        .agg(count("*").alias("observations"), *measure_aggregates())
    )


def sort_for_chart(totals: DataFrame) -> DataFrame:
    """Sort and number :func:`compute_hourly_totals` output by calendar date and hour.

    Unparseable dates and hours sort last.
    """
    sort_keys = [parse_date("date"), col("date"), col("hour_mdt")]
    numbered = with_row_numbers(
        totals, [key.asc_nulls_last() for key in sort_keys], "position"
    )
    return numbered.select(col("position").cast("int"), *totals.columns).orderBy(
        "position"
    )


def compute_average_totals(totals: DataFrame) -> DataFrame:
    """Average the hourly delay totals per date, with a grand total row averaging all hours."""
    # A rollup returns no rows for empty input, so seed the grand total with a null row.
    seed_row = totals.sparkSession.range(0, 1, 1, 1).select(
        lit(True).alias("is_grand_total")
    )
    return (
        totals.withColumn("is_grand_total", explode(array(lit(False), lit(True))))
        .unionByName(seed_row, allowMissingColumns=True)
        .groupBy(
            "is_grand_total", when(~col("is_grand_total"), col("date")).alias("date")
        )
        .agg(
            count("total_delay_minutes").alias("hours_counted"),
            avg("total_delay_minutes").alias("avg_delay_total"),
        )
    )


def get_filter_options(df: DataFrame, filters: Filters) -> DataFrame:
    """Return each filter's distinct options. Only crossings are restricted by the other filters."""
    conditions = {
        "lane_type": lit(True),
        "port_name": lit(True),
        "crossing_name": replace(filters, crossing_name=None).condition(),
    }
    options = [
        when(
            condition, struct(lit(name).alias("filter_name"), col(name).alias("choice"))
        )
        for name, condition in conditions.items()
    ]
    return df.select(inline(array(*options))).dropna(subset=["filter_name"]).distinct()


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract published at ``data_dir``, falling back to its ``report_files``."""
    if (published := read_current_extract(spark, data_dir)) is not None:
        return cast_to_dashboard_types(published)
    return build_extract_rows(
        parse_extract_records(read_files(spark, data_dir, "report_files"))
    )


@job
def hourly_delay_report(
    spark: SparkSession, data_dir: str, filters: Filters = SAVED_VIEW
) -> DataFrame:
    """Sum the CSV extract's delay and open lanes by date and Mountain Time hour, in chart order."""
    return sort_for_chart(
        compute_hourly_totals(_read_extract(spark, data_dir), filters)
    )


@job
def feed_to_hourly_report(
    spark: SparkSession, data_dir: str, filters: Filters = SAVED_VIEW
) -> DataFrame:
    """Compute the dashboard totals directly from the XML feed, without intermediate tables.

    The XML schema is pruned so that only the selected lane slots' leaf fields are extracted.
    """
    slots = [slot for slot in LANE_SLOTS if filters.admits(slot)] or LANE_SLOTS[:1]
    schema = port_schema(
        slots, context=("port_number", "port_name", "crossing_name", "date")
    )
    observations = to_observations(
        port_records(parse_pulls(read_pulls(spark, data_dir), schema))
    )
    return compute_hourly_totals(cast_count_columns(observations), filters)


@job
def hourly_delay_all_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's hourly totals from history for every port, crossing and lane."""
    return hourly_summary(read_history(spark, data_dir))


@job
def average_delay_totals(
    spark: SparkSession, data_dir: str, filters: Filters = SAVED_VIEW
) -> DataFrame:
    """Average the dashboard's hourly delay totals, per date and overall."""
    return compute_average_totals(
        compute_hourly_totals(_read_extract(spark, data_dir), filters)
    )


@job
def report_filter_choices(
    spark: SparkSession, data_dir: str, filters: Filters = SAVED_VIEW
) -> DataFrame:
    """List the options for the dashboard's lane type, port and crossing filters."""
    return get_filter_options(_read_extract(spark, data_dir), filters)
