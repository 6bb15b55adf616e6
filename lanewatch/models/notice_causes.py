"""Classify free-text notices by cause, and aggregate the delays observed for each cause.

A notice often combines several announcements, so each sentence is classified separately. The
notice's primary cause is the most frequent one among its sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_sort,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from lanewatch.functions.clock import MOUNTAIN_TIMEZONE
from lanewatch.functions.periods import local_hour_of_day, hour_start
from lanewatch.functions.text import empty_to_null, normalize_text, has_text
from lanewatch.jobs import job
from lanewatch.models.sentence_causes import (
    OTHER,
    SentenceClassifier,
    tokenize_sentences,
)
from lanewatch.operators.joins import join_lookup, broadcast_if_small
from lanewatch.operators.notices import NOTICE
from lanewatch.reports.series import max_valid_delay, is_passenger_standard, pull_hour
from lanewatch.runtime import checkpoint
from lanewatch.sources.tables import has_table, read_history, read_table

LABELLED_NOTICES = "labelled_notices"


def predict_causes(notices: DataFrame, classifier: SentenceClassifier) -> DataFrame:
    """Predict each distinct notice's ``causes`` in sentence order, or ``other`` if it has none."""
    exploded_sentences = posexplode_outer(tokenize_sentences("notice")).alias(
        "place", "sentence"
    )
    predictions = classifier.classify(
        notices.select("notice").distinct().select("notice", exploded_sentences)
    )
    indexed_cause = when(col("cause") != OTHER, struct("place", "cause"))
    causes = sort_array(collect_list(indexed_cause))["cause"]
    return predictions.groupBy("notice").agg(
        when(size(causes) > 0, causes).otherwise(array(lit(OTHER))).alias("causes")
    )


def _array_mode(values: Column) -> Column:
    """Return the most frequent value in an array, breaking ties by first occurrence."""
    candidates = array_distinct(values)
    counts = transform(
        candidates, lambda candidate: size(F.filter(values, lambda v: v == candidate))
    )
    return element_at(candidates, array_position(counts, array_max(counts)).cast("int"))


def _compute_exposure(history: DataFrame) -> DataFrame:
    """Count and sum hourly passenger delays per notice and crossing.

    ``excess`` sums their differences from the mean for the same crossing and clock hour without a
    notice, over the ``compared_hours`` that have such a baseline. Notices with no delay readings
    are kept.
    """
    normalized_notice = empty_to_null(
        regexp_replace(normalize_text(NOTICE), r"(?U)\s+", " ")
    )
    clock_hour = local_hour_of_day(hour_start("hour"), MOUNTAIN_TIMEZONE).alias(
        "clock_hour"
    )
    baseline_keys = ["port_number", "clock_hour"]
    delay_totals = checkpoint(
        history.filter(is_passenger_standard() | col(NOTICE).isNotNull())
        .withColumn(
            "delay_minutes", when(is_passenger_standard(), col("delay_minutes"))
        )
        .groupBy("port_number", pull_hour(), NOTICE)
        .agg(max_valid_delay())
        .groupBy("port_number", clock_hour, NOTICE)
        .agg(count("delay").alias("hours"), F.sum("delay").alias("total"))
    )
    baselines = (
        delay_totals.filter(~has_text(NOTICE))
        .groupBy(*baseline_keys)
        .agg(try_divide(F.sum("total"), F.sum("hours")).alias("baseline"))
    )
    return (
        join_lookup(delay_totals.filter(has_text(NOTICE)), baselines, baseline_keys)
        .groupBy(NOTICE, "port_number")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("total").alias("total"),
            F.sum(when(col("baseline").isNotNull(), col("hours"))).alias(
                "compared_hours"
            ),
            F.sum(col("total") - col("hours") * col("baseline")).alias("excess"),
        )
        .withColumn("notice", normalized_notice)
    )


def _delay_aggregates() -> list[Column]:
    return [
        count_distinct("port_number").alias("crossings"),
        F.sum("hours").alias("hours_seen"),
        try_divide(F.sum("total"), F.sum("hours")).alias("mean_delay"),
        try_divide(F.sum("excess"), F.sum("compared_hours")).alias("mean_excess_delay"),
    ]


def _compute_exposure_and_causes(
    history: DataFrame, labelled: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    exposure = checkpoint(_compute_exposure(history))
    causes = checkpoint(
        predict_causes(exposure, SentenceClassifier(exposure, labelled))
    )
    return exposure, broadcast_if_small(causes)


def classify_notices(
    history: DataFrame, labelled: DataFrame | None = None
) -> DataFrame:
    """Return causes and delay statistics for each distinct notice, ignoring case and spacing."""
    exposure, causes = _compute_exposure_and_causes(history, labelled)
    delay_stats = exposure.groupBy("notice").agg(*_delay_aggregates())
    return join_lookup(delay_stats, causes, ["notice"]).select(
        _array_mode(col("causes")).alias("cause"),
        array_join(array_sort(array_distinct("causes")), ",").alias("all_causes"),
        *delay_stats.columns,
    )


def aggregate_delays_by_cause(
    history: DataFrame, labelled: DataFrame | None = None
) -> DataFrame:
    """Aggregate delay statistics by cause. A notice with several causes counts towards each."""
    exposure, causes = _compute_exposure_and_causes(history, labelled)
    return (
        join_lookup(exposure, causes, ["notice"])
        .withColumn("cause", explode(array_distinct("causes")))
        .groupBy("cause")
        .agg(count_distinct("notice").alias("notices"), *_delay_aggregates())
    )


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame | None:
    table_exists = has_table(spark, data_dir, LABELLED_NOTICES)
    return read_table(spark, data_dir, LABELLED_NOTICES) if table_exists else None


@job
def notice_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each notice by cause, such as road works or weather, and report observed delays.

    The classifier also trains on the ``labelled_notices`` table if it exists.
    """
    return classify_notices(
        read_history(spark, data_dir), _read_labelled(spark, data_dir)
    )


@job
def delay_by_notice_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the excess delay over baseline for each notice cause."""
    return aggregate_delays_by_cause(
        read_history(spark, data_dir), _read_labelled(spark, data_dir)
    )
