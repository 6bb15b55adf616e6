"""Tests for model output rows, holdout accuracy and data leakage."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from lanewatch.functions.periods import epoch_hour
from lanewatch.models import (
    extra_lane,
    forecast,
    imputation,
    notice_causes,
    outlook,
    profiles,
    risk,
)
from lanewatch.models.features import LinearScore
from lanewatch.models.sentence_causes import (
    SEED_WORDS,
    SentenceClassifier,
    tokenize_sentences,
)
from lanewatch.quality.readings import READING_KEY, approx_distinct_readings
from lanewatch.reports.distributions import approx_delay_quantiles
from lanewatch.schemas import HISTORY, LANE_KEY_COLUMNS
from lanewatch.sources.tables import read_history, read_table
from tests.support import by_hand
from tests.support.by_hand import hours, history_lane_key
from tests.support.rows import (
    assert_same_rows,
    make_df,
    to_dicts,
    read_parquet_rows,
    parse_utc,
)

START = parse_utc("2024-10-01 06:00:00")


@pytest.fixture(scope="module")
def history(spark, samples):
    """A history sample large enough to measure model accuracy."""
    return read_history(spark, str(samples / "sf0.01"))


def collect_by_hour(result, column):
    rows = to_dicts(result)
    values = {(history_lane_key(row), row["hour_start"]): row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def mean_absolute_error(predicted, actual):
    return np.abs(predicted - actual).mean()


def perturb_delays(history_df, condition):
    """Replace numeric delays with an outlier value in rows matching ``condition``."""
    delay = col("delay_minutes")
    should_perturb = condition & delay.rlike(r"^\s*\d+(\.0)?\s*$")
    return history_df.withColumn(
        "delay_minutes", when(should_perturb, "777").otherwise(delay)
    )


def make_reading(port_number, hour, delay, **overrides):
    lane = dict(zip(LANE_KEY_COLUMNS, (port_number, "passenger", "standard")))
    return (
        lane
        | {"snapshot_ts": START + hours(hour), "delay_minutes": str(delay)}
        | overrides
    )


def test_models_score_exactly_the_expected_hours(spark, tables):
    rows = read_parquet_rows(tables, "lane_history")
    delays = by_hand.compute_hourly_delays(rows)
    test_start = max(map(by_hand.hour_of, rows)) - hours(71)
    test_delays = {key: delay for key, delay in delays.items() if key[1] >= test_start}

    predicted = forecast.delay_forecast(spark, tables).toArrow()
    baseline = {
        (lane, hour): delays.get((lane, hour - hours(3))) for lane, hour in test_delays
    }
    baseline = {key: delay for key, delay in baseline.items() if delay is not None}
    assert collect_by_hour(predicted, "baseline_delay") == baseline
    assert collect_by_hour(predicted, "actual_delay") == {
        key: delays[key] for key in baseline
    }
    assert all(
        0 <= delay < math.inf
        for delay in collect_by_hour(predicted, "predicted_delay").values()
    )

    scored = risk.long_wait_risk(spark, tables).toArrow()
    assert collect_by_hour(scored, "long_wait") == {
        key: delay >= 30 for key, delay in test_delays.items()
    }
    assert all(
        0 <= prob <= 1 for prob in collect_by_hour(scored, "probability").values()
    )

    estimated = imputation.pending_delay_estimate(spark, tables).toArrow()
    pending_rows = (
        row for row in rows if row["operational_status"] == "Update Pending"
    )
    pending_keys = {
        (history_lane_key(r), by_hand.hour_of(r))
        for r in pending_rows
        if r["port_number"] is not None
    }
    kinds = dict.fromkeys(pending_keys - set(delays), "pending")
    kinds |= {key: "holdout" for key in delays if key[1].timestamp() // 3600 % 11 == 0}
    assert collect_by_hour(estimated, "kind") == kinds
    assert collect_by_hour(estimated, "actual_delay") == {
        key: delays.get(key) for key in kinds
    }
    assert all(
        0 <= delay < math.inf
        for delay in collect_by_hour(estimated, "estimated_delay").values()
    )


def test_refit_learns_weights_from_thirty_rows(spark):
    df = spark.range(30).select((col("id") / 10).alias("x"))
    initial_model = LinearScore({"x": 1.0})
    fitted_model = initial_model.refit(
        LinearRegression(regParam=1e-6), df, 7 - 3 * col("x")
    )
    assert (fitted_model.weights["x"], fitted_model.intercept) == pytest.approx(
        (-3, 7), abs=1e-3
    )
    assert (
        initial_model.refit(LogisticRegression(regParam=0.1), df, col("x") < 1).weights[
            "x"
        ]
        < 0
    )
    assert initial_model.refit(LinearRegression(), df, lit(2)) == initial_model
    with pytest.warns(RuntimeWarning, match="not converged"):
        initial_model.refit(LogisticRegression(maxIter=1), df, col("x") < 1)


def test_forecast_trains_on_short_history(spark):
    rows = [make_reading("1", hour, 60 if hour // 3 % 2 else 10) for hour in range(45)]
    result = forecast.backtest(make_df(spark, rows, HISTORY), test_hours=12).toPandas()
    assert (
        len(result) == 12
        and mean_absolute_error(result.predicted_delay, result.actual_delay) < 1
    )


def test_forecast_beats_persistence_baseline_without_lookahead(history):
    result = forecast.backtest(history)
    pdf = result.toPandas()
    assert len(pdf) > 2000
    mae = mean_absolute_error(pdf.predicted_delay, pdf.actual_delay)
    assert mae < 0.75 * mean_absolute_error(pdf.baseline_delay, pdf.actual_delay)

    target_hour = result.agg(epoch_hour(F.max("hour_start"))).first()[0] - 30
    perturbed_result = forecast.backtest(
        perturb_delays(history, epoch_hour("snapshot_ts") > target_hour - 3)
    )
    up_to_target = epoch_hour("hour_start") <= target_hour
    assert_same_rows(
        *(
            df.where(up_to_target).drop("actual_delay")
            for df in (perturbed_result, result)
        )
    )


def test_risk_meets_auc_and_brier_thresholds_without_leakage(history):
    result = risk.score_risk(history)
    pdf = result.toPandas()
    n_pos = pdf.long_wait.sum()
    n_neg = (~pdf.long_wait).sum()
    auc = (pdf.probability.rank()[pdf.long_wait].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc > 0.85
    assert ((pdf.probability - pdf.long_wait) ** 2).mean() < 0.8 * pdf.long_wait.var()

    in_test_period = (
        epoch_hour("snapshot_ts")
        >= result.agg(epoch_hour(F.min("hour_start"))).first()[0]
    )
    perturbed_probs = collect_by_hour(
        risk.score_risk(perturb_delays(history, in_test_period)), "probability"
    )
    assert perturbed_probs == pytest.approx(
        collect_by_hour(result, "probability"), abs=1e-6
    )


def test_imputation_beats_lane_mean_without_holdout_leakage(history):
    result = imputation.estimate_pending(history)
    train_delays = defaultdict(list)
    for (lane, hour), delay in by_hand.compute_hourly_delays(to_dicts(history)).items():
        if hour.timestamp() // 3600 % 11:
            train_delays[lane].append(delay)
    pdf = pd.DataFrame(
        row | {"lane_mean": fmean(train_delays[history_lane_key(row)])}
        for row in to_dicts(result.where("kind = 'holdout'"))
        if history_lane_key(row) in train_delays
    )
    mae = mean_absolute_error(pdf.estimated_delay, pdf.actual_delay)
    assert mae < 0.5 * mean_absolute_error(pdf.lane_mean, pdf.actual_delay)

    perturbed_result = imputation.estimate_pending(
        perturb_delays(history, epoch_hour("snapshot_ts") % 11 == 0)
    )
    assert_same_rows(perturbed_result.drop("actual_delay"), result.drop("actual_delay"))


def test_outlook_matches_transition_matrix_powers(spark, tables):
    state_ids = {"delay": 0, "no delay": 0, "Lanes Closed": 1, "Update Pending": 2}
    states_by_lane, expected = defaultdict(dict), []
    for row in read_parquet_rows(tables, "lane_history"):
        if row["port_number"] is not None and row["operational_status"] in state_ids:
            states = states_by_lane[history_lane_key(row)]
            hour = by_hand.hour_of(row)
            states[hour] = min(
                state_ids[row["operational_status"]], states.get(hour, 2)
            )
    for lane, states in states_by_lane.items():
        transitions = np.zeros((3, 3))
        for hour, state in states.items():
            if hour + hours(1) in states:
                transitions[state, states[hour + hours(1)]] += 1
        transitions += np.diag(transitions.sum(axis=1) == 0)
        transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
        last_hour = max(states)
        for horizon in range(1, 13):
            probs = np.linalg.matrix_power(transition_probs, horizon)[
                states[last_hour]
            ].tolist()
            row = dict(zip(LANE_KEY_COLUMNS, lane)) | {
                "hours_ahead": horizon,
                "last_hour": last_hour,
            }
            expected.append(row | dict(zip(("p_open", "p_closed", "p_pending"), probs)))
    assert_same_rows(outlook.lane_status_outlook(spark, tables), expected)


def test_clusters_are_compact_with_correct_centroid_distances(history):
    delays_by_port = defaultdict(lambda: defaultdict(list))
    for row in to_dicts(
        history.where("lane_type = 'passenger' AND lane_subtype = 'standard'")
    ):
        delay = by_hand.parse_integer(row["delay_minutes"])
        time = by_hand.parse_time(row["time"])
        if row["port_number"] is not None and time and delay is not None and delay >= 0:
            delays_by_port[row["port_number"]][time.hour].append(delay)
    means = {
        port: np.array([fmean(hourly_delays.get(hour, [0])) for hour in range(24)])
        for port, hourly_delays in delays_by_port.items()
        if len(hourly_delays) >= 12 and any(map(any, hourly_delays.values()))
    }

    pdf = profiles.cluster_profiles(history).toPandas()
    assert sorted(pdf.port_number) == sorted(means)
    assert np.allclose(pdf.peak_delay, [means[port].max() for port in pdf.port_number])
    normalized = np.array([means[port] / means[port].max() for port in pdf.port_number])
    centroids = np.array(
        [normalized[pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((normalized[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(pdf.distance, distances[pdf.index, pdf.cluster_id])
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert (
        pdf.distance.sum() < 0.75 * ((normalized - normalized.mean(axis=0)) ** 2).sum()
    )


def test_fewer_profiles_than_clusters(spark):
    rows = [
        make_reading(port, hour, 5, time=f"{hour:02d}:00:00")
        for port in "AB"
        for hour in range(12)
    ]
    result = profiles.cluster_profiles(make_df(spark, rows, HISTORY))
    assert sorted(result.collect()) == [("A", 12, 5.0, 0, 0.0), ("B", 12, 5.0, 0, 0.0)]


@pytest.mark.parametrize(
    "subtype, usual_wait", [("standard", 60), ("ready_lanes", 2000)]
)
def test_extra_lane_effect_is_recovered_despite_demand_confounding(
    spark, subtype, usual_wait
):
    rng, rows, elasticity = random.Random(1), [], -0.5
    for crossing in "ABCDEF":
        for hour in range(24 * 20):
            demand = (2 + math.sin(hour * math.pi / 12)) * rng.lognormvariate(0, 0.6)
            for lane_type in ("commercial", "passenger", "pedestrian"):
                lanes_open, lane = 2, {"lane_type": lane_type}
                if lane_type == "passenger":
                    lanes_open = max(
                        1, round(3 * demand**0.5 * rng.lognormvariate(0, 0.25))
                    )
                    lane["lane_subtype"] = subtype
                delay = (
                    usual_wait
                    * demand
                    * lanes_open**elasticity
                    * rng.lognormvariate(0, 0.05)
                    - 5
                )
                lane["lanes_open"] = str(lanes_open)
                rows.append(make_reading(crossing, hour, max(0, round(delay)), **lane))
    passenger_pdf = pd.DataFrame(rows).query(
        "lane_type == 'passenger' and delay_minutes != '999'"
    )
    assert (
        passenger_pdf.lanes_open.astype(int).corr(
            passenger_pdf.delay_minutes.astype(int)
        )
        > 0.3
    )

    rows += [row | {"lanes_open": "999"} for row in rows[::50]]
    result = extra_lane.estimate_extra_lane_savings(
        make_df(spark, rows, HISTORY)
    ).toPandas()
    varying = result[result.lane_type == "passenger"]
    fixed = result[result.lane_type != "passenger"]
    assert len(varying) == 6 * 4 and varying.hours_seen.sum() == len(passenger_pdf)
    assert np.allclose(varying.elasticity, elasticity, atol=0.1)
    assert (varying.minutes_saved > 2 * varying.standard_error).all()
    assert (varying.lane_weight > varying.own_weight).all()
    assert fixed.minutes_saved.isna().all()


def test_notice_classification_returns_cause_and_excess_delay(spark):
    # Synthetic notices mapped to their expected causes.
    causes = {
        "Lane 2 is being REPAVED.": "road_works",
        "Réfection de la chaussée": "road_works",
        "Cierre por inundación.": "weather",
        "The X-ray unit is under repair.": "equipment",
        "Parade at noon. Fog until nine. Snow later!": "weather",
        "Fairly nice service at the office.": "other",
        "🚧 123": "other",
    }
    rows = [
        make_reading("1", 24 * day, 10, construction_notice=" ") for day in range(3)
    ]
    rows += [
        make_reading("1", 24 * (3 + n), 25, construction_notice=t)
        for n, t in enumerate(causes)
    ]
    rows.append(
        make_reading("2", 0, 5, construction_notice="lane 2  is being repaved.\n")
    )
    rows.append(make_reading(None, 0, "N/A", construction_notice="Few officers"))
    history_df = make_df(spark, rows, HISTORY)

    classified = {
        row.notice: row for row in notice_causes.classify_notices(history_df).collect()
    }
    expected = {text.lower(): cause for text, cause in causes.items()}
    expected["few officers"] = "staffing"
    assert {notice: row.cause for notice, row in classified.items()} == expected
    repaved = classified["lane 2 is being repaved."]
    assert (repaved.crossings, repaved.mean_delay, repaved.mean_excess_delay) == (
        2,
        15,
        15,
    )

    cause_counts = {
        row.cause: row.notices
        for row in notice_causes.aggregate_delays_by_cause(history_df).collect()
    }
    assert cause_counts == Counter([*expected.values(), "event"])


def test_cause_classifier_generalizes_to_unseen_sentences(spark, samples, history):
    labelled_df = read_table(spark, str(samples / "sf0.01"), "labelled_notices")
    labelled_df = labelled_df.withColumn("sentences", tokenize_sentences("notice"))
    is_holdout = xxhash64("sentences") % 3 == 0
    notices_df = history.select(col("construction_notice").alias("notice")).distinct()
    classifier = SentenceClassifier(notices_df, labelled_df.where(~is_holdout))

    train_df = notices_df.union(labelled_df.where(~is_holdout).select("notice"))
    train_sentences = {
        row[0]
        for row in train_df.select(explode(tokenize_sentences("notice"))).collect()
    }
    expected = {
        row.notice: set(row.causes) & set(SEED_WORDS)
        for row in labelled_df.where(is_holdout).dropna().collect()
        if row.sentences and train_sentences.isdisjoint(row.sentences)
    }
    predicted = dict(
        notice_causes.predict_causes(
            labelled_df.where(is_holdout), classifier
        ).collect()
    )
    assert len(expected) > 200
    assert (
        fmean(
            set(predicted[notice]) - {"other"} == expected[notice]
            for notice in expected
        )
        > 0.85
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables):
    groups = defaultdict(list)
    for row in read_parquet_rows(tables, "lane_history"):
        delay = by_hand.parse_integer(row["delay_minutes"])
        if delay is not None and delay >= 0:
            key = (
                by_hand.strip(row["port_name"]),
                by_hand.strip(row["border"]),
                row["lane_type"],
            )
            groups[key].append(delay)
    result = approx_delay_quantiles(spark, tables).collect()
    assert {row[:3]: row.readings for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        delays = np.array(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert estimate in delays
            assert (delays < estimate).sum() <= (quantile + 0.005) * len(delays) + 1
            assert (delays <= estimate).sum() >= (quantile - 0.005) * len(delays) - 1


def test_approx_distinct_readings_are_within_five_percent(spark, tables):
    groups = defaultdict(list)
    for row in read_parquet_rows(tables, "lane_history"):
        if row["port_number"] is not None and by_hand.strip(row["update_time"]):
            for day in (row["snapshot_ts"].date(), None):
                groups[row["lane_type"], day].append(tuple(map(row.get, READING_KEY)))
    result = approx_distinct_readings(spark, tables).collect()
    assert {row[:2]: row.observations for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        assert row.distinct_readings == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )
