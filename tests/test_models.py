"""Test the solvers against brute-force results on edge-case data, and the trained models on holdout days."""

import itertools
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringledger.plans.models.agent_outliers import rank_agent_days, unusual_agent_days
from ringledger.plans.models.forecast import forecast_volume, hourly_volume_forecast
from ringledger.plans.models.handle_time import (
    call_duration_model,
    compare_agent_handle_time,
    predict_durations,
)
from ringledger.plans.models.outcomes import (
    infer_outcome_types,
    label_dials,
    missing_disposition_model,
    outbound_success_model,
    predict_success,
)
from ringledger.plans.models.progress import ConvergenceMonitor
from ringledger.plans.models.redial import (
    eventual_success_by_disposition,
    compute_success_probabilities,
)
from ringledger.plans.models.segments import caller_segments, segment_callers
from ringledger.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

FIRST_SCORED_DAY = date(2024, 1, 22)
HOLDOUT_PREDICATE = "callstartdate >= '2024-01-22'"
SUCCESS_PREDICATE = (
    "ifnull(dispoid IN (SELECT id FROM dispositions WHERE type = 'SUCCESS'), false)"
)


@pytest.mark.parametrize("direct_limit", [0, 100])
def test_agent_handle_time_matches_ridge_regression(spark, awkward_dir, direct_limit):
    query = """SELECT agentid, campid, ln(callduration) FROM calls
                   WHERE agentid IS NOT NULL AND campid IS NOT NULL AND callduration BETWEEN 1 AND 14400"""
    agents, campaigns, y = map(np.array, zip(*run_sql(awkward_dir, query)))
    y -= y.mean()
    design = np.hstack(
        [ids[:, None] == np.unique(ids) for ids in (agents, campaigns)]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ y
    )
    expected = [
        (
            int(agent),
            int((agents == agent).sum()),
            np.exp(y[agents == agent].mean()),
            np.exp(effect),
        )
        for agent, effect in zip(np.unique(agents), effects)
    ]
    assert_same_rows(
        collect_rows(
            compare_agent_handle_time(
                read_table(spark, awkward_dir, "calls"), direct_limit
            )
        ),
        expected,
    )


def test_success_probabilities_match_least_fixed_point(any_session, awkward_dir):
    query = f"""SELECT *, {SUCCESS_PREDICATE} FROM (
        SELECT campid, phonenumber, callstartdate, min(dispoid) AS dispoid FROM calls
        WHERE campid IS NOT NULL AND dispoid IS NOT NULL AND callstartdate IS NOT NULL AND phonenumber <> ''
        GROUP BY ALL) ORDER BY ALL"""
    calls = run_sql(awkward_dir, query)
    successors = defaultdict(list)
    success_states = {(call[0], call[3]) for call in calls if call[4]}
    for call, next_call in itertools.pairwise([*calls, ()]):
        successors[call[0], call[3]].append(
            (call[0], next_call[3]) if next_call[:2] == call[:2] else None
        )
    probs = {}
    for _ in range(500):
        probs = {
            state: (
                1.0
                if state in success_states
                else sum(probs.get(s, 0) for s in next_states) / len(next_states)
            )
            for state, next_states in successors.items()
        }
    expected = [
        (*state, len(next_states), probs[state])
        for state, next_states in successors.items()
    ]
    assert_same_rows(
        collect_rows(eventual_success_by_disposition(any_session, awkward_dir)),
        expected,
    )


@pytest.mark.parametrize("direct_limit", [0, 100])
def test_success_probabilities_with_self_loop_and_dead_end(spark, direct_limit):
    outcomes_by_phone = {"a": [2, 2, 2, 3, 1], "b": [2, 4, 4], "c": [3]}
    calls = [
        {
            "campid": 7,
            "phonenumber": phone,
            "dispoid": outcome,
            "callstartdate": datetime(2024, 1, 1 + step),
        }
        for phone, outcomes in outcomes_by_phone.items()
        for step, outcome in enumerate(outcomes)
    ]
    tables = create_df(spark, "calls", calls), create_df(
        spark, "dispositions", [(1, "SUCCESS", "Paid")]
    )
    probs = sorted(collect_rows(compute_success_probabilities(*tables, direct_limit)))
    assert probs == [(7, 1, 1, 1.0), (7, 2, 4, 0.25), (7, 3, 2, 0.5), (7, 4, 2, 0.0)]


def test_success_model_beats_base_rate(spark, sample_dir):
    scored = outbound_success_model(spark, sample_dir).toPandas()
    [(base_rate,)] = run_sql(
        sample_dir,
        f"""SELECT avg({SUCCESS_PREDICATE}::INT) FROM calls
            WHERE calltype = 'OUT' AND NOT {HOLDOUT_PREDICATE} AND dispoid IN (SELECT id FROM dispositions)""",
    )
    labels = scored.succeeded.to_numpy()
    probs = scored.probability.to_numpy()
    assert (probs[labels][:, None] > probs[~labels]).mean() > 0.62
    assert (
        np.log(np.where(labels, probs, 1 - probs)).mean()
        > np.log(np.where(labels, base_rate, 1 - base_rate)).mean()
    )


def test_saved_success_model_scores_every_dial_without_leakage(
    spark, awkward_dir, tmp_path
):
    scored = collect_rows(
        outbound_success_model(spark, awkward_dir, model_path=str(tmp_path / "model"))
    )
    query = f"""SELECT uniqueid, phonenumber, campid, callstartdate, {SUCCESS_PREDICATE} FROM calls
                    WHERE calltype = 'OUT' AND {HOLDOUT_PREDICATE} AND dispoid IN (SELECT id FROM dispositions)"""
    assert_same_rows([row[:-1] for row in scored], run_sql(awkward_dir, query))
    assert all(0 < row[-1] < 1 for row in scored)

    dials = label_dials(*read_tables(spark, awkward_dir, "calls", "dispositions"))
    unlabeled_df = dials.where(F.to_date("callstartdate") == FIRST_SCORED_DAY).drop(
        "succeeded"
    )
    predictions = predict_success(
        unlabeled_df, dials.where(f"NOT {HOLDOUT_PREDICATE}"), str(tmp_path / "model")
    )
    assert_same_rows(
        collect_rows(predictions),
        [(*row[:4], row[5]) for row in scored if row[3].date() == FIRST_SCORED_DAY],
    )


ANSWERED_PREDICATE = "agentid IS NOT NULL AND callduration BETWEEN 1 AND 14400"


def test_duration_model_beats_geometric_mean(spark, sample_dir):
    scored = call_duration_model(spark, sample_dir).toPandas()
    [(mean,)] = run_sql(
        sample_dir,
        f"SELECT avg(ln(callduration)) FROM calls WHERE {ANSWERED_PREDICATE} AND NOT {HOLDOUT_PREDICATE}",
    )
    actual = np.log(scored.callduration)
    assert ((actual - np.log(scored.predicted_seconds)) ** 2).mean() < 0.87 * (
        (actual - mean) ** 2
    ).mean()


def test_saved_duration_model_scores_null_and_unseen_ids(
    strained, awkward_dir, tmp_path
):
    scored = collect_rows(
        call_duration_model(strained, awkward_dir, model_path=str(tmp_path / "model"))
    )
    query = f"SELECT uniqueid, agentid, campid, callstartdate, callduration FROM calls WHERE {ANSWERED_PREDICATE} AND {HOLDOUT_PREDICATE}"
    assert_same_rows([row[:-1] for row in scored], run_sql(awkward_dir, query))
    assert all(1 <= row[-1] <= 14400 for row in scored)

    unknown_ids_df = create_df(
        strained, "agentid bigint, campid bigint", [(None, None), (-5, -5)]
    )
    [(null_id_prediction,), (unseen_id_prediction,)] = collect_rows(
        predict_durations(
            unknown_ids_df, strained.read.parquet(str(tmp_path / "model"))
        ).select("predicted_seconds")
    )
    assert null_id_prediction == unseen_id_prediction > 0


KNOWN_TYPES_SUBQUERY = """(SELECT *, (SELECT min(type) FROM dispositions WHERE id = dispoid) AS known_type
                  FROM calls WHERE callstartdate IS NOT NULL)"""


def test_outcome_model_beats_majority_class_and_is_calibrated(spark, sample_dir):
    scored = (
        missing_disposition_model(spark, sample_dir)
        .where("known_type IS NOT NULL")
        .toPandas()
    )
    [(majority_class,)] = run_sql(
        sample_dir,
        f"SELECT mode(known_type) FROM {KNOWN_TYPES_SUBQUERY} WHERE NOT {HOLDOUT_PREDICATE}",
    )
    accuracy = (scored.known_type == scored.predicted_type).mean()
    assert accuracy > (scored.known_type == majority_class).mean() + 0.2
    assert scored.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_outcome_model_predicts_known_class_for_holdout_and_unlabeled_calls(
    spark, awkward_dir
):
    scored = collect_rows(missing_disposition_model(spark, awkward_dir))
    query = f"SELECT uniqueid, callstartdate, known_type FROM {KNOWN_TYPES_SUBQUERY} WHERE {HOLDOUT_PREDICATE} OR known_type IS NULL"
    assert_same_rows([row[:3] for row in scored], run_sql(awkward_dir, query))
    assert all(
        row[3] in ("SUCCESS", "RETRY", "FAILURE", "success") and 0 <= row[4] <= 1
        for row in scored
    )


def test_outcome_model_with_single_class_or_empty_training_set(spark):
    calls = create_df(
        spark,
        "calls",
        [{"callstartdate": datetime(2024, 1, 1), "dispoid": key} for key in (1, None)],
    )
    dispositions = create_df(spark, "dispositions", [(1, "RETRY", "Rang out")])
    assert [
        row[3:]
        for row in collect_rows(
            infer_outcome_types(calls, dispositions, FIRST_SCORED_DAY)
        )
    ] == [("RETRY", 1.0)]
    with pytest.raises(ValueError, match="no calls with a known outcome"):
        infer_outcome_types(calls, dispositions, date(2023, 1, 1))


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    query = "SELECT campid, date_trunc('hour', callstartdate), count(*) FROM calls GROUP BY ALL"
    counts = defaultdict(int, {row[:2]: row[2] for row in run_sql(sample_dir, query)})
    forecast = collect_rows(hourly_volume_forecast(spark, sample_dir))
    assert all(actual == counts[campid, hour] for campid, hour, actual, _ in forecast)
    model_sse = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    naive_sse = sum(
        (actual - counts[campid, hour - timedelta(weeks=1)]) ** 2
        for campid, hour, actual, _ in forecast
    )
    assert model_sse < 0.6 * naive_sse


def test_forecast_covers_every_hour_without_leakage(strained, awkward_dir):
    calls = read_table(strained, awkward_dir, "calls")
    with_holdout, without_holdout = (
        collect_rows(forecast_volume(input_df, FIRST_SCORED_DAY).drop("actual_calls"))
        for input_df in (calls, calls.where(f"NOT {HOLDOUT_PREDICATE}"))
    )
    assert_same_rows(with_holdout, without_holdout)
    hours = [datetime(2024, 1, 22) + timedelta(hours=n) for n in range(168)]
    assert_same_rows(
        [row[:2] for row in with_holdout if row[2] >= 0],
        itertools.product([1, 2, 3, 9], hours),
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_well_separated(spark, request, data):
    data_dir = request.getfixturevalue(data)
    callers = collect_rows(caller_segments(spark, data_dir))
    query = """SELECT phonenumber, count(*), count(*) FILTER (calltype = 'IN') / count(*),
                          ifnull(avg(callduration) FILTER (callduration BETWEEN 1 AND 14400), 0)
                   FROM calls WHERE phonenumber <> '' GROUP BY 1"""
    assert_same_rows([row[:4] for row in callers], run_sql(data_dir, query))

    points = np.array(
        [
            (np.log(count), share, np.log1p(avg_duration))
            for _, count, share, avg_duration, _ in callers
        ]
    )
    points, segments = (points - points.mean(0)) / points.std(0), np.array(
        [row[4] for row in callers]
    )
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array([points[segments == segment].mean(0) for segment in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() > 0.97
    assert ((points - centroids[segments]) ** 2).sum() < 0.45 * (points**2).sum()


def test_callers_with_identical_features_form_one_segment(spark):
    calls = create_df(
        spark, "calls", [{"phonenumber": phone} for phone in ("1", "2", "", None)]
    )
    assert sorted(collect_rows(segment_callers(calls))) == [
        ("1", 1, 0.0, 0.0, 0),
        ("2", 1, 0.0, 0.0, 0),
    ]


def test_injected_anomalies_rank_above_campaign_effects(spark):
    rng, calls, recordings = random.Random(0), [], []
    for agent, day, n in itertools.product(range(12), range(1, 9), range(40)):
        start = datetime(2024, 1, day, 9, n)
        call_id = f"{agent}-{day}-{n}"
        is_hard_campaign = agent < 3
        duration = (
            3
            if (agent, day) == (5, 2) and n < 20
            else int(rng.lognormvariate(3 if is_hard_campaign else 5, 0.7)) + 1
        )
        outcome = 1 if rng.random() < (0.05 if is_hard_campaign else 0.5) else 2
        calls.append(
            (
                call_id,
                call_id,
                "OUT",
                duration,
                "1",
                start,
                agent,
                int(is_hard_campaign),
                outcome,
                None,
            )
        )
        if (agent, day) != (8, 6) and rng.random() < 0.95:
            recordings.append((call_id, "a.wav", start))
    tables = {
        "calls": calls,
        "recordings": recordings,
        "dispositions": [(1, "SUCCESS", "Paid")],
    }
    ranked = (
        rank_agent_days(*(create_df(spark, *table) for table in tables.items()))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert {(row.agentid, row.call_day.day) for row in ranked[:2]} == {(5, 2), (8, 6)}
    assert {row.agentid: row.main_signal for row in ranked[:2]}[8] == "unrecorded"
    assert ranked[1].anomaly_score > 3 * ranked[2].anomaly_score


def test_every_agent_day_is_scored_and_ranked(strained, awkward_dir):
    ranked = (
        unusual_agent_days(strained, awkward_dir).orderBy("anomaly_rank").toPandas()
    )
    query = """SELECT agentid, callstartdate::DATE, count(*) FROM calls
                   WHERE agentid IS NOT NULL AND callstartdate IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        ranked[["agentid", "call_day", "call_count"]].to_numpy().tolist(),
        run_sql(awkward_dir, query),
    )
    assert list(ranked.anomaly_rank) == list(range(1, len(ranked) + 1))
    assert (
        ranked.anomaly_score.is_monotonic_decreasing
        and np.isfinite(ranked.anomaly_score).all()
    )


@pytest.mark.parametrize(
    "job", [call_duration_model, outbound_success_model, missing_disposition_model]
)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, awkward_dir, job):
    result = job(spark, empty_dir)
    assert (result.dtypes, collect_rows(result)) == (job(spark, awkward_dir).dtypes, [])


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("ringledger.plans.models.outcomes.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        missing_disposition_model(spark, awkward_dir)


@pytest.mark.parametrize("errors", [itertools.cycle([1.0, 2.0]), [1.0, float("nan")]])
def test_convergence_monitor_raises_when_solver_stalls(errors):
    with pytest.raises(ArithmeticError, match="has stalled"):
        list(map(ConvergenceMonitor("solving").record, errors))


def test_forecast_counts_days_without_calls_as_zero(spark):
    sunday_spike = [datetime(2024, 1, 7, 9)] * 100
    mondays = [datetime(2024, 1, day, 9) for day in (1, 8, 15)]
    start_times = [datetime(1, 1, 1), *sunday_spike, *mondays]
    calls = create_df(
        spark, "calls", [{"campid": 1, "callstartdate": ts} for ts in start_times]
    )
    forecast = forecast_volume(calls, date(2024, 1, 22))
    by_weekday = dict(
        collect_rows(forecast.groupBy(F.weekday("hour_start")).sum("forecast_calls"))
    )
    assert (by_weekday[0], by_weekday[6]) == pytest.approx((1, 0))
