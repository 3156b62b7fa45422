"""Validate the sketches and the quality review sample against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from ringledger.plans.reports.agents import sample_recordings, review_sample
from ringledger.plans.reports.expected_sql import REVIEW_POPULATION_SQL
from ringledger.plans.sketches.distributions import (
    approx_duration_percentiles,
    approx_heavy_phones,
)
from ringledger.plans.sketches.membership import (
    approx_history_membership,
    probe_bloom_filter,
)
from ringledger.plans.sketches.reach import (
    ReachSketchStore,
    approx_campaign_overlap,
    approx_rolling_reach,
)
from ringledger.sources.tables import read_table, read_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case tables, plus enough distinct phones to exceed the sketches' capacity."""
    tables = generate_edge_case_tables()
    tables["calls"] += [
        {
            "campid": n % 3,
            "phonenumber": f"busy{n % 70}" if n % 50 == 0 else str(n % 70_001),
            "callstartdate": datetime(2024, 1, 1 + n % 10),
            "calltype": "OUT",
            "callduration": n * n % 9973,
        }
        for n in range(130_000)
    ]
    tables["phone_history"] += [(0, str(n)) for n in range(0, 90_000, 3)]
    return write_tables(tmp_path_factory.mktemp("wide"), tables)


def query_exact_values(data_dir, query):
    return {row[:-1]: row[-1] for row in run_sql(data_dir, query)}


def query_daily_phones(data_dir):
    return query_exact_values(
        data_dir,
        """SELECT campid, callstartdate::DATE, list(DISTINCT phonenumber) FROM calls
           WHERE campid IS NOT NULL AND callstartdate IS NOT NULL AND phonenumber <> '' GROUP BY ALL""",
    )


def test_rolling_reach(spark, data_dir):
    phones = query_daily_phones(data_dir)
    estimates = collect_rows(approx_rolling_reach(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(phones)
    for campid, day, daily_reach, weekly_reach in estimates:
        weekly_phones = set().union(
            *(phones.get((campid, day - timedelta(days=lag)), []) for lag in range(7))
        )
        assert daily_reach == pytest.approx(len(phones[campid, day]), rel=0.03, abs=2)
        assert weekly_reach == pytest.approx(len(weekly_phones), rel=0.03, abs=2)


def test_stored_sketches_estimate_reach_for_arbitrary_days(spark, data_dir, tmp_path):
    calls_df = read_table(spark, data_dir, "calls")
    days = [date(2024, 1, 2), date(2024, 1, 9)]
    for predicate in ("callstartdate < '2024-01-05'", "callstartdate >= '2024-01-02'"):
        ReachSketchStore(spark, str(tmp_path)).summarise(calls_df.filter(predicate))
    phones = query_daily_phones(data_dir)
    expected = {
        campid: len(set().union(*(phones[campid, day] for day in days)))
        for campid in range(3)
    }
    assert dict(
        collect_rows(ReachSketchStore(spark, str(tmp_path)).over(days))
    ) == pytest.approx(expected, rel=0.03)


def test_campaign_overlap(any_session, data_dir):
    query = "SELECT campid, list(phonenumber) FROM calls WHERE campid IS NOT NULL AND phonenumber <> '' GROUP BY 1"
    audiences = {
        campid: set(phones)
        for (campid,), phones in query_exact_values(data_dir, query).items()
    }
    estimates = collect_rows(approx_campaign_overlap(any_session, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, jaccard, union_estimate in estimates:
        union_size = len(audiences[a] | audiences[b])
        assert jaccard == pytest.approx(
            len(audiences[a] & audiences[b]) / union_size, abs=0.02
        )
        assert union_estimate == pytest.approx(union_size, rel=0.05, abs=2)


def test_duration_percentiles(spark, data_dir):
    durations = query_exact_values(
        data_dir,
        """SELECT campid, calltype, list(callduration ORDER BY callduration) FROM calls
           WHERE calltype IN ('IN', 'OUT') AND callduration > 0 GROUP BY ALL""",
    )
    estimates = collect_rows(approx_duration_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in durations.items()],
    )
    for campid, calltype, count, *percentiles in estimates:
        for quantile, estimate in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert estimate in durations[campid, calltype][max(low - 1, 0) : high]


def test_heavy_hitter_phones(spark, data_dir):
    counts = query_exact_values(
        data_dir,
        "SELECT phonenumber, count(*) FROM calls WHERE phonenumber IS NOT NULL GROUP BY 1",
    )
    threshold = sum(counts.values()) // 1000
    heavy_hitters = [
        (phone, count) for (phone,), count in counts.items() if count >= threshold
    ]
    assert heavy_hitters
    assert_same_rows(collect_rows(approx_heavy_phones(spark, data_dir)), heavy_hitters)


def test_bloom_filter_has_no_false_negatives_and_is_reusable(spark, data_dir, tmp_path):
    ground_truth = query_exact_values(
        data_dir,
        """SELECT phonenumber, count(*), EXISTS (FROM phone_history WHERE t1 = phonenumber)
           FROM calls WHERE phonenumber IS NOT NULL GROUP BY 1""",
    )
    estimates = collect_rows(
        approx_history_membership(spark, data_dir, str(tmp_path / "summary"))
    )
    assert sorted(row[:2] for row in estimates) == sorted(ground_truth)
    confusion_matrix = Counter((ground_truth[row[:2]], row[2]) for row in estimates)
    assert set(confusion_matrix) <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] < 0.005 * confusion_matrix[False, False]

    bloom_df = spark.read.parquet(str(tmp_path / "summary"))
    assert bloom_df.count() < 30_000 / 20
    assert collect_rows(
        probe_bloom_filter(create_df(spark, "calls", [{"phonenumber": "3"}]), bloom_df)
    ) == [("3", 1, True)]
    assert collect_rows(
        probe_bloom_filter(
            create_df(spark, "calls", [{"phonenumber": "3"}]), bloom_df.limit(0)
        )
    ) == [("3", 1, False)]


def test_sampling_is_without_replacement_and_independent_of_partitioning(
    spark, strained, awkward_dir
):
    populations = defaultdict(set)
    for agent, day, path in run_sql(awkward_dir, REVIEW_POPULATION_SQL):
        populations[agent, day].add(path)
    sample_df = review_sample(spark, awkward_dir)
    sampled_rows = collect_rows(sample_df)
    expected = [
        (*key, rank, len(paths))
        for key, paths in populations.items()
        for rank in (1, 2)[: len(paths)]
    ]
    assert_same_rows([row[:4] for row in sampled_rows], expected)
    assert len(
        {(*row[:2], row[4]) for row in sampled_rows if row[4] in populations[row[:2]]}
    ) == len(sampled_rows)
    assert "row_number(), 2, Partial" in get_query_plan(sample_df)

    repartitioned_dfs = [
        df.repartition(5)
        for df in read_tables(strained, awkward_dir, "calls", "recordings")
    ]
    assert_same_rows(collect_rows(sample_recordings(*repartitioned_dfs)), sampled_rows)


def test_sampling_is_uniform_over_distinct_recordings(spark):
    start_time = datetime(2024, 1, 1)
    call = {
        "accountcode": "A",
        "calltype": "IN",
        "callduration": 5,
        "callstartdate": start_time,
    }
    calls_df = create_df(
        spark, "calls", [{**call, "agentid": agent} for agent in range(1000)]
    )
    recordings_df = create_df(
        spark, "recordings", [("A", name, start_time) for name in "aaaaaabcde"]
    )
    first, second = (
        collect_rows(sample_recordings(calls_df, recordings_df, seed=seed))
        for seed in (1, 2)
    )
    assert set(first) != set(second)
    assert dict(Counter(row[4] for row in first + second)) == pytest.approx(
        dict.fromkeys("abcde", 800), rel=0.1
    )
