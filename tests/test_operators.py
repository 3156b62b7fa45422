"""Test the generic operators against brute-force results and check that they spread hot keys across partitions."""

import itertools
import operator
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ringledger.operators.components import connected_components
from ringledger.operators.copies import explode_copies, split_copies
from ringledger.operators.lookups import lookup_ticket
from ringledger.operators.matching import match_for_lookups
from ringledger.operators.ordered import (
    SUM,
    Timeline,
    as_of_join,
    with_row_number,
    with_running_aggregate,
)
from ringledger.operators.relational import distinct_on, sort_by_start
from ringledger.operators.skew import detect_hot_keys, lookup_join, many_to_many_join
from ringledger.plans.reports.merchants import cluster_merchants
from tests.support import assert_same_rows, create_df, collect_rows

START = datetime(2024, 1, 1)


def generate_keyed_rows(seed, count, keys):
    rng = random.Random(seed)
    timestamps = [None, *(START + timedelta(seconds=25 * step) for step in range(12))]
    return [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([None, 1, 2, 3]))
        for _ in range(count)
    ]


def largest_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_default_hot_key_threshold_flags_only_keys_larger_than_a_partition(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 10 = 1 THEN -1 ELSE id END AS key"
    )
    assert collect_rows(df.filter(detect_hot_keys(df, ["key"])).distinct()) == [(None,)]
    assert detect_hot_keys(spark.range(600_000), ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(strained, how):
    df = create_df(
        strained,
        "key string, at timestamp_ntz, n int",
        generate_keyed_rows(1, 60, [*"aaaabbbbcde", None, None]),
    )
    lookup = create_df(
        strained,
        "key string, name int",
        [("a", 1), ("a", 2), ("c", 3), ("z", 4), (None, 5)],
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup, ["key"], how)),
        collect_rows(df.join(lookup, "key", how)),
    )


def test_salted_many_to_many_join_matches_unsalted_join(strained):
    left = create_df(
        strained,
        "key string, at timestamp_ntz, n int",
        generate_keyed_rows(1, 50, [*"aaaabbbbcde", None]),
    )
    right = create_df(
        strained,
        "key string, seen timestamp_ntz, m int",
        generate_keyed_rows(2, 50, [*"aaaabccccde", None]),
    )
    assert_same_rows(
        collect_rows(many_to_many_join(left, right, ["key"])),
        collect_rows(left.join(right, "key")),
    )


def test_hot_keys_of_different_types_still_match(strained):
    df = create_df(strained, "key bigint", [(1,)] * 20)
    lookup = create_df(strained, "key int, name string", [(1, "a")])
    assert collect_rows(lookup_join(df, lookup, ["key"])) == [(1, "a")] * 20


def test_joins_spread_duplicate_rows_across_partitions(strained):
    duplicates_df = strained.range(6400, numPartitions=32).selectExpr("id * 0 AS key")
    single_row_df = strained.range(1).selectExpr("id AS key")
    assert (
        largest_partition_fraction(
            lookup_join(
                duplicates_df, single_row_df.withColumn("name", F.lit("a")), ["key"]
            )
        )
        < 0.5
    )
    assert (
        largest_partition_fraction(
            many_to_many_join(single_row_df, duplicates_df, ["key"])
        )
        < 0.5
    )


def test_ticket_lookup_handles_skew_from_recording_fan_out(strained):
    calls = create_df(
        strained,
        "calls",
        [{"accountcode": "A", "phonenumber": "1", "callstartdate": START}],
    )
    recordings = create_df(
        strained, "recordings", [("A", f"{n}.wav", START) for n in range(3000)]
    )
    matched_df, keys_from = match_for_lookups(recordings, calls)
    enriched_df = lookup_ticket(
        matched_df, create_df(strained, "crm_tickets", [("1", "TK1")]), keys_from
    )
    assert (
        largest_partition_fraction(
            enriched_df.filter("ticketid IS DISTINCT FROM recfilename")
        )
        < 0.5
    )


def test_running_sum_spreads_hot_key_across_partitions(strained):
    df = strained.range(6000).selectExpr(
        "*", "id * 0 AS key", "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024') AS at"
    )
    totals_df = with_running_aggregate(
        df,
        Timeline(["key"], "at", detect_hot_keys(df, ["key"])),
        "total",
        SUM,
        F.col("id"),
    )
    assert largest_partition_fraction(totals_df.filter("total >= 0")) < 0.5
    assert_same_rows(
        collect_rows(totals_df.select("id", "total")),
        enumerate(itertools.accumulate(range(6000))),
    )


@pytest.mark.parametrize(
    "forward, strict", list(itertools.product([False, True], repeat=2))
)
def test_as_of_join(any_session, forward, strict):
    keys = [*"aaaaaaaaaabbbbcdefghijkl", None]
    rows = generate_keyed_rows(3, 70, keys)
    events = generate_keyed_rows(4, 50, keys)
    compare = [[operator.le, operator.lt], [operator.ge, operator.gt]][forward][strict]

    def find_nearest_event(key, ts):
        candidates = [
            (event_ts, value)
            for event_key, event_ts, value in events
            if event_key == key and event_ts and compare(event_ts, ts)
        ]
        return min(
            candidates,
            key=lambda event: (abs(event[0] - ts), event[1] or 99),
            default=(None, None),
        )

    left = create_df(any_session, "key string, at timestamp_ntz, n int", rows)
    right = create_df(any_session, "key string, seen timestamp_ntz, value int", events)
    joined_df = as_of_join(left, right, ["key"], "at", "seen", forward, strict)
    assert_same_rows(
        collect_rows(joined_df),
        [
            (key, ts, n, *find_nearest_event(key, ts))
            for key, ts, n in rows
            if key and ts
        ],
    )


def test_explode_copies_numbers_rows_consecutively_across_chunks(spark):
    df = create_df(
        spark,
        "name string, copies int",
        [("none", 0), ("unknown", None), ("one", 1), ("many", 20_001)],
    )
    expected = [("one", 1), *(("many", position) for position in range(1, 20_002))]
    assert_same_rows(
        collect_rows(explode_copies(split_copies(df, spread=True), position="place")),
        expected,
    )


def test_row_numbers_are_consecutive_across_range_partitions(strained):
    rows = [
        (key, n % 7)
        for key, size in [("a", 300), ("b", 1), ("c", 50)]
        for n in range(size)
    ]
    numbered_df = with_row_number(
        create_df(strained, "key string, n int", rows).repartition(5),
        ["key"],
        ["n"],
        "place",
    )
    groups = itertools.groupby(sorted(rows), key=operator.itemgetter(0))
    assert_same_rows(
        collect_rows(numbered_df),
        [
            (*row, row_num)
            for _, group in groups
            for row_num, row in enumerate(group, 1)
        ],
    )


def test_distinct_on_keeps_one_whole_row_per_key(spark):
    df = create_df(
        spark,
        "key int, a int, b int",
        [(1, 1, None), (1, 3, 2), (1, 2, 2), (2, None, None), (None, 5, 5)],
    )
    assert_same_rows(
        collect_rows(distinct_on(df, ["key"], ["b"])),
        [(1, 2, 2), (2, None, None), (None, 5, 5)],
    )


def test_sort_by_start_uses_microsecond_precision_and_puts_nulls_last(strained):
    start_times = [
        START,
        START + timedelta(microseconds=1),
        START + timedelta(seconds=1),
        None,
    ]
    df = create_df(strained, "callstartdate timestamp_ntz", zip(reversed(start_times)))
    assert collect_rows(sort_by_start(df)) == list(zip(start_times))


def test_connected_components_on_chain_star_and_ring_graphs(strained):
    chain, star, ring = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in [("c", 60), ("s", 40), ("r", 3)]
    )
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    graph = create_df(
        strained,
        "a string, b string",
        [*edges, *edges[:5], ("loop", "loop"), ("c1", None)],
    )
    labels = collect_rows(connected_components(graph))
    assert sorted(node for node, _ in labels) == sorted(chain + star + ring)
    assert sorted(
        Counter(label for node, label in labels if node[0] == label[0]).values()
    ) == [3, 40, 60]


def test_merchant_clustering_ignores_high_degree_phones(any_session):
    links = [("own", f"O{n:02d}") for n in range(20)] + [
        ("shared", f"S{n:02d}") for n in range(21)
    ]
    calls = [
        {"accountcode": merchant, "phonenumber": phone} for phone, merchant in links
    ]
    calls += [
        {"accountcode": code, "phonenumber": "agency"}
        for code in ("crowded", "O00", "S00")
    ]
    history = [(0, merchant, merchant) for _, merchant in links] + [
        (0, "crowded", f"C{n:02d}") for n in range(21)
    ]
    clusters = cluster_merchants(
        create_df(any_session, "calls", calls),
        create_df(any_session, "merchant_history", history),
    )
    expected = [
        (name, "O00", 20, 1) if name[0] == "O" else (name, name, 1, 0)
        for _, _, name in history
    ]
    assert_same_rows(collect_rows(clusters), expected)
