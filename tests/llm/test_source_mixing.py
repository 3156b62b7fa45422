import random

import numpy as np
import pytest

from ringledger.llm.source_mixing import (
    apply_mix,
    run_flight_phase,
    plan_mix,
    source_mix,
    standard_mix,
)
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "doc_id long, text string, source string"


def test_caps_targets_at_twice_source_size_and_redistributes_excess(strained):
    # In code-point order the weights are 5, 2, 1, 5 and 2. Of the 1,500-word budget, "B" is capped at 40 and "b" at 0.
    # The remaining 1,460 words are split by weights 2, 1 and 2, with the null source capped at 360.
    sizes = {"B": 20, "a": 400, "aa": 400, "b": 0, None: 180}
    rows = [
        (doc_id, "w " * (size // 10) or None, source)
        for source, size in sizes.items()
        for doc_id in range(10)
    ]
    plan_df = standard_mix(create_df(strained, SCHEMA, rows))
    result = plan_df.groupBy("source", "source_size", "target").sum("taken")
    expected = [
        ("B", 20, 40.0, 40),
        ("a", 400, 2200 / 3, 720),
        ("aa", 400, 1100 / 3, 360),
        ("b", 0, 0.0, 0),
    ]
    assert_same_rows(collect_rows(result), [*expected, (None, 180, 360.0, 360)])
    assert collect_rows(apply_mix(plan_df).selectExpr("sum(size)", "max(copy)")) == [
        (1480, 2)
    ]


def test_balances_large_source_in_multiple_passes_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), "hot" if n % 4 else "cold")
        for n in range(3_000)
    ]
    corpus_df = create_df(
        spark, SCHEMA, [*rows, *rows[:40], (None, "w w", "hot"), (1, "w", "unlisted")]
    )
    plan, repartitioned_plan = (
        plan_mix(df, {"hot": 1, "cold": 1}, budget=0.7, block_documents=100).toPandas()
        for df in (corpus_df, corpus_df.repartition(7))
    )
    assert sorted(map(repr, plan.values.tolist())) == sorted(
        map(repr, repartitioned_plan.values.tolist())
    )
    for _, source in plan.groupby("source"):
        rate = source.target.max() / source.source_size.max()
        assert set(source.copies) <= {int(rate), int(rate) + 1}
        assert source.taken.sum() == pytest.approx(source.target.max(), abs=5)
        assert source.copies.sum() == pytest.approx(rate * len(source), abs=3)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(12)
    balancing_vars = np.column_stack(
        [np.ones(12), [5, 5, 5, 5, 0, 0, 9, 40, 7, 300, 2, 1]]
    )
    samples = np.array(
        [
            run_flight_phase(probabilities, balancing_vars, rng, until=2)
            for _ in range(1_500)
        ]
    )
    assert np.allclose(samples @ balancing_vars, probabilities @ balancing_vars)
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_sample_source_totals_approximate_targets(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg({"taken": "sum", "target": "max"})
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.01)
    assert (mix.taken <= 2 * mix["size"]).all()
