"""Redial success probabilities, modelling each campaign's dispositions as an absorbing Markov chain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import has_phone_and_start_time
from ringledger.operators.lookups import flag_success
from ringledger.operators.ordered import MIN, Timeline, with_running_aggregate
from ringledger.operators.relational import count_by, filter_not_null, sum_columns
from ringledger.operators.skew import detect_hot_keys, lookup_join
from ringledger.plans.models.progress import ConvergenceMonitor
from ringledger.sources.tables import read_tables
from ringledger.storage.workspace import materialize

# Maximum states per campaign for solving its chain in a single task. The transition matrix is 8 MB at this size.
DIRECT_SOLVE_LIMIT = 1_000

_STATE_KEYS = ["campid", "dispoid"]
_TOLERANCE = 1e-12


def count_transitions(calls: DataFrame) -> DataFrame:
    """Count `visits` by campaign, disposition and `next_dispoid`, which is null for a phone's last contact."""
    partition_keys = ["campid", "phonenumber"]
    contacts = filter_not_null(calls, *_STATE_KEYS).filter(has_phone_and_start_time())
    visits = contacts.groupBy(*partition_keys, "callstartdate").agg(
        F.min("dispoid").alias("dispoid")
    )
    timeline = Timeline(
        partition_keys,
        "callstartdate",
        detect_hot_keys(contacts, partition_keys),
        latest_first=True,
    )
    transitions = with_running_aggregate(
        visits,
        timeline,
        "next",
        MIN,
        F.struct("callstartdate", "dispoid"),
        inclusive=False,
    )
    return count_by(
        transitions,
        [*_STATE_KEYS, F.col("next.dispoid").alias("next_dispoid")],
        "visits",
    )


def compute_success_probabilities(
    calls: DataFrame,
    dispositions: DataFrame,
    direct_solve_limit: int = DIRECT_SOLVE_LIMIT,
) -> DataFrame:
    """Return `visits` and the probability of eventual success for each campaign and disposition."""
    transitions = materialize(
        flag_success(count_transitions(calls), dispositions, calls)
    )
    state_counts = transitions.groupBy("campid").agg(
        F.count_distinct("dispoid").alias("states")
    )
    can_solve_directly = state_counts.filter(
        F.col("states") > direct_solve_limit
    ).isEmpty()
    return (
        _solve_per_campaign(transitions)
        if can_solve_directly
        else _solve_by_joins(transitions)
    )


def eventual_success_by_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that a contact with a given disposition eventually leads to success, per campaign."""
    return compute_success_probabilities(
        *read_tables(spark, data_dir, "calls", "dispositions")
    )


def _solve_per_campaign(transitions: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_chain(chain: pa.Table) -> pa.Table:
        states, source_indices = np.unique(
            chain["dispoid"].to_numpy(), return_inverse=True
        )
        visits = np.zeros(len(states), np.int64)
        np.add.at(visits, source_indices, chain["visits"].to_numpy())
        is_success = np.zeros(len(states), bool)
        is_success[source_indices] = chain["succeeded"].to_numpy()

        edges = chain.drop_null()
        counts = np.zeros((len(states), len(states)))
        counts[
            states.searchsorted(edges["dispoid"]),
            states.searchsorted(edges["next_dispoid"]),
        ] = edges["visits"]

        # Solve only for states that can reach success, so the others stay at exactly 0.
        can_reach_success = is_success.copy()
        frontier = is_success
        while (frontier := counts[:, frontier].any(axis=1) & ~can_reach_success).any():
            can_reach_success |= frontier
        unsolved = can_reach_success & ~is_success
        probabilities = is_success.astype(float)
        matrix = np.diag(visits[unsolved]) - counts[np.ix_(unsolved, unsolved)]
        probabilities[unsolved] = np.linalg.solve(
            matrix, counts[np.ix_(unsolved, is_success)].sum(axis=1)
        ).clip(0, 1)
        campid = pa.repeat(chain["campid"][0], len(states))
        return pa.table(
            {
                "campid": campid,
                "dispoid": states,
                "visits": visits,
                "success_chance": probabilities,
            }
        )

    schema = "campid bigint, dispoid bigint, visits bigint, success_chance double"
    return transitions.groupBy("campid").applyInArrow(solve_chain, schema)


def _solve_by_joins(transitions: DataFrame) -> DataFrame:
    """Run fixed-point iteration on lower and upper probability bounds until they converge.

    Convergence is guaranteed because every contact sequence ends. Self-loops only delay absorption and are excluded.
    """
    edges = transitions.filter("next_dispoid IS DISTINCT FROM dispoid")
    bounds = transitions.selectExpr(
        *_STATE_KEYS, "double(succeeded) AS low", "1D AS high"
    ).distinct()
    update_exprs = [
        f"if(first(succeeded), 1, sum(visits * nvl({bound}, 0)) / sum(visits)) AS {bound}"
        for bound in ("low", "high")
    ]
    monitor = ConvergenceMonitor("solving for the chances of success")
    gap = F.col("high") - F.col("low")
    while monitor.record(
        bounds.filter(gap > _TOLERANCE).agg(F.sum(gap)).first()[0] or 0.0
    ):
        successor_bounds = lookup_join(
            edges,
            bounds.withColumnRenamed("dispoid", "next_dispoid"),
            ["campid", "next_dispoid"],
        )
        bounds = materialize(
            successor_bounds.groupBy(*_STATE_KEYS).agg(*map(F.expr, update_exprs))
        )
    states = transitions.groupBy(*_STATE_KEYS).agg(*sum_columns("visits"))
    return states.join(
        bounds.selectExpr(*_STATE_KEYS, "low AS success_chance"), _STATE_KEYS
    )
