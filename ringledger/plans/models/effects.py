"""Exact ridge regression with one effect per agent and one per campaign.

Given the campaign effects, each agent's effect is a shrunken mean of its residuals. Substituting it
leaves one equation per campaign, regardless of the number of agents and calls. Small systems are
solved directly, and larger ones with the conjugate gradient method over DataFrames.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.relational import sum_columns
from ringledger.operators.skew import lookup_join
from ringledger.plans.models.progress import ConvergenceMonitor
from ringledger.storage.workspace import materialize

# Maximum number of campaigns for the direct solver. The dense matrix takes 8 MB at this size.
DIRECT_SOLVE_LIMIT = 1_000

_RELATIVE_RESIDUAL = 1e-12


def fit_effects(
    group_stats: DataFrame, penalty: float, direct_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Fit agent and campaign effects by minimising the squared errors plus `penalty` times the squared effects.

    `group_stats` has one row per `agentid` and `campid`, with the observation count in `rows` and the
    sum of their values in `total`. It is scanned repeatedly, so it should be cheap to read. Returns an
    agent DataFrame with `rows`, `total` and `effect`, and a campaign DataFrame with `effect`.
    """
    campaign_ids = [
        row.campid
        for row in group_stats.select("campid").distinct().take(direct_limit + 1)
    ]
    if len(campaign_ids) <= direct_limit:
        campaign_effects = _solve_directly(group_stats, sorted(campaign_ids), penalty)
    else:
        campaign_effects = _solve_iteratively(group_stats, penalty)
    return (
        _compute_agent_effects(group_stats, campaign_effects, penalty),
        campaign_effects,
    )


def _compute_agent_effects(
    group_stats: DataFrame, campaign_effects: DataFrame, penalty: float
) -> DataFrame:
    residual_sum = F.sum(F.col("total") - F.col("rows") * F.col("effect"))
    return (
        lookup_join(group_stats, campaign_effects, ["campid"], "inner")
        .groupBy("agentid")
        .agg(
            *sum_columns("rows", "total"),
            (residual_sum / (F.sum("rows") + penalty)).alias("effect"),
        )
    )


def _solve_directly(
    group_stats: DataFrame, campaign_ids: list[int], penalty: float
) -> DataFrame:
    if not campaign_ids:
        return group_stats.select("campid", F.lit(0.0).alias("effect"))
    id_array = F.lit(campaign_ids).cast("array<long>")
    agent_stats = group_stats.groupBy("agentid").agg(
        F.map_from_entries(F.collect_list(F.struct("campid", "rows"))).alias(
            "workload"
        ),
        (F.sum("rows") + penalty).alias("weight"),
        F.sum("total").alias("agent_total"),
    )
    workload = array_to_vector(
        F.transform(
            id_array, lambda campid: F.zeroifnull(F.try_element_at("workload", campid))
        )
    )
    share = F.col("rows") / F.col("weight")
    equations = sorted(
        lookup_join(
            group_stats,
            agent_stats.withColumn("workload", workload),
            ["agentid"],
            "inner",
        )
        .groupBy("campid")
        .agg(
            (F.sum("rows") + penalty).alias("diagonal"),
            Summarizer.sum(F.col("workload"), share).alias("through_agents"),
            F.sum(F.col("total") - share * F.col("agent_total")).alias("target"),
        )
        .collect()
    )
    matrix = np.diag([row.diagonal for row in equations]) - [
        row.through_agents.toArray() for row in equations
    ]
    effects = np.linalg.solve(matrix, [row.target for row in equations])
    return group_stats.sparkSession.tvf.inline(
        F.arrays_zip(id_array, F.lit(effects.tolist()))
    ).toDF("campid", "effect")


def _solve_iteratively(group_stats: DataFrame, penalty: float) -> DataFrame:
    """Solve by diagonally preconditioned conjugate gradients. Only two scalars per iteration reach the driver."""

    def collect_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"sum({expr})").first()[0]

    zero_total_stats = group_stats.withColumn("total", F.lit(0.0))
    initial_residuals = _compute_residuals(
        group_stats,
        group_stats.select("campid", F.lit(0.0).alias("effect")).distinct(),
        penalty,
    )
    state = materialize(
        initial_residuals.selectExpr(
            "*", "0D AS effect", "residual / diagonal AS direction"
        )
    )
    error = initial_error = collect_sum(state, "residual * residual / diagonal")
    monitor = ConvergenceMonitor("solving for the campaign effects")
    while monitor.record(error) > initial_error * _RELATIVE_RESIDUAL**2:
        response = _compute_residuals(
            zero_total_stats, state.selectExpr("campid", "direction AS effect"), penalty
        )
        state = materialize(
            state.join(response.selectExpr("campid", "residual AS response"), "campid")
        )
        step_size = -error / collect_sum(state, "direction * response")
        state = state.withColumn(
            "effect", F.col("effect") + step_size * F.col("direction")
        )
        state = state.withColumn(
            "residual", F.col("residual") + step_size * F.col("response")
        ).drop("response")
        previous_error = error
        error = collect_sum(state, "residual * residual / diagonal")
        state = state.withColumn(
            "direction",
            F.expr("residual / diagonal") + error / previous_error * F.col("direction"),
        )
    return state.select("campid", "effect")


def _compute_residuals(
    group_stats: DataFrame, campaign_effects: DataFrame, penalty: float
) -> DataFrame:
    """Return the residual of each campaign's equation after refitting the agent effects to `campaign_effects`."""
    agent_effects = _compute_agent_effects(
        group_stats, campaign_effects, penalty
    ).selectExpr("agentid", "effect AS agent_effect")
    return (
        lookup_join(group_stats, agent_effects, ["agentid"], "inner")
        .groupBy("campid")
        .agg(
            F.expr("sum(total - rows * agent_effect) AS total"),
            (F.sum("rows") + penalty).alias("diagonal"),
        )
        .join(campaign_effects, "campid")
        .selectExpr("campid", "diagonal", "total - diagonal * effect AS residual")
    )
