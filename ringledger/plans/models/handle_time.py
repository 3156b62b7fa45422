"""Call duration models. Durations are roughly log-normal, so agent and campaign effects are multiplicative."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import is_conversation
from ringledger.functions.times import to_calendar_date
from ringledger.operators.relational import filter_not_null
from ringledger.operators.skew import lookup_join
from ringledger.plans.defaults import FIRST_SCORED_DAY
from ringledger.plans.models.effects import DIRECT_SOLVE_LIMIT, fit_effects
from ringledger.sources.tables import read_table
from ringledger.storage.tables import publish_table
from ringledger.storage.workspace import materialize, create_scratch_folder

# Shrinks each effect toward zero, equivalent to adding this many average calls.
L2_PENALTY = 10.0


class _HandleTimeEffects(NamedTuple):
    mean: float | None
    agents: DataFrame
    campaigns: DataFrame


def compare_agent_handle_time(
    calls: DataFrame, direct_solve_limit: int = DIRECT_SOLVE_LIMIT
) -> DataFrame:
    """Return each agent's handle time relative to the overall mean, both raw and adjusted for campaign mix."""
    return _fit_handle_time_effects(calls, direct_solve_limit).agents.selectExpr(
        "agentid",
        "rows AS call_count",
        "exp(total / rows) AS raw_pace",
        "exp(effect) AS adjusted_pace",
    )


def train_duration_model(calls: DataFrame) -> DataFrame:
    """Return a table of additive coefficients in log seconds: one `effect` per `factor` and `id`, plus the mean."""
    effects = _fit_handle_time_effects(calls, DIRECT_SOLVE_LIMIT)
    if effects.mean is None:
        raise ValueError("there are no answered calls to learn durations from")
    intercept = calls.sparkSession.range(1).select(
        F.lit("mean"), "id", F.lit(effects.mean)
    )
    agent_effects = effects.agents.selectExpr(
        "'agentid' AS factor", "agentid AS id", "effect"
    )
    return agent_effects.union(
        effects.campaigns.selectExpr("'campid'", "campid", "effect")
    ).union(intercept)


def predict_durations(calls: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds`. Agents and campaigns not seen in training get an effect of zero."""
    scored = calls.withColumn(
        "_log_seconds", model.filter("factor = 'mean'").select("effect").scalar()
    )
    for factor in ("agentid", "campid"):
        effects = model.filter(F.col("factor") == factor).selectExpr(
            f"id AS {factor}", "effect AS _add"
        )
        scored = lookup_join(scored, effects, [factor], keys_from=calls)
        scored = scored.withColumn(
            "_log_seconds", F.expr("_log_seconds + nvl(_add, 0)")
        ).drop("_add")
    return scored.select(
        *calls.columns, F.exp("_log_seconds").alias("predicted_seconds")
    )


def adjusted_agent_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report relative handle time per agent, separating agent effects from campaign effects."""
    return compare_agent_handle_time(read_table(spark, data_dir, "calls"))


def call_duration_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the duration model on answered calls before `first_scored_day`, then score from that day on."""
    calls = filter_not_null(read_table(spark, data_dir, "calls"), "agentid").filter(
        is_conversation()
    )
    in_scoring_set = to_calendar_date("callstartdate") >= first_scored_day
    scoring_set = calls.filter(in_scoring_set).select(
        "uniqueid", "agentid", "campid", "callstartdate", "callduration"
    )
    if model_path is None and scoring_set.isEmpty():
        return scoring_set.withColumn("predicted_seconds", F.lit(1.0))
    path = model_path or f"{create_scratch_folder(spark, 'model')}/durations"
    return predict_durations(
        scoring_set,
        publish_table(train_duration_model(calls.filter(~in_scoring_set)), path),
    )


def _fit_handle_time_effects(
    calls: DataFrame, direct_solve_limit: int
) -> _HandleTimeEffects:
    pair_stats = materialize(
        filter_not_null(calls, "agentid", "campid")
        .filter(is_conversation())
        .groupBy("agentid", "campid")
        .agg(F.count("*").alias("rows"), F.sum(F.ln("callduration")).alias("total"))
    )
    mean = pair_stats.agg(F.sum("total") / F.sum("rows")).first()[0]
    centred = pair_stats.withColumn(
        "total", F.col("total") - F.col("rows") * F.lit(mean)
    )
    return _HandleTimeEffects(
        mean, *fit_effects(centred, L2_PENALTY, direct_solve_limit)
    )
