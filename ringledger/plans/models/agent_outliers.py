"""Detect anomalies in agents' daily activity and rank them for supervisor review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import MAX_CALL_SECONDS, is_connected, is_conversation
from ringledger.operators.ordered import with_row_number
from ringledger.operators.relational import sum_columns
from ringledger.operators.skew import lookup_join
from ringledger.plans.reports.agents import AGENT_DAY_KEYS, get_handled_calls
from ringledger.sources.tables import read_tables
from ringledger.storage.workspace import materialize

# Answered calls shorter than this are flagged as `cut_short`.
SHORT_CALL_SECONDS = 10

# The interquartile range of a standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349


def rank_agent_days(
    calls: DataFrame, recordings: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Score and rank each agent-day by how far its call metrics deviate from their campaign baselines.

    Baselines are estimated per campaign, so agents on difficult campaigns are not flagged unfairly.
    Each metric's deviation is divided by its standard error, so low-volume days need strong evidence,
    and then by the typical spread across agent-days. `anomaly_score` is the L2 norm of these `*_z`
    scores, `main_signal` names the largest in magnitude, and `anomaly_rank` 1 is the most anomalous day.
    """
    metrics = _call_metrics()
    moment_exprs = [
        f"{agg} AS {name}_{suffix}"
        for name in metrics
        for suffix, agg in _moment_aggregates(name).items()
    ]
    group_stats = materialize(
        get_handled_calls(calls, dispositions, recordings)
        .withColumns({name: value.cast("double") for name, value in metrics.items()})
        .groupBy(*AGENT_DAY_KEYS, F.expr("nvl(string(campid), '') AS campaign"))
        .agg(F.count("*").alias("call_count"), *map(F.expr, moment_exprs))
    )
    baselines = group_stats.groupBy("campaign").agg(
        *(
            F.expr(f"try_divide(sum({name}_sum), sum({name}_n)) AS {name}_mean")
            for name in metrics
        ),
        *(
            F.expr(f"try_divide(sum({name}_squares), sum({name}_n)) AS {name}_square")
            for name in metrics
        ),
    )
    agent_days = materialize(
        lookup_join(group_stats, baselines, ["campaign"], "inner")
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            *sum_columns("call_count"),
            *(_deviation_score(name).alias(name) for name in metrics),
        )
    )

    quartiles = agent_days.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in metrics)
    ).first()
    z_scores = {}
    for name, metric_quartiles in zip(metrics, quartiles):
        q1, median, q3 = metric_quartiles or (0, 0, 0)
        z_scores[f"{name}_z"] = (F.col(name) - median) / max(
            (q3 - q1) / _STANDARD_NORMAL_IQR, 1.0
        )
    top_metric = F.greatest(
        *(
            F.struct(F.abs(f"{name}_z").alias("size"), F.lit(name).alias("name"))
            for name in metrics
        )
    )
    scored = agent_days.withColumns(z_scores).select(
        *AGENT_DAY_KEYS,
        "call_count",
        *z_scores,
        top_metric["name"].alias("main_signal"),
        F.sqrt(sum(F.col(name) ** 2 for name in z_scores)).alias("anomaly_score"),
    )
    return with_row_number(
        scored, [], [F.desc("anomaly_score"), *AGENT_DAY_KEYS], "anomaly_rank"
    )


def unusual_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agent-days by anomalies in short, unrecorded, stuck or undispositioned calls, successes and talk time."""
    return rank_agent_days(
        *read_tables(spark, data_dir, "calls", "recordings", "dispositions")
    )


def _call_metrics() -> dict[str, Column]:
    """Return the per-call metric expressions. Each is null where it does not apply."""
    duration = F.col("callduration")
    return {
        "cut_short": F.when(is_connected(), duration < SHORT_CALL_SECONDS),
        "unrecorded": F.when(is_connected(), ~F.col("recorded")),
        "stuck_line": F.when(is_connected(), duration > MAX_CALL_SECONDS),
        "no_disposition": F.isnull("dispoid"),
        "success": F.col("succeeded"),
        "talk_time": F.when(is_conversation(), F.ln(duration)),
    }


def _moment_aggregates(metric: str) -> dict[str, str]:
    return {
        "n": f"count({metric})",
        "sum": f"sum({metric})",
        "squares": f"sum({metric} * {metric})",
    }


def _deviation_score(metric: str) -> Column:
    deviation = f"sum({metric}_sum - {metric}_n * {metric}_mean)"
    variance = f"sum({metric}_n * ({metric}_square - {metric}_mean * {metric}_mean))"
    # Add 1 to the variance so that a single rare event does not score as many standard deviations.
    return F.expr(f"nvl({deviation} / sqrt({variance} + 1), 0)")
