"""Daily agent reports: scorecards, occupancy and recording samples for quality review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions.calls import (
    call_day,
    is_connected,
    is_conversation,
    is_inbound_or_outbound,
    is_inbound,
    is_outbound,
    talk_seconds,
)
from ringledger.functions.text import has_text
from ringledger.functions.times import to_calendar_date, second_of_day
from ringledger.operators.lookups import flag_success, lookup_agent, deduplicate_lookup
from ringledger.operators.matching import flag_matches
from ringledger.operators.ordered import preceding_window, rank_descending
from ringledger.operators.relational import count_by, filter_not_null
from ringledger.operators.skew import lookup_join
from ringledger.sources.tables import read_table, read_tables
from ringledger.storage.workspace import materialize

AGENT_DAY_KEYS = ["agentid", "call_day"]


def get_handled_calls(
    calls: DataFrame, dispositions: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Return calls with an agent and start time, adding `call_day`, `succeeded` and a same-day `recorded` flag."""
    handled = filter_not_null(calls, "agentid", "callstartdate").select(
        "agentid",
        call_day(),
        "accountcode",
        "campid",
        "calltype",
        "callduration",
        "dispoid",
    )
    recording_keys = recordings.select(
        "accountcode", to_calendar_date("eventdate").alias("call_day")
    )
    return flag_matches(
        flag_success(handled, dispositions),
        recording_keys,
        recording_keys.columns,
        "recorded",
        handled,
    )


def score_agents(
    calls: DataFrame, agents: DataFrame, dispositions: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Aggregate calls, talk time, successes and recorded calls per agent and day, with a daily rank by successes."""
    scorecards = materialize(
        get_handled_calls(calls, dispositions, recordings)
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(is_inbound()).alias("inbound_calls"),
            F.count_if(is_outbound()).alias("outbound_calls"),
            F.sum(talk_seconds()).alias("talk_seconds"),
            F.avg(F.when(is_connected(), F.col("callduration"))).alias(
                "mean_talk_seconds"
            ),
            F.count_if("succeeded").alias("successes"),
            F.count_if("recorded").alias("recorded_calls"),
        )
    )
    enriched = lookup_agent(
        rank_descending(scorecards, ["call_day"], "successes", "day_rank"),
        deduplicate_lookup(agents),
        scorecards,
    )
    metric_cols = [name for name in scorecards.columns if name not in AGENT_DAY_KEYS]
    return enriched.select(
        "call_day", "agentid", "agent_name", *metric_cols, F.col("day_rank").cast("int")
    )


def measure_occupancy(calls: DataFrame) -> DataFrame:
    """Compute occupancy, seconds covered by at least one call, and the longest idle gap per agent and day."""
    # Aggregating by start second limits each window partition to 86,400 rows, even for a skewed agent id.
    intervals = (
        filter_not_null(calls, "agentid", "callstartdate")
        .filter(is_conversation())
        .groupBy(
            "agentid", call_day(), second_of_day(F.col("callstartdate")).alias("begins")
        )
        .agg(F.max("callduration").alias("longest"))
        .withColumn("ends", F.col("begins") + F.col("longest"))
    )
    busy_until = F.coalesce(
        F.max("ends").over(
            preceding_window(AGENT_DAY_KEYS, ["begins"], inclusive=False)
        ),
        "begins",
    )
    return (
        intervals.withColumn("busy_until", busy_until)
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            F.expr(
                "sum(greatest(ends - greatest(begins, busy_until), 0)) AS busy_seconds"
            ),
            F.expr("max(ends) - min(begins) AS span_seconds"),
            F.expr("max(begins - busy_until) AS longest_idle_seconds"),
        )
        .withColumn("occupancy", F.col("busy_seconds") / F.col("span_seconds"))
    )


def sample_recordings(
    calls: DataFrame, recordings: DataFrame, sample_size: int = 2, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to `sample_size` distinct recordings of answered calls per agent and day.

    Files are ordered by a seeded hash, so the sample is deterministic regardless of input order or partitioning.
    """
    answered = filter_not_null(calls, "agentid", "accountcode").filter(
        is_inbound_or_outbound() & is_connected()
    )
    valid_recordings = filter_not_null(recordings, "accountcode").filter(
        has_text("recfilename")
    )
    recording_files = valid_recordings.select(
        "accountcode", to_calendar_date("eventdate").alias("call_day"), "recfilename"
    )
    call_agents = answered.select("accountcode", call_day(), "agentid").distinct()
    agent_recordings = lookup_join(
        recording_files, call_agents, ["accountcode", "call_day"], "inner"
    )
    population = agent_recordings.select(*AGENT_DAY_KEYS, "recfilename").distinct()
    sample_window = Window.partitionBy(*AGENT_DAY_KEYS).orderBy(
        F.xxhash64(F.lit(seed), *population.columns), "recfilename"
    )
    # Spark applies a limit on `row_number` before the shuffle, so each task shuffles only its top rows per group.
    sample = population.withColumn(
        "pick_no", F.row_number().over(sample_window)
    ).filter(F.col("pick_no") <= sample_size)
    sample_with_counts = sample.join(
        count_by(population, AGENT_DAY_KEYS, "population_size"), AGENT_DAY_KEYS
    )
    return sample_with_counts.select(
        *AGENT_DAY_KEYS, "pick_no", "population_size", "recfilename"
    )


def agent_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's daily metrics and rank."""
    return score_agents(
        *read_tables(spark, data_dir, "calls", "agents", "dispositions", "recordings")
    )


def agent_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each agent's working day spent on calls, counting overlapping time once."""
    return measure_occupancy(read_table(spark, data_dir, "calls"))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, reproducible sample of up to two recordings per agent and day for quality review."""
    return sample_recordings(*read_tables(spark, data_dir, "calls", "recordings"))
