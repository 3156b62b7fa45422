"""Test how much data the jobs scan, replicate and shuffle in a session that treats every table as large."""

import re
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F
from ringledger.operators.skew import estimate_salt_counts, bloom_prefilter
from ringledger.plans.exports.manifests import MANIFESTS
from ringledger.plans.exports.supplements import list_recordings_once
from ringledger.plans.reports.contacts import find_callbacks, measure_repeat_calls
from ringledger.schemas import MANIFEST_TABLES
from ringledger.sources.tables import DataFrameSource, read_table
from tests.support import create_df, get_query_plan, collect_rows


class RowCountingSource(DataFrameSource):
    """A source that uses accumulators to count the rows read from each table in a data directory."""

    def __init__(self, spark, data_dir):
        tables = {role: read_table(spark, data_dir, role) for role in MANIFEST_TABLES}
        self._sizes = {role: df.count() for role, df in tables.items()}
        self._meters = {role: spark.sparkContext.accumulator(0) for role in tables}
        counting_udfs = {
            role: F.udf(lambda acc=acc: not acc.add(1), "boolean")
            for role, acc in self._meters.items()
        }
        super().__init__(
            {
                role: df.filter(counting_udfs[role].asNondeterministic()())
                for role, df in tables.items()
            }
        )

    def scans(self, *roles):
        return [self._meters[role].value / self._sizes[role] for role in roles]


@pytest.fixture
def source(strained, awkward_dir):
    return RowCountingSource(strained, awkward_dir)


@pytest.fixture
def long_histories(spark):
    """Return a source with one recorded call, broadcastable dimensions and history tables too large to broadcast."""
    session = spark.newSession()
    noon = datetime(2024, 1, 15, 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200")
    ids_df = session.range(5000)
    return DataFrameSource(
        {
            "calls": create_df(
                session, "calls", [("U1", "7", "OUT", 65, "7", noon, 1, 1, 1, "0100")]
            ),
            "recordings": create_df(
                session,
                "recordings",
                [("7", f"/store/2024/{n}.wav", noon) for n in range(100)],
            ),
            "agents": create_df(session, "agents", [(1, "Kim")]),
            "campaigns": create_df(session, "campaigns", [(1, "Help")]),
            "dispositions": create_df(
                session, "dispositions", [(1, "SUCCESS", "Done")]
            ),
            "crm_tickets": ids_df.selectExpr(
                "string(id) AS phone1", "'TK' || id AS ticketid"
            ),
            "phone_history": ids_df.selectExpr("0 AS src", "string(id) AS t1"),
            "merchant_history": ids_df.selectExpr(
                "0 AS src", "string(id) AS accountcode", "'M' || id AS merchantid"
            ),
        }
    )


def get_shuffle_columns(df):
    """Return the input column names of each shuffle in the query plan, ending with the final shuffle."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("name", MANIFESTS)
def test_entries_drop_recording_directory_and_timestamp(long_histories, name):
    entries = MANIFESTS[name].entries(long_histories)
    assert sorted(collect_rows(entries.select("recfilename"))) == sorted(
        (f"{n}.wav",) for n in range(100)
    )
    assert "eventdate" not in entries.columns


@pytest.mark.parametrize("name", MANIFESTS)
def test_history_joins_do_not_shuffle_broadcast_dimension_columns(long_histories, name):
    shuffled_columns = set().union(
        *get_shuffle_columns(MANIFESTS[name].entries(long_histories))
    )
    assert "recfilename" in shuffled_columns
    assert not shuffled_columns & {
        "agent_name",
        "campaign_name",
        "disposition_type",
        "disposition_name",
    }


@pytest.mark.parametrize(
    "job, roles",
    [
        (measure_repeat_calls, ["calls"]),
        (find_callbacks, ["calls"]),
        (
            list_recordings_once,
            ["recordings", "calls", "agents", "phone_history", "merchant_history"],
        ),
    ],
)
def test_temporal_join_scans_calls_at_most_twice(source, job, roles):
    assert collect_rows(job(*map(source.table, roles)))
    assert source.scans("calls")[0] <= 2


def test_bloom_prefilter_prunes_rows_without_shuffle(strained):
    history_df = strained.range(200_000, numPartitions=5)
    keys_df = strained.range(0, 200_000, 100)
    filtered_df = bloom_prefilter(history_df, keys_df, ["id"])
    retained_keys = {key for (key,) in collect_rows(filtered_df)}
    assert retained_keys >= set(range(0, 200_000, 100)) and len(retained_keys) < 2_020
    assert filtered_df.rdd.getNumPartitions() == 5


def test_salt_counts_scale_with_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 81 = 1, -2, id)) AS key"
    )
    salt_counts = estimate_salt_counts(df, ["key"])
    assert collect_rows(session.range(-2, 1).toDF("key").select(salt_counts)) == [
        (4,),
        (128,),
        (1,),
    ]
