"""Tests for Parquet and JDBC sources. JDBC uses Derby, which ships with Spark and runs embedded in its JVM."""

import re
from contextlib import contextmanager
from datetime import date, time

import pytest
from pyspark.sql import functions as F
from ringledger.plans.exports.expected_sql import PRIOR_DAY_MANIFEST_SQL
from ringledger.schemas import SCHEMAS, SchemaMismatch
from ringledger.sources.tables import DataFrameSource, ParquetSource, read_table
from tests.support import create_df, collect_rows

DAY = date(2024, 1, 15)


@contextmanager
def machine_zone(spark, name):
    jvm_timezone = spark._jvm.java.util.TimeZone
    original_timezone = jvm_timezone.getDefault()
    jvm_timezone.setDefault(jvm_timezone.getTimeZone(name))
    try:
        yield
    finally:
        jvm_timezone.setDefault(original_timezone)


@pytest.fixture(scope="module")
def database(spark, awkward_dir):
    url = "jdbc:derby:memory:switch;create=true"
    with machine_zone(spark, "UTC"):
        for role in SCHEMAS:
            df = read_table(spark, awkward_dir, role)
            df.toDF(*map(str.upper, df.columns)).withColumn(
                "UNUSED", F.lit(1)
            ).write.jdbc(url, role)
    history_df = read_table(spark, awkward_dir, "phone_history")
    for name, predicate in [("desk_a", "src < 3"), ("desk_b", "src >= 3")]:
        history_df.filter(predicate).drop("src").write.jdbc(url, name)
    return url


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    create_df(spark, "id string, kind string", []).write.parquet(
        str(tmp_path / "agents.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="id is string, not bigint; name is missing"
    ):
        ParquetSource(spark, str(tmp_path), verify=True).table("agents")


def test_source_accepts_narrower_integers_mixed_case_and_extra_columns(spark):
    agents_df = DataFrameSource(
        {"agents": create_df(spark, "extra int, NAME string, Id int", [(0, "Kim", 1)])}
    ).table("agents")
    assert (agents_df.schema, collect_rows(agents_df)) == (
        SCHEMAS["agents"],
        [(1, "Kim")],
    )


@pytest.mark.parametrize(
    "tables", [{"cals": "x"}, {"calls": ["x", "y"]}, {"phone_history": []}]
)
def test_rejects_invalid_table_mapping(spark, tables):
    with pytest.raises(ValueError):
        ParquetSource(spark, "anywhere", tables)
