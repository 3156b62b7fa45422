"""Data quality checks for the source tables, which enforce no key or format constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import normalise_phone, quoted_name
from ringledger.operators.relational import count_by, filter_not_null, union_tables
from ringledger.operators.skew import lookup_join
from ringledger.schemas import BIGINT, INT, MANIFEST_TABLES, TEXT, TIME
from ringledger.sources.tables import read_table, read_tables
from ringledger.storage.workspace import materialize

# Maps each lookup table to its foreign key column in `calls`.
FOREIGN_KEYS = {"agents": "agentid", "campaigns": "campid", "dispositions": "dispoid"}

# Profile values in their native type, since casting numbers and timestamps to strings is slow.
_VALUE_FIELDS = {"text": [TEXT], "number": [INT, BIGINT], "moment": [TIME]}


def check_lookup_integrity(
    calls: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find orphaned foreign keys in `calls` and duplicate ids in the lookup tables."""
    id_columns = ", ".join(f"'{name}', {FOREIGN_KEYS[name]}" for name in lookups)
    call_keys = calls.selectExpr(
        f"stack({len(lookups)}, {id_columns}) AS (lookup_table, lookup_id)",
        "callstartdate",
    )
    lookup_keys = [
        table.select(
            F.lit(name).alias("lookup_table"),
            F.col("id").alias("lookup_id"),
            F.lit(1).alias("listed"),
        )
        for name, table in lookups.items()
    ]
    all_keys = call_keys.unionByName(
        union_tables(lookup_keys, lookup_keys[0].columns), allowMissingColumns=True
    )
    key_stats = (
        filter_not_null(all_keys, "lookup_id")
        .groupBy("lookup_table", "lookup_id")
        .agg(
            F.expr(
                "CASE WHEN count(listed) = 0 THEN 'missing' WHEN count(listed) > 1 THEN 'repeated' END AS problem"
            ),
            F.count("listed").alias("lookup_rows"),
            F.count_if(F.isnull("listed")).alias("call_count"),
            F.min("callstartdate").alias("first_call"),
            F.max("callstartdate").alias("last_call"),
        )
    )
    return filter_not_null(key_stats, "problem")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, empty, distinct and most-frequent-value counts per column, scanning each table once."""
    labels, unpivoted = [], []
    for name, table in tables.items():
        unpivoted.append(_unpivot_columns(table, first_position=len(labels)))
        labels += [
            f"({len(labels) + index}, '{name}', '{column}')"
            for index, column in enumerate(table.columns)
        ]
    group_columns = unpivoted[0].columns
    profiles = (
        count_by(union_tables(unpivoted, group_columns), group_columns, "copies")
        .withColumn(
            "present",
            F.expr("text IS NOT NULL OR number IS NOT NULL OR moment IS NOT NULL"),
        )
        .groupBy("position")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(if(present, 0, copies)) AS null_count"),
            F.expr("sum(if(text = '', copies, 0)) AS empty_count"),
            F.count_if("present").alias("distinct_count"),
            F.expr("max(if(present, copies, 0)) AS top_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    labels_df = profiles.sparkSession.sql(
        f"VALUES {', '.join(labels)} AS labels (position, table_name, column_name)"
    )
    count_columns = [name for name in profiles.columns if name.endswith("_count")]
    return (
        labels_df.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def find_format_mismatches(
    calls: DataFrame, phone_history: DataFrame, crm_tickets: DataFrame
) -> DataFrame:
    """Count, per call phone number and source table, the rows that match only after normalising to ten digits."""
    phones = [
        calls,
        phone_history.selectExpr("t1 AS phonenumber"),
        crm_tickets.selectExpr("phone1 AS phonenumber"),
    ]
    count_columns = ["call_count", "in_history", "in_crm"]
    format_counts = materialize(
        union_tables(phones, ["phonenumber"], position="origin")
        .groupBy("phonenumber")
        .agg(
            *(
                F.count_if(F.col("origin") == origin).alias(name)
                for origin, name in enumerate(count_columns)
            )
        )
        .withColumn("normal_form", normalise_phone(F.col("phonenumber")))
    )
    phone_totals = format_counts.groupBy("normal_form").agg(
        F.count("*").alias("spellings"),
        F.sum("in_history").alias("all_history"),
        F.sum("in_crm").alias("all_crm"),
    )
    stack_expr = "stack(2, 'phone_history', all_history, in_history, 'crm_tickets', all_crm, in_crm)"
    return (
        lookup_join(
            format_counts.filter("call_count > 0"),
            phone_totals.filter("spellings > 1"),
            ["normal_form"],
            "inner",
        )
        .selectExpr("*", f"{stack_expr} AS (source_table, alike_rows, exact_rows)")
        .withColumn("missed_rows", F.col("alike_rows") - F.col("exact_rows"))
        .filter("missed_rows > 0")
        .select(
            "phonenumber",
            "source_table",
            "normal_form",
            "missed_rows",
            "exact_rows",
            "call_count",
        )
    )


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the agent, campaign and disposition ids that cause blank fields or join fan-out in the manifests."""
    lookups = {name: read_table(spark, data_dir, name) for name in FOREIGN_KEYS}
    return check_lookup_integrity(read_table(spark, data_dir, "calls"), lookups)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column that the manifests read."""
    return profile_columns(
        {role: read_table(spark, data_dir, role) for role in MANIFEST_TABLES}
    )


def phone_format_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the history and CRM matches that the manifests miss only because of phone number formatting."""
    return find_format_mismatches(
        *read_tables(spark, data_dir, "calls", "phone_history", "crm_tickets")
    )


def _unpivot_columns(table: DataFrame, first_position: int) -> DataFrame:
    """Unpivot to one row per value, with its column's `position` and the value in the matching `_VALUE_FIELDS` field."""
    stack_args = []
    for position, column in enumerate(table.schema, first_position):
        fields = [
            quoted_name(column.name) if column.dataType in types else "NULL"
            for types in _VALUE_FIELDS.values()
        ]
        if set(fields) == {"NULL"}:
            raise TypeError(
                f"cannot profile {column.name}, which is {column.dataType.simpleString()}"
            )
        stack_args += [str(position), *fields]
    stack_expr = f"stack({len(table.columns)}, {', '.join(stack_args)})"
    return table.select(F.expr(stack_expr).alias("position", *_VALUE_FIELDS))
