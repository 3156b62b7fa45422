"""Declared schemas of the call centre's source tables.

The sources have no keys or constraints: any value may be null and any row may be duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CALLS = schema_of(
    uniqueid=TEXT,
    accountcode=TEXT,
    calltype=TEXT,
    callduration=BIGINT,
    phonenumber=TEXT,
    callstartdate=TIME,
    agentid=BIGINT,
    campid=BIGINT,
    dispoid=BIGINT,
    dnis=TEXT,
)
CALL_FEED = schema_of(
    feedid=BIGINT,
    receivedat=TIME,
    uniqueid=TEXT,
    accountcode=TEXT,
    calltype=TEXT,
    callduration=TEXT,
    phonenumber=TEXT,
    callstartdate=TEXT,
    agentid=BIGINT,
    campid=BIGINT,
    dispoid=BIGINT,
    dnis=TEXT,
)
RECORDINGS = schema_of(accountcode=TEXT, recfilename=TEXT, eventdate=TIME)

SCHEMAS = {
    "calls": CALLS,
    "recordings": RECORDINGS,
    "call_feed": CALL_FEED,
    "agents": schema_of(id=BIGINT, name=TEXT),
    "campaigns": schema_of(id=BIGINT, name=TEXT),
    "dispositions": schema_of(id=BIGINT, type=TEXT, name=TEXT),
    "crm_tickets": schema_of(phone1=TEXT, ticketid=TEXT),
    "phone_history": schema_of(src=INT, t1=TEXT),
    "merchant_history": schema_of(src=INT, accountcode=TEXT, merchantid=TEXT),
    "deliveries": schema_of(deliveryid=BIGINT, reportday=DateType(), publishedat=TIME),
    "delivered_records": schema_of(
        deliveryid=BIGINT,
        accountcode=TEXT,
        filename=TEXT,
        ticketid=TEXT,
        direction=TEXT,
        seconds=BIGINT,
        phonenumber=TEXT,
        created=TIME,
        agent=TEXT,
        t1=TEXT,
        campaign=TEXT,
        disposition=TEXT,
    ),
}

# Source tables for the manifests. Excludes the corrections feed and the log of past exports.
MANIFEST_TABLES = [
    name
    for name in SCHEMAS
    if name not in ("call_feed", "deliveries", "delivered_records")
]

# The event time column of each fact table.
TIME_COLUMNS = {"calls": "callstartdate", "recordings": "eventdate"}

# Number of source tables unioned into each history table; `src` identifies a row's source table.
HISTORY_TABLE_COUNTS = {"phone_history": 7, "merchant_history": 10}

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, BIGINT]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the declared columns, raising `SchemaMismatch` if any is missing or has an incompatible type.

    Column names are matched case-insensitively, extra columns are dropped and narrower integers are widened.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    errors = []
    for expected in schema:
        field = actual_fields.get(expected.name)
        if field is None:
            errors.append(f"{expected.name} is missing")
        elif not _is_compatible_type(field.dataType, expected.dataType):
            errors.append(
                f"{expected.name} is {field.dataType.simpleString()}, not {expected.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(
            f"{source_name} does not fit its declared schema: {'; '.join(errors)}"
        )
    if df.schema == schema:
        return df
    return df.select(
        *(
            F.col(actual_fields[field.name].name).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and declared in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(declared)
    return actual == declared
