"""Call-centre business rules as column expressions over the `calls` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.text import has_text
from ringledger.functions.times import HOUR, to_calendar_date

# Call type codes written by the phone switch, and their display labels in manifests.
INBOUND = "IN"
OUTBOUND = "OUT"
TRANSFER = "TRANSFER"
CALL_TYPE_LABELS = {INBOUND: "INBOUND", OUTBOUND: "OUTBOUND"}

# Disposition type of a successful call.
SUCCESS = "SUCCESS"

# Longer calls are treated as stuck lines rather than conversations.
MAX_CALL_SECONDS = 4 * HOUR


def call_type_label(calltype: Column) -> Column:
    """Map `IN` and `OUT` to their display labels; other call types pass through."""
    label = calltype
    for code, display_name in CALL_TYPE_LABELS.items():
        label = F.when(calltype == code, display_name).otherwise(label)
    return label


def call_day() -> Column:
    """Return the call's start date, aliased as `call_day`."""
    return to_calendar_date("callstartdate").alias("call_day")


def is_inbound() -> Column:
    """Check whether the call is from the customer to the call centre."""
    return F.col("calltype") == INBOUND


def is_outbound() -> Column:
    """Check whether the call is from the call centre to the customer."""
    return F.col("calltype") == OUTBOUND


def is_inbound_or_outbound() -> Column:
    """Check whether the call is inbound or outbound, as opposed to a transfer, conference or manual dial."""
    return F.col("calltype").isin(INBOUND, OUTBOUND)


def is_missed() -> Column:
    """Check whether the call is inbound and no agent answered it."""
    return is_inbound() & F.col("agentid").isNull()


def is_connected() -> Column:
    """Check whether the call was answered, i.e. has a positive duration."""
    return F.col("callduration") > 0


def is_conversation() -> Column:
    """Check whether the call was answered and lasted at most `MAX_CALL_SECONDS`, which excludes stuck lines."""
    return F.col("callduration").between(1, MAX_CALL_SECONDS)


def has_phone_and_start_time() -> Column:
    """Check whether the call has the phone number and start time required for a per-phone timeline."""
    return has_text("phonenumber") & F.col("callstartdate").isNotNull()


def talk_seconds() -> Column:
    """Return the call duration if positive, otherwise 0."""
    return F.greatest("callduration", F.lit(0))
