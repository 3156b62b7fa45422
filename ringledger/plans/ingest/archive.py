"""Load published manifests back into a single typed table.

All three layouts use similar file names, so each file's layout is detected from its header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.durations import read_duration
from ringledger.functions.times import parse_timestamp
from ringledger.plans.exports.manifests import MANIFESTS
from ringledger.storage.csv_files import read_by_header
from ringledger.storage.tables import publish_table


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the manifests in `folder`, returning one typed row per record with its file's `layout`.

    The read fails on an unknown header or an unparseable timestamp or duration.
    """
    layouts = {name: manifest.layout for name, manifest in MANIFESTS.items()}
    return read_by_header(
        spark, folder, layouts, ["CREATED", "callDuration", "key1", "ANI", "agentID"]
    ).select(
        "layout",
        _require_parsed(parse_timestamp(F.col("CREATED")), "CREATED").alias(
            "started_at"
        ),
        _require_parsed(read_duration(F.col("callDuration")), "callDuration").alias(
            "seconds"
        ),
        F.expr("nullif(key1, '') AS accountcode"),
        F.expr("nullif(ANI, '') AS phonenumber"),
        F.expr("nullif(agentID, '') AS agent_name"),
    )


def load_archive(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the typed records of an archive to a new table, and return that table."""
    return publish_table(read_archive(spark, folder), path)


def _require_parsed(parsed: Column, raw_column: str) -> Column:
    return F.coalesce(
        parsed,
        F.raise_error(
            F.concat(F.lit(f"unreadable {raw_column} in the archive: "), raw_column)
        ),
    )
