"""Structured Streaming reader for Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.schemas import SCHEMAS
from ringledger.sources.tables import table_path
from ringledger.storage.files import Location, literal_path

# Cap the input per micro-batch so that a large backlog is processed and committed incrementally.
BATCH_BYTES = 64 * 2**30


def stream_table(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table from a data folder using its declared schema, picking up new files as they arrive."""
    path = table_path(folder, table_name)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    # Spark's file stream source requires a plain path to be a directory; a glob can also match a single file.
    pattern = f"{literal_path(path[:-1])}[{path[-1]}]"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
