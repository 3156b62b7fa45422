"""Scratch storage that is shared by all executors and survives executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ringledger.storage.files import Location, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in the shared checkpoint directory. It is deleted when the application exits."""
    return str(Location(spark, _get_checkpoint_dir(spark)).temporary_folder(prefix))


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _stored(
        rows, f"{create_scratch_folder(rows.sparkSession, 'rows')}/table", compression
    )


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Within the context, Spark deletes each step's shuffle files as soon as its table is written, so a
    multi-step job needs only enough shuffle disk space for its largest step.
    """
    step_ids = itertools.count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    with Location(spark, create_scratch_folder(spark, "steps")).staging() as folder:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield lambda rows: _stored(
                rows, f"{folder}/step-{next(step_ids)}", compression="zstd"
            )
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def _stored(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringledger-"))
    return sc.getCheckpointDir()
