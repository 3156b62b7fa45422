"""Helpers for preparing operator input DataFrames and appending result columns.

Every operator returns one row per input row, with the input columns first. A result column
replaces any input column of the same name; all other input columns pass through,
regardless of their names.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.llm.texts import slices
from ringledger.storage.files import literal_path

# Composite key that identifies and orders documents: the ID (nulls last), then a hash of the text.
# Rows with the same ID but different text are therefore distinct documents.
DOCUMENT_KEY = ("doc", "variant")
MISSING_ID = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), func)[0]


def make_batch_builder(schema: str) -> Callable[..., pa.RecordBatch]:
    """Return a function that tasks can call to build an Arrow batch from columns given in Spark `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(*columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, arrow_schema)

    return build_batch


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors may be unable to import."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


class OperatorInput:
    """Wraps an input DataFrame and exposes it as `rows`, with its columns aliased for the operator.

    `required_columns` maps the operator's name for each required column to its input name. All other columns
    get positional aliases to avoid collisions with intermediate columns.
    """

    def __init__(self, df: DataFrame, **required_columns: str):
        self._names = df.columns
        self._aliases = [f"_column{i}" for i in range(len(self._names))]
        for alias, name in required_columns.items():
            if name not in self._names:
                raise ValueError(f"the table has no column {name!r}")
            self._aliases[self._names.index(name)] = alias
        self.rows = df.toDF(*self._aliases)

    def result(self, df: DataFrame, *columns: str | Column) -> DataFrame:
        """Select the input columns under their original names, then `columns`. `df` must derive from `self.rows`."""
        result_names = df.select(*columns).columns
        passthrough = {
            alias: name
            for alias, name in zip(self._aliases, self._names)
            if name.lower() not in result_names
        }
        return df.select(*passthrough, *columns).toDF(
            *passthrough.values(), *result_names
        )


class Documents(OperatorInput):
    """Operator input with an integer `doc_id` and a `text` column. Adds the `DOCUMENT_KEY` columns to `rows`."""

    def __init__(self, df: DataFrame, **required_columns: str):
        super().__init__(df, doc_id="doc_id", text="text", **required_columns)
        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))
        self.rows = self.rows.withColumns(
            {"doc": doc_id, "variant": F.xxhash64("text")}
        )
        self.texts = self.rows.select(*DOCUMENT_KEY, "text")

    def joined(self, results_df: DataFrame) -> DataFrame:
        """Left join `rows` to a materialized table with at most one row per document. Spark splits skewed partitions."""
        return self.rows.join(results_df, list(DOCUMENT_KEY), "left")


def with_computed_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Append the columns in `schema` by calling `compute` on small Arrow slices of `df`, which must include `text`."""
    build_batch = make_batch_builder(schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(batch):
                computed = build_batch(*compute(chunk))
                yield pa.record_batch(
                    chunk.columns + computed.columns,
                    pa.schema([*chunk.schema, *computed.schema]),
                )

    return df.mapInArrow(
        append_columns, StructType(df.schema.fields + StructType.fromDDL(schema).fields)
    )
