"""CSV I/O in the downstream consumers' dialect: UTF-8, a header, CRLF, minimal quoting and doubled quotes.

Spark's CSV writer converts a line feed inside a field to CRLF, so records are built as column
expressions and written as text. A CSV is either a single file or a folder of part files that each
have a header and whose names sort in record order.
"""

import csv
import io
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import format_csv_record, quoted_name
from ringledger.operators.copies import COPIES_PER_CHUNK, explode_copies
from ringledger.operators.relational import project_layout
from ringledger.operators.skew import shuffle_partitions
from ringledger.schemas import TEXT, schema_of
from ringledger.storage.files import Location, literal_path

LINE_END = "\r\n"

# With these options Spark's CSV reader returns every field exactly as it was written.
_DIALECT = {
    "header": True,
    "multiLine": True,
    "lineSep": LINE_END,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_TEXT_OPTIONS = {"lineSep": LINE_END, "compression": "none", "maxRecordsPerFile": 0}

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Layout:
    """Column layout of a CSV.

    `titles` renames columns in the header, and `order_by` lists the input columns to sort by. `cells`
    holds expressions for derived columns; these are evaluated before the sort, since a serialised
    record is smaller to shuffle than its separate values. With `has_copies`, the input rows are
    chunks from `split_copies`, each of which expands to `copies` identical records.
    """

    columns: Sequence[str]
    titles: Mapping[str, str] = field(default_factory=dict)
    order_by: Sequence[str] = ()
    cells: Mapping[str, Column] = field(default_factory=dict)
    has_copies: bool = False

    @property
    def header(self) -> list[str]:
        """The column names as they appear in the header."""
        return [self.titles.get(name, name) for name in self.columns]

    @property
    def header_line(self) -> str:
        """The CSV-formatted header, without its line terminator."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=LINE_END).writerow(self.header)
        return buffer.getvalue().removesuffix(LINE_END)

    def all_cells(self) -> dict[str, Column]:
        """Return the expression for every column, in output order."""
        return {
            name: self.cells[name] if name in self.cells else F.col(quoted_name(name))
            for name in self.columns
        }

    def project(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per record, with the layout's columns as strings followed by the `keep` columns."""
        if self.has_copies:
            return explode_copies(
                project_layout(rows, self.all_cells(), [*keep, "copies"])
            )
        return project_layout(rows, self.all_cells(), keep)


def write_csv(
    rows: DataFrame, path: str, layout: Layout | None = None, single_file: bool = False
) -> int:
    """Atomically write rows as a CSV to a path that does not exist yet, and return the record count.

    The header is written even for empty input. If the job fails, nothing is created at the path.
    """
    target = Location(rows.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    with target.parent.staging() as staging:
        [(staged, record_count)] = stage_csvs(
            rows, layout or Layout(rows.columns), F.lit(0), 1, staging, single_file
        )
        staged.move_to(target)
    return record_count


def read_csv(spark: SparkSession, paths: Sequence[str], layout: Layout) -> DataFrame:
    """Read CSVs that share a layout as string columns. Fails on a header mismatch or a malformed record."""
    if not paths:
        return spark.range(0).select(
            *(F.lit("").alias(name) for name in layout.columns)
        )
    reader = spark.read.schema(schema_of(**dict.fromkeys(layout.header, TEXT)))
    df = reader.options(**_DIALECT, enforceSchema=False, mode="FAILFAST").csv(
        list(map(literal_path, paths))
    )
    return df.toDF(*layout.columns).fillna("")


def read_by_header(
    spark: SparkSession,
    folder: str,
    layouts: Mapping[str, Layout],
    columns: Sequence[str],
) -> DataFrame:
    """Recursively read `columns` from all CSVs in a folder, detecting each file's `layout` from its header.

    Each file is read once, sequentially, by a task that forward-fills the detected layout onto its
    records. Fails on an unrecognised header or a record with more fields than its header.
    """
    width = max(len(layout.columns) for layout in layouts.values()) + 1
    raw_columns = [f"cell{index}" for index in range(width)]
    reader = spark.read.schema(schema_of(**dict.fromkeys(raw_columns, TEXT)))
    lines = reader.options(
        **_DIALECT | {"header": False}, recursiveFileLookup=True
    ).csv(literal_path(folder))
    headers = F.array(
        *(F.lit([*layout.header, *[""] * width][:width]) for layout in layouts.values())
    )
    fields = [F.coalesce(column, F.lit("")).alias(column) for column in raw_columns]
    required_indices = {
        layout.columns.index(name) for layout in layouts.values() for name in columns
    }
    required_indices |= {len(layout.columns) for layout in layouts.values()}
    indexed_df = lines.select(
        "_metadata.file_path",
        F.array_position(headers, F.array(*fields)).alias("layout"),
        *(fields[index] for index in sorted(required_indices)),
    )
    names = list(layouts)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def forward_fill_layouts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_path, layout_ids = None, [0]
        for batch in batches:
            paths = batch["file_path"]
            is_header = np.append(
                paths[0].as_py() != last_path, pc.not_equal(paths[1:], paths[:-1])
            )
            last_path = paths[-1].as_py()
            layout_ids = np.append(layout_ids[-1], batch["layout"].filter(is_header))
            for path in paths.filter(is_header).filter(layout_ids[1:] == 0):
                raise ValueError(
                    f"{unquote(path.as_py())} has the header of none of the layouts {', '.join(names)}"
                )
            filled_batch = batch.set_column(
                1, "layout", pa.array(layout_ids[np.cumsum(is_header)])
            )
            yield filled_batch.drop_columns("file_path").filter(~is_header)

    def field_at(get_index: Callable[[Layout], int]) -> Column:
        return F.elt(
            F.col("layout").cast("int"),
            *(raw_columns[get_index(layout)] for layout in layouts.values()),
        )

    is_valid = field_at(lambda layout: len(layout.columns)) == ""
    name = F.when(is_valid, F.lit(names)[F.col("layout") - 1]).otherwise(
        F.raise_error("a record has too many cells")
    )
    df = indexed_df.mapInArrow(
        forward_fill_layouts, indexed_df.drop("file_path").schema.toNullable()
    )
    return df.select(
        name.alias("layout"),
        *(field_at(lambda x: x.columns.index(col)).alias(col) for col in columns),
    )


def stage_csvs(
    rows: DataFrame,
    layout: Layout,
    slot: Column,
    num_slots: int,
    staging: Location,
    single_file: bool = False,
) -> list[tuple[Location, int]]:
    """Write `num_slots` CSVs in one job, routing each row by `slot`, its zero-based output index.

    Returns each CSV's location in `staging` and its record count. Single-file output is also sorted
    and written in parallel, then concatenated by the file system; without concat support, each CSV
    is written by one task. No records pass through the driver.
    """
    copies = F.col("copies") if layout.has_copies else F.lit(1)
    sort_keys = {
        f"_order{index}": F.col(name) for index, name in enumerate(layout.order_by)
    }
    routed_df = rows.withColumns({"_slot": slot, "_copies": copies, **sort_keys})
    projected_df = project_layout(
        routed_df, layout.all_cells(), keep=["_slot", "_copies", *sort_keys]
    )
    lines = projected_df.select(
        *sort_keys,
        "_slot",
        "_copies",
        format_csv_record(layout.columns).alias("_record"),
    )
    if num_slots > 1 or layout.order_by or single_file:
        lines = _partition_and_sort(
            lines,
            num_slots,
            list(sort_keys),
            one_task_each=single_file and not staging.can_concatenate(),
        )

    # Count after the sort, because range partitioning evaluates its input a second time to sample it.
    counter = _RecordCounter(num_slots)
    lines = counter.watch(lines)
    text_df = _as_text(lines, layout, header_in_every_part=not single_file)
    folders = [staging / "parts" / f"_slot={index}" for index in range(num_slots)]
    if num_slots > 1:
        text_df.write.partitionBy("_slot").options(**_TEXT_OPTIONS).text(
            str(staging / "parts")
        )
    else:
        text_df.drop("_slot").write.options(**_TEXT_OPTIONS).text(str(folders[0]))
    return list(
        zip(
            (_finalise_output(folder, layout, single_file) for folder in folders),
            counter.records(),
        )
    )


class _RecordCounter:
    """Counts the records in each CSV during the write.

    One sum per CSV would cost O(num_slots) per row. A frequency sketch over (slot, copies) pairs costs
    O(1) per row, and is exact because it is sized to hold every possible pair.
    """

    _BASE = COPIES_PER_CHUNK + 1

    def __init__(self, num_slots: int):
        self._slots = num_slots
        self._observation = Observation()

    def watch(self, lines: DataFrame) -> DataFrame:
        max_pairs = self._slots * self._BASE
        sketch = f"approx_top_k(_slot * {self._BASE} + _copies, {max_pairs}, {2 * max_pairs})"
        return lines.observe(self._observation, F.expr(f"to_json({sketch}) AS pairs"))

    def records(self) -> list[int]:
        counts = [0] * self._slots
        for pair in json.loads(self._observation.get["pairs"]):
            slot, copies = divmod(pair["item"], self._BASE)
            counts[slot] += copies * pair["count"]
        return counts


def _partition_and_sort(
    lines: DataFrame, num_slots: int, order_by: Sequence[str], one_task_each: bool
) -> DataFrame:
    """Repartition and sort rows by output CSV, starting each with a header placeholder row (`_copies` = 0)."""
    headers_df = lines.sparkSession.range(num_slots, numPartitions=1).selectExpr(
        "int(id) AS _slot", "0 AS _copies"
    )
    combined_df = lines.unionByName(headers_df, allowMissingColumns=True)
    # The record hash is a deterministic tie-breaker.
    sort_keys = [
        "_slot",
        F.col("_copies") > 0,
        *map(F.asc_nulls_last, order_by),
        F.xxhash64("_record"),
    ]
    if one_task_each:
        return combined_df.repartitionById(num_slots, "_slot").sortWithinPartitions(
            *sort_keys
        )
    # Salt with the source partition id so that identical rows can span several range partitions.
    salted_df = combined_df.withColumn("_origin", F.spark_partition_id())
    num_partitions = shuffle_partitions(lines.sparkSession)
    if num_slots >= num_partitions:
        # Coalescing small partitions would save few files here and leave one task to open them all.
        return salted_df.repartitionByRange(
            num_partitions, *sort_keys, "_origin"
        ).sortWithinPartitions(*sort_keys)
    return salted_df.repartitionByRange(*sort_keys, "_origin").sortWithinPartitions(
        *sort_keys
    )


def _as_text(lines: DataFrame, layout: Layout, header_in_every_part: bool) -> DataFrame:
    """Render records as text, with a header at the start of each CSV and, optionally, each partition's part file."""
    # The id needs its own column: inside a conditional branch it would count only the rows that take that branch.
    records_df = lines.withColumn("_id", F.monotonically_increasing_id())
    text = F.concat(
        F.repeat(F.concat("_record", F.lit(LINE_END)), F.col("_copies") - 1), "_record"
    )
    text = F.when(F.col("_copies") == 1, F.col("_record")).otherwise(text)
    if header_in_every_part:
        is_partition_start = F.col("_id") % _IDS_PER_PARTITION == 0
        text = F.when(
            is_partition_start, F.concat(F.lit(layout.header_line + LINE_END), text)
        ).otherwise(text)
    return records_df.select(
        "_slot",
        F.when(F.col("_copies") == 0, layout.header_line).otherwise(text).alias("text"),
    )


def _finalise_output(folder: Location, layout: Layout, single_file: bool) -> Location:
    """Assemble the task output into a single file or a folder of ordered part files."""
    names = [name for name in folder.names() if name.startswith("part-")]
    parts = [
        folder / name
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]
    # Spark writes a file for the first partition even if it is empty, in which case the file has no header.
    if parts[0].size() == 0:
        if single_file:
            parts.pop(0)
        else:
            parts[0].write_text(layout.header_line + LINE_END)

    if not single_file:
        # Spark pads part numbers to five digits, so names sort in record order only up to 100,000 tasks.
        for index, part in enumerate(
            parts if [part.name for part in parts] != names else []
        ):
            part.move_to(folder / f"part-{index:09d}.txt")
        return folder
    if len(parts) == 1:
        return parts[0]
    merged_file = folder / "whole.csv"
    merged_file.concatenate(parts)
    return merged_file
