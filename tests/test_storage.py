import csv
import io
import itertools
from datetime import date, datetime, time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ringledger.operators.copies import COPIES_PER_CHUNK, split_copies
from ringledger.schemas import BIGINT, TEXT, TIME, schema_of
from ringledger.storage import csv_files
from ringledger.storage.csv_files import Layout, read_csv, write_csv
from ringledger.storage.files import Location
from ringledger.storage.tables import DayPartitionedTable, KeyedTable, publish_table
from ringledger.storage.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
)
from tests.support import (
    assert_same_rows,
    create_df,
    read_delivery,
    collect_rows,
    stop_at_publication,
    list_visible_paths,
)

# Synthetic data: all strings of length 0-3 built from characters that CSV readers and writers often mishandle.
CSV_EDGE_CASE_VALUES = [
    "".join(chars)
    for length in range(4)
    for chars in itertools.product('a ,"\r\n\\#\0é', repeat=length)
]
ORDERED_LAYOUT = Layout(
    ["first", "last"], titles={"last": "Last, of all"}, order_by=["place"]
)


def create_csv_edge_case_df(spark):
    rows = [
        (value, value[::-1], index) for index, value in enumerate(CSV_EDGE_CASE_VALUES)
    ]
    return create_df(spark, "first string, last string, place int", rows).repartition(3)


@pytest.mark.parametrize("file_system_joins", [True, False])
def test_single_file_is_byte_exact(strained, tmp_path, monkeypatch, file_system_joins):
    assert not Location(strained, str(tmp_path)).can_concatenate()
    monkeypatch.setattr(Location, "can_concatenate", lambda self: file_system_joins)
    expected = io.StringIO()
    csv.writer(expected).writerows(
        [
            ORDERED_LAYOUT.header,
            *((value, value[::-1]) for value in CSV_EDGE_CASE_VALUES),
        ]
    )
    assert write_csv(
        create_csv_edge_case_df(strained),
        str(tmp_path / "a.csv"),
        ORDERED_LAYOUT,
        single_file=True,
    ) == len(CSV_EDGE_CASE_VALUES)
    assert (tmp_path / "a.csv").read_bytes() == expected.getvalue().encode()


def test_part_files_include_header_and_preserve_sort_order(strained, tmp_path):
    path = str(tmp_path / "a [1].csv")
    assert write_csv(create_csv_edge_case_df(strained), path, ORDERED_LAYOUT) == len(
        CSV_EDGE_CASE_VALUES
    )
    expected = [[value, value[::-1]] for value in CSV_EDGE_CASE_VALUES]
    assert len(list_visible_paths(path)) > 1
    assert read_delivery(path) == (ORDERED_LAYOUT.header, expected)
    assert_same_rows(collect_rows(read_csv(strained, [path], ORDERED_LAYOUT)), expected)


@pytest.mark.parametrize("first_kept", [0, 50, 100])
def test_unordered_part_files_include_header_even_if_empty(spark, tmp_path, first_kept):
    df = (
        spark.range(100, numPartitions=4)
        .filter(F.col("id") >= first_kept)
        .withColumn("gap", F.lit(None))
    )
    assert write_csv(df, str(tmp_path / "a.csv")) == 100 - first_kept
    assert read_delivery(tmp_path / "a.csv") == (
        ["id", "gap"],
        [[str(n), ""] for n in range(first_kept, 100)],
    )


@pytest.mark.parametrize("order_by", [[], ["cell"]])
def test_copies_are_expanded_and_included_in_row_count(strained, tmp_path, order_by):
    copy_counts = {"": 2, "a\r\n": 1, "b": 2 * COPIES_PER_CHUNK + 1}
    chunks_df = split_copies(
        create_df(strained, "cell string, copies int", copy_counts.items())
    )
    rows_written = write_csv(
        chunks_df,
        str(tmp_path / "a.csv"),
        Layout(["cell"], order_by=order_by, has_copies=True),
    )
    assert rows_written == sum(copy_counts.values())
    assert read_delivery(tmp_path / "a.csv")[1] == [
        [value] for value, copies in copy_counts.items() for _ in range(copies)
    ]


def test_task_retries_do_not_affect_output_or_row_count(strained, tmp_path):
    @F.udf("string")
    def fail_on_first_attempt(number):
        if number in range(999, 8000, 1000) and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(number)

    layout = Layout(
        ["number"], order_by=["id"], cells={"number": fail_on_first_attempt("id")}
    )
    assert (
        write_csv(
            strained.range(8000), str(tmp_path / "a.csv"), layout, single_file=True
        )
        == 8000
    )
    assert read_delivery(tmp_path / "a.csv") == (
        ["number"],
        [[str(number)] for number in range(8000)],
    )


def test_task_retries_during_sorted_write_do_not_affect_output(
    strained, tmp_path, monkeypatch
):
    @F.udf("string")
    def fail_on_first_attempt(text):
        if text.endswith("999") and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return text

    def flaky_as_text(*args, **kwargs):
        return original_as_text(*args, **kwargs).withColumn(
            "text", fail_on_first_attempt("text")
        )

    original_as_text = csv_files._as_text
    monkeypatch.setattr(csv_files, "_as_text", flaky_as_text)
    layout = Layout(["id"], order_by=["id"])
    assert (
        write_csv(
            strained.range(8000), str(tmp_path / "a.csv"), layout, single_file=True
        )
        == 8000
    )
    assert read_delivery(tmp_path / "a.csv") == (
        ["id"],
        [[str(number)] for number in range(8000)],
    )


def test_tie_breaking_is_independent_of_partitioning(strained, tmp_path):
    df = strained.range(300).withColumn("place", F.col("id") % 3)
    layout = Layout(["id"], order_by=["place"])
    for num_partitions in (1, 7):
        write_csv(
            df.repartition(num_partitions),
            str(tmp_path / f"{num_partitions}.csv"),
            layout,
        )
    assert read_delivery(tmp_path / "1.csv") == read_delivery(tmp_path / "7.csv")


def test_duplicate_records_are_distributed_across_part_files(strained, tmp_path):
    df = strained.range(4000, numPartitions=8).select(F.lit("same").alias("cell"))
    write_csv(df, str(tmp_path / "a.csv"), Layout(["cell"], order_by=["cell"]))
    assert (
        max(
            len(read_delivery(part_file)[1])
            for part_file in list_visible_paths(tmp_path / "a.csv")
        )
        <= 2000
    )


@pytest.mark.parametrize("publish", [write_csv, publish_table])
def test_existing_path_is_not_overwritten(spark, tmp_path, publish):
    (tmp_path / "taken").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path / "taken"))
    assert (tmp_path / "taken").read_text() == "mine"


EVENTS_SCHEMA = schema_of(name=TEXT, at=TIME, size=BIGINT)
MONDAY = datetime(2024, 1, 1, 23, 59)
TUESDAY = datetime(2024, 1, 2)


def create_events_df(spark, *rows):
    return create_df(spark, EVENTS_SCHEMA.toDDL(), rows)


def test_day_partitioned_table_overwrites_and_clears_individual_partitions(
    spark, tmp_path
):
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS_SCHEMA, "at")
    assert collect_rows(table.read()) == []
    table.append(
        create_events_df(
            spark, ("a", MONDAY, 1), ("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)
        )
    )
    table.replace_days(create_events_df(spark, ("d", TUESDAY, 4)))
    assert_same_rows(
        collect_rows(table.read()),
        [("a", MONDAY, 1), ("a", MONDAY, 1), ("d", TUESDAY, 4), ("c", None, 3)],
    )
    assert all(
        "day=2024-01-02" in path for path in table.read([TUESDAY.date()]).inputFiles()
    )

    table.replace_days(create_events_df(spark), [MONDAY.date(), None])
    assert collect_rows(table.read()) == [("d", TUESDAY, 4)]
    assert [Path(path) for path in table.unused_loads()] == list_visible_paths(
        tmp_path
    )[:1]


def test_load_is_atomic_and_idempotent(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), EVENTS_SCHEMA, "at")
    with stop_at_publication(0):
        table.append(create_events_df(spark, ("a", MONDAY, 1)), "first")
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        table.append(create_events_df(spark, ("a", MONDAY, 1)), "first")
    assert collect_rows(table.read()) == [("a", MONDAY, 1)]


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), EVENTS_SCHEMA, ["name", "at"], "at")
    table.upsert(
        create_events_df(
            spark,
            ("a", MONDAY, 1),
            (None, MONDAY, 2),
            ("c", MONDAY, None),
            ("d", TUESDAY, 4),
        )
    )
    table.upsert(
        create_events_df(spark, (None, MONDAY, None), ("c", MONDAY, None)),
        "second",
        table.read([MONDAY.date()]),
    )
    expected = [(None, MONDAY, None), ("c", MONDAY, None), ("d", TUESDAY, 4)]
    assert_same_rows(collect_rows(table.read()), expected)
    assert table.read_load("second").count() == 2

    table.compact()
    assert_same_rows(collect_rows(table.read()), expected)
    assert len(table.unused_loads()) == 2


def test_scratch_tables_are_written_to_shared_folder(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in path


def test_scratch_folder_requires_shared_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
