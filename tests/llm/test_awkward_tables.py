"""Contract tests for every operator and pipeline stage: empty tables, nulls, duplicates and column name collisions."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ringledger.llm.decontamination import find_contamination
from ringledger.llm.jaccard_join import jaccard_join
from ringledger.llm.line_dedup import remove_repeated_lines
from ringledger.llm.personal_data import find_personal_data
from ringledger.llm.quality_rules import judge_quality
from ringledger.llm.source_mixing import standard_mix
from ringledger.llm.substring_dedup import remove_repeated_passages
from ringledger.llm.suffix_dedup import remove_repeated_bytes
from ringledger.llm.toxicity import score_toxicity, train_toxicity
from ringledger.llm.url_filter import SITE_RULES, filter_urls
from tests.llm.corpora import generate_prose
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "doc_id long, text string, source string, url string, is_bad boolean"

# Column names that the operators use internally, plus names that need quoting or are duplicated.
EXTRA_COLUMNS = [
    "doc",
    "variant",
    "home",
    "first",
    "lines",
    "words",
    "runs",
    "stratum",
    "_column0",
]
EXTRA_COLUMNS += ["a.b `c`", "x", "x"]

# Each operator, keyed by one of its result columns.
OPERATORS = {
    "n_links": jaccard_join,
    "kept": judge_quality,
    "item_ids": lambda df: find_contamination(
        df, df.selectExpr("doc_id item_id", "left(text, 99) text")
    ),
    "removed_lines": remove_repeated_lines,
    "verdict": lambda df: filter_urls(df, SITE_RULES),
    "score": lambda df: score_toxicity(
        df, train_toxicity(df, df.filter("is_bad"), prior=0.3)
    ),
    "kept_text": remove_repeated_passages,
    "spans": find_personal_data,
    "taken": standard_mix,
    "kept_bytes": remove_repeated_bytes,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    duplicate = (1, generate_prose(rng, 80), "a", "http://a.com/1", True)
    very_long = (
        2,
        generate_prose(rng, 150_000),
        "a",
        "http://a.com/" + "x" * 50_000,
        False,
    )
    one_long_word = (3, "y" * 300_000, None, None, None)
    return [
        duplicate,
        duplicate,
        very_long,
        (None,) * 5,
        (None,) * 5,
        (3, "", "", "", None),
        one_long_word,
    ]


def with_extra_columns(df, *additional_names):
    return df.select(
        "*",
        *(
            F.lit(f"mine {name}").alias(name)
            for name in [*EXTRA_COLUMNS, *additional_names]
        ),
    )


@pytest.mark.parametrize("result_column", OPERATORS)
def test_operator_returns_result_per_row_and_preserves_other_columns(
    spark, rows, result_column
):
    result = OPERATORS[result_column](
        with_extra_columns(create_df(spark, SCHEMA, rows), result_column)
    )
    passthrough_count = len(rows[0]) + len(EXTRA_COLUMNS)
    assert (
        result.columns[len(rows[0]) : passthrough_count] == EXTRA_COLUMNS
        and result.columns.count(result_column) == 1
    )
    actual = result.collect()
    assert_same_rows(
        [row[:passthrough_count] for row in actual],
        [(*row, *(f"mine {n}" for n in EXTRA_COLUMNS)) for row in rows],
    )
    assert all(
        row[result_column] not in (None, f"mine {result_column}") for row in actual
    )
    assert len({repr(row) for row in actual if row.doc_id == 1}) == 1


@pytest.mark.parametrize("result_column", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, result_column):
    assert (
        OPERATORS[result_column](create_df(spark, SCHEMA, []))
        .select(result_column)
        .collect()
        == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, rows, name, stage):
    expected_ids = {
        "quality_rules": [1, 1, 2],
        "near_duplicates": [1, 2, None, 3, 3],
        "source_mixing": [1, 1, 1, 1, 2, 3, 3, None, None, None, None],
    }
    df = with_extra_columns(create_df(spark, SCHEMA, rows))
    result = stage(spark, df, sample_dir)
    assert result.dtypes[: len(df.columns)] == df.dtypes
    assert name == "source_mixing" or result.columns == df.columns
    assert_same_rows(
        collect_rows(result.select("doc_id")),
        zip(expected_ids.get(name, [row[0] for row in rows])),
    )
    assert stage(spark, create_df(spark, SCHEMA, []), sample_dir).collect() == []
