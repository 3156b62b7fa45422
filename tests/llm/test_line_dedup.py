import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import line_dedup
from ringledger.llm.edit_distance import is_within_edit_distance
from ringledger.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    repeated_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_rows


def is_within(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    steps = [(1, 1), (0, 1), (1, 0)]
    return (
        mismatch is None
        or max_edits > 0
        and any(
            is_within(left[mismatch + a :], right[mismatch + b :], max_edits - 1)
            for a, b in steps
        )
    )


def reference_line_dedup(rows, max_edits, characters_per_edit):
    def is_near_duplicate(left, right):
        return is_within(
            left,
            right,
            min(max_edits, min(len(left), len(right)) // characters_per_edit),
        )

    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], []
        for line_number, line in enumerate(lines):
            if split_words(line):
                removed += [line_number] * any(
                    is_near_duplicate(line, seen_line) for seen_line in seen
                )
                seen.add(line)
        yield doc_id, len(lines), len(removed), removed, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )


@pytest.mark.parametrize(
    ("max_edits", "characters_per_edit", "block_lines"),
    [(2, 16, 1024), (4, 3, 6), (0, 16, 6)],
)
def test_line_dedup_matches_reference(
    spark, max_edits, characters_per_edit, block_lines
):
    rng = random.Random(2)
    lines = generate_prose(rng, 500).split("\n") + [
        f"Posted by reader {i * 37} on a Monday" for i in range(40)
    ]
    lines.append(generate_prose(rng, 3_000).replace("\n", " "))
    lines += [lines[-1] + "!", "¡" + lines[-1] + "?"]
    for _ in range(400):
        lines.append(mutate_text(rng, rng.choice(lines), rng.randint(0, 5)))
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result = remove_repeated_lines(
        documents(spark, rows), max_edits, characters_per_edit, block_lines
    ).drop("text")
    assert_same_rows(
        collect_rows(result), reference_line_dedup(rows, max_edits, characters_per_edit)
    )


def test_finds_all_pairs_when_every_line_shares_a_segment(spark):
    rng = random.Random(3)
    reader_counts = [rng.randrange(10 ** rng.randint(7, 9)) for _ in range(900)]
    rows = list(
        enumerate(f"This page was viewed by {count} readers" for count in reader_counts)
    )
    result = remove_repeated_lines(documents(spark, rows), block_lines=500).drop("text")
    assert_same_rows(collect_rows(result), reference_line_dedup(rows, 2, 16))


def test_finds_all_pairs_when_templated_lines_are_resegmented(spark):
    rng = random.Random(4)
    templates = [
        "{} opens this line, which then goes on and on",
        "Größe {} für 日本語 pages",
        "A line that ends in {}",
    ]
    lines = [
        template.format(f"{rng.getrandbits(36):x}")
        for template in templates
        for _ in range(120)
    ]
    lines += [
        mutate_text(rng, rng.choice(lines), rng.randint(1, 4)) for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(10_000), len(lines)), lines))
    result = remove_repeated_lines(
        documents(spark, rows), characters_per_edit=14, block_lines=5
    ).drop("text")
    assert_same_rows(collect_rows(result), reference_line_dedup(rows, 2, 14))


def test_bucket_sizes_are_bounded_for_templated_lines(spark, monkeypatch):
    bucket_sizes = []
    original_tiles = line_dedup._tiles

    def spy_tiles(postings, block_lines):
        bucket_sizes.extend(size for (size,) in collect_rows(postings.select("crowd")))
        return original_tiles(postings, block_lines)

    monkeypatch.setattr(line_dedup, "_tiles", spy_tiles)
    rng = random.Random(5)
    rows = [
        (doc_id, f"This page was made for the request {rng.getrandbits(48):012x} today")
        for doc_id in range(5_000)
    ]
    assert (
        remove_repeated_lines(documents(spark, rows)).filter("n_removed > 0").isEmpty()
    )
    assert max(bucket_sizes) <= line_dedup.BLOCK_LINES


@settings(max_examples=300, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_edit_distance_matches_brute_force(left, right, max_edits):
    shorter, longer = sorted([left, right], key=len)
    symbols = np.array([*map(ord, longer + shorter), 0])
    extents = np.array([[0], [len(longer)]]), np.array(
        [[len(longer)], [len(symbols) - 1]]
    )
    assert is_within_edit_distance(
        symbols, *extents, np.array([max_edits])
    ).tolist() == [is_within(left, right, max_edits)]


def test_drops_emptied_documents_and_updates_n_chars(strained):
    rows = [
        (1, "menu\nnews", 9),
        (1, "menu\nnews", 9),
        (2, "menu\n\nsport", 11),
        (3, "news\n", 5),
        (4, None, None),
    ]
    result = drop_repeated_lines(
        create_df(
            strained,
            "doc_id long, text string, n_chars long",
            [*rows, (None, "news", 4)],
        )
    )
    assert_same_rows(
        collect_rows(result), [rows[0], rows[1], (2, "\nsport", 6), rows[4]]
    )


def test_sample_output_has_no_duplicate_lines(spark, sample_dir):
    result = repeated_lines(spark, sample_dir).toArrow().to_pydict()
    kept_lines = [
        line
        for text in result["kept_text"]
        for line in text.split("\n")
        if split_words(line)
    ]
    assert len(kept_lines) == len(set(kept_lines)) > sum(result["n_removed"]) > 0
