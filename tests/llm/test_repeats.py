"""Tests for word n-gram and byte-level substring deduplication."""

import hashlib
import os
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import spill
from ringledger.llm.induced_sort import iter_sorted_suffixes
from ringledger.llm.substring_dedup import (
    REPEATED_PASSAGES_SQL,
    remove_repeated_passages,
    repeated_passages,
)
from ringledger.llm.suffix_dedup import remove_repeated_bytes, repeated_byte_strings
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    generate_corpus_with_duplicates,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_ngram_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def reference_substring_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(text[start : start + length])
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                removed_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(byte for byte, flag in zip(text, removed_mask) if not flag)
        yield doc_id, len(text), sum(removed_mask), sum(
            flag for flag, _ in groupby(removed_mask)
        ), kept_bytes


@pytest.mark.parametrize(("width", "max_bucket_bytes"), [(20, 1 << 24), (7, 300)])
def test_passage_dedup_matches_reference(spark, width, max_bucket_bytes):
    rows = generate_corpus_with_duplicates()
    result = remove_repeated_passages(documents(spark, rows), width, max_bucket_bytes)
    actual = [
        (*counts, split_words(kept_text))
        for *counts, kept_text in collect_rows(result.drop("text", "removed_spans"))
    ]
    assert_same_rows(actual, reference_ngram_dedup(rows, width))


def test_preserves_whitespace_and_treats_duplicate_rows_as_one_document(strained):
    rows = [(1, "a b"), (1, "a b"), (2, "x\ny a b\nz"), (3, "a b  c"), (None, " a b ")]
    result = remove_repeated_passages(documents(strained, rows), words=2).select(
        "doc_id", "kept_text"
    )
    assert_same_rows(
        collect_rows(result),
        [(1, "a b"), (1, "a b"), (2, "x\ny\nz"), (3, "c"), (None, "  ")],
    )


def test_sample_passages_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        repeated_passages(spark, sample_dir), sample_dir, REPEATED_PASSAGES_SQL
    )


@pytest.mark.parametrize(
    ("length", "memory_bytes", "max_bucket_bytes"),
    [(200, 1 << 24, 1 << 24), (31, 1 << 17, 400)],
)
def test_byte_dedup_matches_reference(spark, length, memory_bytes, max_bucket_bytes):
    rows = generate_corpus_with_duplicates(1)
    rows += [
        rows[7],
        (None, rows[8][1]),
        (rows[9][0], "another text under the same id"),
    ]
    result = remove_repeated_bytes(
        documents(spark, rows), length, memory_bytes, max_bucket_bytes
    )
    actual_df = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert_same_rows(collect_rows(actual_df), reference_substring_dedup(rows, length))


def test_sample_byte_dedup_matches_reference(spark, sample_dir):
    rows = zip(
        *pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in reference_substring_dedup(rows, 200)
    ]
    assert_same_rows(collect_rows(repeated_byte_strings(spark, sample_dir)), expected)


def assert_suffix_array_correct(text: bytes, max_lcp: int, memory_bytes: int):
    blocks = list(
        iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, memory_bytes)
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_lcp] for start in expected_order]
    assert [
        position for positions, _ in blocks for position in positions
    ] == expected_order
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert [lcp for _, lcps in blocks for lcp in lcps] == expected_lcps


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"aaaaaaa", b"abab", b"cba", b"\x00", b"\xff", b"banana"]
        ),
        max_size=40,
    ),
    st.sampled_from([1, 3, 200]),
    st.sampled_from([64, 4096, 1 << 20]),
)
def test_induced_sort_matches_naive_suffix_sort(fragments, max_lcp, memory_bytes):
    assert_suffix_array_correct(b"".join(fragments), max_lcp, memory_bytes)


def test_induced_sort_spills_when_text_exceeds_memory_limit(monkeypatch):
    spill_files, open_file = [], spill._spill_file
    monkeypatch.setattr(
        spill, "_spill_file", lambda: spill_files.append(open_file()) or spill_files[-1]
    )
    half = np.random.default_rng(0).integers(97, 101, 4_000, np.uint8).tobytes()
    assert_suffix_array_correct(half + half, 300, memory_bytes=4_096)
    assert len(spill_files) > 10 and all(file.closed for file in spill_files)
