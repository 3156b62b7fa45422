import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ringledger.llm import jaccard_join as module
from ringledger.llm.jaccard_join import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    bitmap_signatures,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from tests.llm.corpora import (
    ascii_lower,
    assert_matches_corpus_sql,
    documents,
    mutate_text,
    generate_prose,
    generate_corpus_with_duplicates,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_jaccard_join(rows, width, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        )

    adjacency = {
        src: {
            dst
            for dst in shingles
            if dst != src and is_similar(shingles[src], shingles[dst])
        }
        for src in shingles
    }
    for doc_id in shingles:
        component, frontier = set(), {doc_id}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        yield doc_id, len(shingles[doc_id]), min(component), len(
            adjacency[doc_id]
        ), doc_id == min(component)


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(4, 0.85, 1 << 17), (2, 0.5, 900)]
)
def test_matches_brute_force_pairwise_comparison(
    spark, width, threshold, block_shingles
):
    rng = random.Random(1)
    original = generate_prose(rng, 120)
    rows = generate_corpus_with_duplicates() + [
        (-100 - i, mutate_text(rng, original, i % 3)) for i in range(80)
    ]
    result = jaccard_join(
        documents(spark, rows), width, threshold, block_shingles
    ).drop("text")
    assert_same_rows(
        collect_rows(result), reference_jaccard_join(rows, width, threshold)
    )


def test_similarity_threshold_is_inclusive(strained):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    rows = [
        (1, make_text(0, 20)),
        (2, make_text(0, 17)),
        (3, make_text(4, 20)),
        (None, make_text(3, 20)),
        (2, make_text(0, 17)),
        (2, "other"),
    ]
    joined = jaccard_join(documents(strained, rows), words=1, threshold=0.85)
    result = joined.select("doc_id", "component_id", "n_links")
    assert_same_rows(
        collect_rows(result),
        [(1, 1, 3), (2, 1, 2), (2, 1, 2), (None, 1, 2), (3, 1, 1), (2, 2, 0)],
    )


def test_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b c d e f"),
        (3, "A b c d e f"),
        (3, "A b c d e f"),
        (7, None),
        (8, None),
        (9, "g h"),
    ]
    assert_same_rows(
        collect_rows(drop_near_duplicates(documents(spark, rows))), [rows[1], *rows[3:]]
    )


def generate_near_duplicates(rng, words, count, max_edits):
    for _ in range(count):
        edited = list(words)
        for position in rng.sample(range(len(words)), rng.randint(1, max_edits)):
            edited[position] = f"new{rng.randrange(1 << 30)}"
        yield " ".join(edited)


def test_large_cluster_deduplication_matches_brute_force(spark):
    """Deduplicate three clusters with outliers. A chain of documents connects the first two but not the third."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(100)]
    texts = [
        text
        for start in (0, 20, 29)
        for text in generate_near_duplicates(rng, words[start : start + 60], 130, 9)
    ]
    texts += [" ".join(words[start : start + 60]) for start in (4, 10, 16)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    expected_ids = [
        (doc_id,)
        for doc_id, *_, is_representative in reference_jaccard_join(rows, 1, 0.8)
        if is_representative
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, rows), words=1, block_shingles=2_400
    )
    assert_same_rows(collect_rows(deduplicated.select("doc_id")), expected_ids)


def test_skips_most_pairwise_comparisons_in_near_duplicate_cluster(spark, monkeypatch):
    comparison_counts = []
    original_link_tiles = module._link_tiles

    def link_tiles_spy(tiles, similarity):
        comparison_counts.append(
            tiles.selectExpr(
                "sum(size(`left`) * size(coalesce(`right`, `left`)))"
            ).first()[0]
        )
        return original_link_tiles(tiles, similarity)

    monkeypatch.setattr(module, "_link_tiles", link_tiles_spy)
    texts = generate_near_duplicates(
        random.Random(3), [f"w{i}" for i in range(60)], 1_000, 2
    )
    deduplicated = drop_near_duplicates(
        documents(spark, list(enumerate(texts))), words=1, block_shingles=2_400
    )
    assert collect_rows(deduplicated.select("doc_id")) == [(0,)]
    assert sum(comparison_counts) < math.comb(1_000, 2) / 5


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    universe = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    sets = [np.unique(rng.choice(universe, size)) for size in rng.integers(1, 300, 30)]
    bitmaps = bitmap_signatures(sets).T
    for members, bitmap in zip(sets, bitmaps):
        assert np.bitwise_count(bitmap ^ bitmaps[0]).sum() <= len(
            np.setxor1d(members, sets[0])
        )


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        near_duplicate_components(spark, sample_dir),
        sample_dir,
        NEAR_DUPLICATE_COMPONENTS_SQL,
    )
