import re

import numpy as np
import pyarrow as pa
import pytest

from ringledger.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    BenchmarkIndex,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from ringledger.llm.texts import TextBatch, Words
from tests.llm.corpora import (
    ascii_lower,
    assert_matches_corpus_sql,
    documents,
    generate_corpus_with_duplicates,
)
from tests.support import assert_same_rows, create_df, get_query_plan, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, ngram_size):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2_000])
def test_matches_brute_force_ngram_lookup(spark, shard_bytes):
    rows = generate_corpus_with_duplicates()
    items = [
        (item_id, text[20:300].upper().replace(" ", "; "))
        for item_id, (_, text) in enumerate(rows[30:45])
    ]
    items += [
        (20, "ONE!"),
        (None, "la la"),
        (21, None),
        (22, "..."),
        (100, items[0][1]),
        items[1],
        (23, "one one"),
    ]
    result = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items), 4, shard_bytes
    )
    assert_same_rows(
        collect_rows(result.drop("text", "hit_spans", "kept_text")),
        reference_contamination(rows, items, 4),
    )


def test_removes_contaminated_spans_or_documents(spark):
    corpus = documents(
        spark, [(1, "Keep this. What is 2+2? And this."), (2, "What is it?")]
    )
    benchmark = create_df(spark, ITEMS_SCHEMA, [(1, "what is 2 2")])
    result = find_contamination(corpus, benchmark).select(
        "doc_id", "hit_spans", "kept_text"
    )
    assert_same_rows(
        collect_rows(result),
        [(1, [{"start": 2, "end": 6}], "Keep this? And this."), (2, [], "What is it?")],
    )
    assert collect_rows(drop_contaminated(corpus, benchmark)) == [(2, "What is it?")]
    assert drop_contaminated(corpus, create_df(spark, ITEMS_SCHEMA, [])).count() == 2


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = BenchmarkIndex(pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2)
    starts, _, pairs = index.search(Words(TextBatch(pa.array(["a x c d"]))))
    assert (starts.tolist(), pairs.tolist()) == ([2], [1])


def test_sample_matches_sql_without_a_shuffle(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result)
    assert_matches_corpus_sql(result, sample_dir, BENCHMARK_CONTAMINATION_SQL)
