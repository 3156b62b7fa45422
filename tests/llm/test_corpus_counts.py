from collections import Counter

import numpy as np
import pytest

from ringledger.llm import corpus_counts
from ringledger.llm.tables import make_batch_builder
from ringledger.llm.texts import TextBatch, Words
from tests.llm.corpora import documents, generate_corpus_with_duplicates, split_words
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "direct_buckets", [corpus_counts.DIRECT_BUCKETS, 1], ids=["direct", "relayed"]
)
def test_each_document_receives_exact_corpus_word_counts(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(corpus_counts, "DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(corpus_counts, "KEYS_PER_GROUP", 2_000)
    schema = "doc_id long, word binary, count long"
    build_batch = make_batch_builder(schema)

    def hash_words(batch):
        return Words(TextBatch(batch["text"])).hashes()

    def attach_counts(batch, get_counts):
        words = Words(TextBatch(batch["text"]))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)
        return build_batch(
            doc_ids,
            words.spellings(np.arange(len(doc_ids))),
            get_counts(words.hashes()),
        )

    rows = generate_corpus_with_duplicates()
    result = corpus_counts.map_with_counts(
        documents(spark, rows),
        ["doc_id"],
        hash_words,
        attach_counts,
        schema,
        bytes_per_key=6,
    )
    occurrences = [
        (doc_id, word) for doc_id, text in rows for word in split_words(text)
    ]
    counts = Counter(word for _, word in occurrences)
    actual = collect_rows(
        result.selectExpr("doc_id", "string(word)", "count").distinct()
    )
    assert_same_rows(
        actual, {(doc_id, word, counts[word]) for doc_id, word in occurrences}
    )
