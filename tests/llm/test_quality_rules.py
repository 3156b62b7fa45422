import random
import re
from collections import Counter

import numpy as np
import pytest

from ringledger.llm.quality_rules import (
    METRIC_COLUMNS,
    QUALITY_MEASURES_SQL,
    QualityRules,
    document_quality,
    fit_beta_prior,
    judge_quality,
)
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    generate_prose,
    generate_corpus_with_duplicates,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "doc_id long, text string, source string"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rows = [
        *generate_corpus_with_duplicates(),
        (-100, "<a> | #1\n \n \n<a> | #1\n<a> | #1\r\n"),
        (-101, "w " * 9),
        (-102, "w " * 8),
    ]
    result = judge_quality(create_df(spark, SCHEMA, [(*row, "host") for row in rows]))
    assert_same_rows(
        collect_rows(result.select("doc_id", *METRIC_COLUMNS)),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_rejects_all_pages_of_spam_host_but_keeps_low_volume_host(strained):
    prose = generate_prose(random.Random(0), 60)
    spam = " ".join(f"buy{i}$$$" for i in range(30))
    hosts = {f"fine{i}": (36, 4) for i in range(30)} | {
        "spam": (10, 90),
        "new": (1, 2),
        None: (1, 50),
    }
    rows = [
        (0, text, host)
        for host, (n_prose, n_spam) in hosts.items()
        for text in [prose] * n_prose + [spam] * n_spam
    ]
    result = judge_quality(
        create_df(
            strained, SCHEMA, [*rows, (1, "too short", "fine0"), (1, None, "fine0")]
        )
    )
    dropped_counts_df = (
        result.filter("NOT kept")
        .groupBy("source", "base_failed", "host_rejected")
        .count()
    )
    assert_same_rows(
        collect_rows(dropped_counts_df),
        [("spam", False, True, 100), ("fine0", True, False, 2)],
    )


def test_additional_rule_can_be_configured_as_fatal(spark):
    spam_df = create_df(
        spark, SCHEMA, [(1, " ".join(f"buy{i}$$$" for i in range(30)), None)]
    )
    result = judge_quality(spam_df, rules=QualityRules(also_fatal=("symbols",)))
    assert collect_rows(result.select("failed_rules", "base_failed", "kept")) == [
        (["symbols"], False, False)
    ]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4_000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert fit_beta_prior(
        create_df(spark, "documents long, failures long", hosts)
    ) == pytest.approx((2, 8), rel=0.15)


def test_sample_matches_sql(spark, sample_dir):
    result = document_quality(spark, sample_dir)
    assert_matches_corpus_sql(result, sample_dir, QUALITY_MEASURES_SQL)
    assert result.filter("kept = (base_failed OR host_rejected)").isEmpty()
