"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Moderation only labels toxic texts, so there are no confirmed negatives. Unlabelled text is a mixture
with a known class prior, so the negative risk is the unlabelled risk minus the prior-weighted risk on
the positives. Overfitting drives this estimate below zero, so it is clipped at zero
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017).

Features are words and word prefixes, which capture inflected forms in any language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.arrays import (
    ODD_MULTIPLIER,
    HashSet,
    list_column,
    mix64,
    find_run_boundaries,
)
from ringledger.llm.tables import (
    DOCUMENT_KEY,
    Documents,
    OperatorInput,
    make_batch_builder,
    read_table,
    with_computed_columns,
)
from ringledger.llm.texts import (
    SLICE_BYTES,
    SPACE_OR_PUNCTUATION,
    TextBatch,
    Words,
    slices,
)
from ringledger.storage.workspace import interim_tables

FOLDS = 5

_PREFIX_BYTES = range(3, 13)
# A feature hash is packed into 64 bits together with its text's row index within the slice.
_FEATURE_BITS = 64 - SLICE_BYTES.bit_length()
_FEATURES_PER_POSITIVE = 4
# In standard deviations. Weaker features would only overfit the sample.
_MIN_EXCESS = 1.5
_STEPS = 400
_LEARNING_RATE = 0.3
_SPARSITY = 0.001


class ToxicityModel(NamedTuple):
    """A logistic regression model. `features` holds the sorted feature hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 512,
) -> ToxicityModel:
    """Train a model with each `doc_id` in `toxic_ids` as a positive. `prior` is the toxic fraction of all documents.

    Training uses the full texts of a deterministic random sample: at most `max_positives` positives and
    `max_unlabelled` drawn from all documents. Executors select the `max_features` features most associated
    with the positives, and only that feature matrix is collected to the driver. Duplicate rows count
    once. If there are no positives, the model scores every text at the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    texts = Documents(documents).texts
    positive_ids = OperatorInput(toxic_ids, doc="doc_id").rows.select("doc")
    with interim_tables(documents.sparkSession) as store:
        keys = store(texts.select(*DOCUMENT_KEY).distinct())
        positive_keys = _sample_keys(
            keys.join(positive_ids, "doc", "semi"), max_positives, positive=True
        )
        sampled_keys = positive_keys.union(
            _sample_keys(keys, max_unlabelled, positive=False)
        )
        sample = store(
            texts.join(F.broadcast(sampled_keys), list(DOCUMENT_KEY)).dropDuplicates(
                [*DOCUMENT_KEY, "positive"]
            )
        )
        sample_sizes = sample.agg(
            F.count_if("positive"), F.count_if(~F.col("positive"))
        ).first()
        features = _select_features(
            sample,
            *sample_sizes,
            min(max_features, _FEATURES_PER_POSITIVE * sample_sizes[0]),
        )
        if not len(features):
            return ToxicityModel(features, np.empty(0), _log_odds(prior))

        def build_vectors(batch: pa.RecordBatch) -> list:
            return [
                list_column(
                    np.arange(batch.num_rows + 1) * len(features),
                    _build_feature_matrix(batch, features).ravel(),
                )
            ]

        vectors = (
            with_computed_columns(sample, build_vectors, "vector array<float>")
            .drop("text")
            .toArrow()
        )
    vectors = vectors.sort_by(
        [(name, "descending") for name in ("positive", *DOCUMENT_KEY)]
    )
    matrix = (
        vectors["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(features))
    )
    return ToxicityModel(
        features,
        *fit_non_negative_pu(
            matrix[: sample_sizes[0]], matrix[sample_sizes[0] :], prior
        ),
    )


def fit_non_negative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise the non-negative logistic risk, using Adam with linear learning rate decay.

    The estimated negative risk is clipped at zero separately on each side of the decision boundary,
    so the model cannot compensate for a slightly overestimated prior with false positives.
    Weights are constrained to be non-negative, so benign words cannot cancel out toxic ones.
    """
    # Per-row weights in the positive (toxic) and negative (clean) risk terms.
    positive_weights = np.repeat(
        [prior / len(positive), 0], [len(positive), len(unlabelled)]
    )
    negative_weights = (
        np.repeat([0, 1 / len(unlabelled)], [len(positive), len(unlabelled)])
        - positive_weights
    )
    matrix = np.vstack([positive, unlabelled])
    params = np.append(np.zeros(matrix.shape[1]), _log_odds(prior)).astype(np.float32)
    first_moment = second_moment = 0
    for step in range(1, _STEPS + 1):
        logits = matrix @ params[:-1] + params[-1]
        scores = _sigmoid(logits)
        predictions = (logits > 0).astype(int)
        is_unclipped = (
            np.bincount(predictions, negative_weights * np.logaddexp(0, logits)) >= 0
        )
        logit_grad = (
            positive_weights * (scores - 1)
            + negative_weights * scores * is_unclipped[predictions]
        ).astype(np.float32)
        grad = np.append(logit_grad @ matrix, logit_grad.sum())
        grad[:-1] += _SPARSITY / len(positive)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1].astype(float), float(params[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` between 0 and 1 for each `text`, and `predicted`, which is 1 when the score is at least 0.5.

    The score depends only on the full text. Null or empty texts get the lowest possible score,
    duplicate rows get the same score, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        rows, columns, values = _build_sparse_entries(batch, model.features)
        return [
            _sigmoid(
                np.bincount(rows, values * model.weights[columns], batch.num_rows)
                + model.bias
            )
        ]

    source = OperatorInput(documents, text="text")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return source.result(
        with_computed_columns(source.rows, score_batch, "score double"),
        "score",
        predicted,
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The positives and the prior come from the labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    num_toxic, num_labelled = train_labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    model = train_toxicity(
        documents,
        train_labels.filter("toxic = 1"),
        prior=(num_toxic + 0.1) / (num_labelled + 1),
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _sample_keys(keys: DataFrame, count: int, positive: bool) -> DataFrame:
    return (
        keys.orderBy(F.xxhash64(F.lit(positive), *DOCUMENT_KEY))
        .limit(count)
        .withColumn("positive", F.lit(positive))
    )


def _extract_features(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and value of each text's features. Values saturate near one occurrence per 100 words."""
    words = Words(TextBatch(batch["text"], lower_case=True), SPACE_OR_PUNCTUATION)
    row_bits = (
        np.repeat(np.arange(batch.num_rows, dtype=np.uint64), words.counts)
        << _FEATURE_BITS
    )
    packed_features = [row_bits | words.hashes() >> 64 - _FEATURE_BITS]
    starts = words.starts
    ends = words.ends
    prefix_hashes = np.zeros_like(row_bits)
    for size in range(1, _PREFIX_BYTES.stop):
        eligible = np.flatnonzero(ends - starts >= size)
        starts = starts[eligible]
        ends = ends[eligible]
        row_bits = row_bits[eligible]
        prefix_hashes = (
            prefix_hashes[eligible] + words.texts.data[starts + size - 1]
        ) * ODD_MULTIPLIER
        if size in _PREFIX_BYTES:
            packed_features.append(
                row_bits | mix64(prefix_hashes) >> 64 - _FEATURE_BITS
            )
    entries = np.sort(np.concatenate(packed_features)).view(np.int64)
    run_boundaries = find_run_boundaries(entries)
    rows, hashes = np.divmod(entries[run_boundaries[:-1]], 1 << _FEATURE_BITS)
    return (
        rows,
        mix64(hashes.view(np.uint64)),
        np.tanh(100 * np.diff(run_boundaries) / (words.counts[rows] + 50)),
    )


def _build_sparse_entries(
    batch: pa.RecordBatch, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, hashes, values = _extract_features(batch)
    matched, columns = HashSet(features).find(hashes)
    return rows[matched], columns, values[matched]


def _build_feature_matrix(batch: pa.RecordBatch, features: np.ndarray) -> np.ndarray:
    matrix = np.zeros((batch.num_rows, len(features)), np.float32)
    rows, columns, values = _build_sparse_entries(batch, features)
    matrix[rows, columns] = values
    return matrix


def _select_features(
    sample: DataFrame, num_positives: int, num_unlabelled: int, max_features: int
) -> np.ndarray:
    """Select the features most overrepresented in the positive texts relative to the unlabelled texts."""
    schema = "feature long, in_positive double, in_unlabelled double"
    build_batch = make_batch_builder(schema)

    def sum_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            rows, hashes, values = _extract_features(chunk)
            is_positive = chunk["positive"].to_numpy(zero_copy_only=False)[rows]
            # Round to multiples of 1/1024 so that floating-point sums do not depend on order.
            unique_hashes, inverse, values = (
                *np.unique(hashes, return_inverse=True),
                np.round(values * 1024) / 1024,
            )
            yield build_batch(
                unique_hashes.view(np.int64),
                *(
                    np.bincount(inverse, values * mask)
                    for mask in (is_positive, ~is_positive)
                ),
            )

    expected = F.sum("in_unlabelled") * (num_positives / max(num_unlabelled, 1))
    excess = ((F.sum("in_positive") - expected) / F.sqrt(expected + 1)).alias("excess")
    candidates = (
        sample.mapInArrow(sum_features, schema)
        .groupBy("feature")
        .agg(excess)
        .filter(F.col("excess") > _MIN_EXCESS)
    )
    ranked = candidates.orderBy(F.desc("excess"), "feature")
    return np.sort(
        np.array([row.feature for row in ranked.take(max_features)], np.int64).view(
            np.uint64
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
