import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from ringledger.llm.toxicity import (
    fit_non_negative_pu,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.corpora import documents, generate_prose
from tests.support import create_df, collect_rows


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir) -> pd.DataFrame:
    return toxicity_scores(spark, sample_dir).orderBy("doc_id").toPandas()


def test_held_out_recall_and_precision_meet_threshold(sample_scores, sample_dir):
    assert sample_scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in sample_scores.doc_id
    ]
    holdout = sample_scores[sample_scores.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives / holdout.toxic.sum() >= 0.7
        and true_positives / holdout.predicted.sum() >= 0.7
    )


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_scores, sample_dir, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    labels.loc[
        labels.doc_id.isin(sample_scores.doc_id[sample_scores.held_out]), "toxic"
    ] = 1
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    pd.testing.assert_frame_equal(
        toxicity_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas(),
        sample_scores,
    )


def test_detects_unlabelled_toxic_texts_with_bounded_training_sample(spark):
    # "grump" with any suffix is a placeholder for an insult.
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            generate_prose(rng, 40)
            + f" Grump{generate_prose(rng, 1)}" * (doc_id % 5 == 0),
        )
        for doc_id in range(1_000)
    ]
    positives_df = create_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [None, 0, *range(0, 400, 5)]]
    )
    model = train_toxicity(
        documents(spark, rows),
        positives_df,
        prior=0.2,
        max_positives=60,
        max_unlabelled=600,
    )
    scored_rows = collect_rows(
        score_toxicity(documents(spark, [*rows[400:], (1, None), (1, "")]), model)
    )
    assert (
        np.mean(
            [predicted == (doc_id % 5 == 0) for doc_id, _, _, predicted in scored_rows]
        )
        > 0.98
    )


def test_prior_corrects_for_unlabelled_positives():
    positive = np.ones((50, 1), np.float32)
    unlabelled = np.float32([[1]] * 300 + [[0]] * 700)
    weights, bias = fit_non_negative_pu(positive, unlabelled, prior=0.3)
    assert bias < -2 and weights[0] + bias > 2


def test_scores_default_to_prior_without_positive_labels(spark):
    corpus_df = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(corpus_df, create_df(spark, "doc_id long", []), prior=0.25)
    assert [
        score for *_, score, _ in collect_rows(score_toxicity(corpus_df, model))
    ] == pytest.approx([0.25, 0.25])
