import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from isotherm.llm import passages, queries
from isotherm.llm.attention import GatedAttention, Weights
from isotherm.llm.quality import fit_quality_model, filter_by_quality, with_quality
from tests.llm.support import (
    assert_extra_columns_survive,
    documents,
    generate_text,
    table,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
# Synthetic spam, roughly one passage long.
SPAM = " BUY!! NOW!! $$$ 100%" * 18


def make_text_with_spam(seed: int, offset: int) -> str:
    text = generate_text(seed, 600)
    return text[:offset] + SPAM + text[offset:]


def test_attention_learns_to_locate_spam_from_document_labels(spark):
    rows = [
        (n, generate_text(n, 650) if n % 2 else make_text_with_spam(n, 17 * n))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [(None, 0), (1, None), (1, 1), (999, 0)]
    docs_df = documents(spark, [*rows, rows[0], (None, "no id"), (500, None)])
    model = fit_quality_model(
        docs_df, documents(spark, labels, LABEL_SCHEMA), steps=300
    )

    test_rows = [
        (1, generate_text(1000, 650)),
        (2, make_text_with_spam(1001, 10**6)),
        (3, generate_text(1002, 300_000)),
    ]
    scored_df = with_quality(documents(spark, [*test_rows, (4, None), (5, "")]), model)
    clean, spam, long, null, empty = scored_df.orderBy("doc_id").collect()
    assert spam.score < 0.1 < 0.9 < min(clean.score, long.score)
    assert (
        sum(spam.attention) == pytest.approx(1, abs=1e-5) and spam.attention[-1] > 0.5
    )
    assert 0 <= null.score == pytest.approx(empty.score) and null.attention == [1]
    filtered_df = filter_by_quality(documents(spark, test_rows), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3]
    assert_extra_columns_survive(filtered_df)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), documents(spark, [], LABEL_SCHEMA))
    assert with_quality(documents(spark, []), model).collect() == []
    assert with_quality(documents(spark, [(1, "text")]), model).first().score == 0.5


def test_passage_features_are_independent_of_batching():
    texts = [
        b"",
        b"a a",
        generate_text(1, 300).encode(),
        b"",
        b" \n",
        b"a b c d " * 90,
        b"a",
    ]
    batched, _ = passages.describe(pa.array(texts))
    unbatched = np.concatenate(
        [passages.describe(pa.array([text]))[0] for text in texts]
    )
    assert batched.shape[1] == passages.FEATURE_COUNT and (batched == unbatched).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(256, size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1.0, 0.0, 1.0])
    initial_model = GatedAttention.fit(features, offsets, labels, steps=0, seed=0)
    weights = Weights(
        *(0.3 * rng.standard_normal(weight.shape) for weight in initial_model.weights)
    )

    def compute_loss(perturbed_weights: Weights) -> float:
        probability = (
            GatedAttention(perturbed_weights, initial_model.centre)
            .judge(features, offsets)
            .probability
        )
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    gradients = GatedAttention(weights, initial_model.centre).gradients(
        features, offsets, labels
    )
    for name, weight, gradient in zip(Weights._fields, weights, gradients):
        step = 1e-6 * rng.standard_normal(weight.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: weight + s})) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_held_out_accuracy(sample):
    labels_df = sample.spark.read.parquet(sample.location("labels"))
    scores_df = queries.quality_scores(sample.spark, sample.folder)
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 3 == 1]
    docs = [(n, SPAM if n in held_out_ids else generate_text(n, 20)) for n in range(60)]
    pq.write_table(table(docs), tmp_path / "documents.parquet")
    pq.write_table(
        table([(n, 0) for n in held_out_ids], LABEL_SCHEMA), tmp_path / "labels.parquet"
    )
    rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == held_out_ids
    assert {(row.score, row.predicted) for row in rows} == {(0.5, 1)}
