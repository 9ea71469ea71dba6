"""Document quality classifier using attention-based multiple-instance learning.

Labels are per document, but quality problems often affect only part of one. Each document is
therefore a bag of passages (see `passages`) weighted by gated attention (see `attention`). The model
is fitted on a bounded sample of whole labelled documents, and scores any corpus without a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm import passages
from isotherm.llm.attention import GatedAttention
from isotherm.llm.columns import (
    binary_array,
    flatten_bytes,
    with_small_arrow_batches,
    list_array,
    iter_slices,
    text_bytes,
    with_fields,
)
from isotherm.sources.tables import literal_table

# Training sample limits. Each passage uses about 480 bytes of memory during fitting.
MAX_DOCUMENTS = 20_000
MAX_PASSAGES = 120_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    steps: int = 1200,
    seed: int = 0,
) -> GatedAttention:
    """Fit a quality classifier on `labels`, which has `doc_id` and a `quality` of 0 or 1.

    Whole documents are sampled in order of hashed id, up to the sample limits. Null ids and labels
    are ignored, and multiple labels for one id are averaged. With no labels, the model scores every
    text 0.5.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("data")
    )
    sampled_labels_df = _sample_training_labels(
        texts_df, labels, max_documents, max_passages, seed
    )

    @F.arrow_udf("binary")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features, offsets in map(passages.describe, iter_slices(batches)):
            yield binary_array(features.ravel(), offsets * passages.FEATURE_COUNT)

    bags = (
        with_small_arrow_batches(texts_df)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", extract_features("data").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("features", "ascending")])
    )
    features, offsets = flatten_bytes(bags["features"].combine_chunks())
    features, offsets = (
        features.reshape(-1, passages.FEATURE_COUNT),
        offsets // passages.FEATURE_COUNT,
    )
    return GatedAttention.fit(features, offsets, bags["label"].to_numpy(), steps, seed)


def with_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add `score`, the probability of good quality, and per-passage `attention` weights.

    Both depend only on the text. A null or empty text is scored as one empty passage.
    """

    @F.arrow_udf("score double, attention array<float>")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features, offsets in map(passages.describe, iter_slices(batches)):
            prediction = model.judge(features, offsets)
            fields = [
                prediction.probability.astype(float),
                list_array(prediction.attention, offsets),
            ]
            yield pa.StructArray.from_arrays(fields, ["score", "attention"])

    return with_fields(with_small_arrow_batches(docs), predict_quality(text_bytes()))


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows that score at least `min_score`, with their columns unchanged."""
    scored_df = with_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("score") >= min_score).select("row.*")


def _sample_training_labels(
    texts_df: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_passages: int,
    seed: int,
) -> DataFrame:
    """Sample document ids and labels for training, shuffling ids and sizes rather than texts."""
    mean_labels_df = (
        labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    )
    passage_count = F.sum(F.floor(F.length("data") / passages.PASSAGE_BYTES) + 1).alias(
        "passages"
    )
    candidates_df = (
        texts_df.groupBy("doc_id").agg(passage_count).join(mean_labels_df, "doc_id")
    )
    sampled_df = candidates_df.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_documents)
    selected, passage_budget = [], max_passages
    for document in sampled_df.collect():
        if document.passages <= passage_budget:
            selected.append((document.doc_id, document.label))
            passage_budget -= document.passages
    return literal_table(texts_df.sparkSession, selected, "doc_id bigint, label float")
