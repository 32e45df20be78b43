"""A toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss. A few words can make
a text of any length toxic, so features are binary and limited to n-grams positively associated
with toxicity. This prevents benign words from diluting the signal. A second feature marks n-grams
that recur, distinguishing repeated use of a stem from a chance occurrence in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.characters import chunk_texts, hash_ngrams
from tallyhouse.llm.corpus import sample_per_label, text_or_empty
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.storage.scratch import materialize

_ORDERS = (3, 4, 5, 6, 8)
_BITS = 22
# A feature id is the n-gram's hash bucket, plus this offset for recurrence features.
_RECURRING_OFFSET = 1 << _BITS
# An n-gram is recurring if it occurs at least twice in a text and more than once per this many characters.
_RECURRING_GAP = 2000
# Minimum G-statistic against the labels for a feature to be selected (p = 0.001).
_MIN_CHI_SQUARE = 10.83
_EXAMPLES_PER_TASK, _VECTORS_PER_TASK = 2000, 4000
_MAX_ITERATIONS = 1000
_L1_PENALTY = 0.1
_L2_PENALTY = 1.0
# Value of every feature in the synthetic example that emulates the L1 penalty.
_PENALTY_SCALE = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the selected n-gram `features` (sorted ascending), scaled by their log-count `ratios`."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty text is scored from the intercept alone."""

        @arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            is_active = self.weights > 0
            match_features = _make_feature_matcher(self.features[is_active])
            coefficients = (self.ratios * self.weights)[is_active]

            def compute_log_odds(texts: pa.Array) -> np.ndarray:
                rows, columns = match_features(texts)
                return np.bincount(rows, coefficients[columns], len(texts))

            for texts in batches:
                chunk_log_odds = [
                    compute_log_odds(chunk) for chunk in chunk_texts(texts)
                ]
                yield pa.array(
                    _sigmoid(np.concatenate(chunk_log_odds) + self.intercept)
                )

        return predict_toxicity(text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 10_000
) -> ToxicityModel:
    """Train a model on `docs`, joined by `doc_id` to the `toxic` labels (1 or 0) in `labels`.

    Training uses a deterministic sample of up to roughly `examples_per_class` distinct, untruncated texts
    per class, and every feature with a significant positive association with toxicity. The intercept is
    corrected to match the class priors among all distinct labelled texts.

    Null ids and labels are ignored. An id is toxic if any of its labels is. Identical texts are deduplicated
    into one example, which is toxic if at least half of its labelled rows are. With fewer than two classes,
    the model returns a constant score, which is below 0.5 unless all examples were toxic.
    """
    docs = docs.select("doc_id", "text", xxhash64(text_or_empty()).alias("text_hash"))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") == 1).alias("label"))
        .dropna()
    )
    grouped_by_text = docs.drop("text").join(doc_labels, "doc_id").groupBy("text_hash")
    is_mostly_toxic = avg(col("label").cast("int")) >= 0.5
    doc_labels = materialize(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), is_mostly_toxic.alias("label")
        ),
        "toxicity-labels",
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    if len(class_counts) < 2:
        prior_odds = (class_counts.get(True, 0) + 0.5) / (
            class_counts.get(False, 0) + 1
        )
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), np.empty(0), math.log(prior_odds)
        )

    sampled_labels = sample_per_label(
        doc_labels, class_counts, col("text_hash"), examples_per_class
    )
    examples = docs.join(broadcast(sampled_labels), ["doc_id", "text_hash"])
    examples = materialize(
        keep_first(examples, ["text_hash"], ["doc_id"]), "toxicity-examples"
    )
    sample_counts = dict(examples.groupBy("label").count().collect())
    examples = examples.coalesce(
        math.ceil(sum(sample_counts.values()) / _EXAMPLES_PER_TASK)
    )
    features, ratios = _select_features(
        examples, sample_counts[True], sample_counts[False]
    )
    if not len(features):
        return ToxicityModel(
            features,
            ratios,
            np.empty(0),
            math.log(class_counts[True] / class_counts[False]),
        )

    weights, intercept = _fit_logistic_regression(
        _vectorize_examples(examples, features, ratios),
        sum(sample_counts.values()),
        len(ratios),
    )
    sampling_bias = math.log(sample_counts[True] / sample_counts[False]) - math.log(
        class_counts[True] / class_counts[False]
    )
    return ToxicityModel(features, ratios, weights, intercept - sampling_bias)


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features that indicate toxicity by G-test and return their sorted ids and smoothed log-count ratios."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    counts = examples.select("label", "text").mapInArrow(
        _count_document_frequencies, "feature long, toxic int, clean int"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    smoothing = 2 / (n_toxic + n_clean)
    ratio = log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing))
    scored = counts.select(
        "feature", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    # Safe to collect: the row count is bounded by the hash space, regardless of corpus size.
    selected = (
        scored.where(f"ratio > 0 AND evidence >= {_MIN_CHI_SQUARE}")
        .drop("evidence")
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each feature in this partition."""
    counts = np.zeros((2, 2 * _RECURRING_OFFSET), np.int32)
    for batch in batches:
        for class_counts, class_mask in zip(
            counts, (batch["label"], pc.invert(batch["label"]))
        ):
            for chunk in chunk_texts(batch["text"].filter(class_mask)):
                np.add.at(class_counts, _extract_features(chunk)[1], np.int32(1))
    observed_features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [observed_features, *counts[:, observed_features]],
        names=["feature", "toxic", "clean"],
    )


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature id) pairs as two arrays. `bucket_mask` filters by hash bucket."""
    keys = [np.empty(0, np.uint32)]
    for rows, buckets in hash_ngrams(texts, _ORDERS, _BITS):
        selected = (
            slice(None)
            if bucket_mask is None
            else np.flatnonzero(bucket_mask.take(buckets))
        )
        keys.append(rows[selected] << _BITS | buckets[selected])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> _BITS
    buckets = keys & (_RECURRING_OFFSET - 1)
    is_recurring = counts >= _recurrence_thresholds(texts)[rows]
    return np.concatenate([rows, rows[is_recurring]]), np.concatenate(
        [buckets, buckets[is_recurring] + _RECURRING_OFFSET]
    )


def _recurrence_thresholds(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.utf8_length(texts).to_numpy() // _RECURRING_GAP + 1, 2)


def _make_feature_matcher(
    features: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that finds `features` in texts, returning row indices and indices into `features`."""
    bucket_mask = np.zeros(_RECURRING_OFFSET, bool)
    bucket_mask[features % _RECURRING_OFFSET] = True
    # Column indices are 1-based so that 0 can mark unselected features.
    feature_to_column = np.zeros(
        2 * _RECURRING_OFFSET, np.min_scalar_type(len(features))
    )
    feature_to_column[features] = np.arange(1, len(features) + 1)

    def match_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, feature_ids = _extract_features(texts, bucket_mask)
        columns = feature_to_column.take(feature_ids)
        return rows[columns > 0], columns[columns > 0] - 1

    return match_features


def _vectorize_examples(
    examples: DataFrame, features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's `label` and a sparse `features` vector of its matched features' log-count ratios."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_features = _make_feature_matcher(features)
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for chunk in chunk_texts(batch["text"]):
                rows, columns = match_features(chunk)
                indices_per_row = (
                    columns[rows == row].astype(np.int32) for row in range(len(chunk))
                )
                vectors = [
                    {
                        "type": 0,
                        "size": len(ratios),
                        "indices": indices,
                        "values": ratios[indices],
                    }
                    for indices in indices_per_row
                ]
                yield pa.record_batch(
                    [[float(next(labels)) for _ in vectors], vectors],
                    schema=arrow_schema,
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)
    return examples.select("label", "text").mapInArrow(vectorize, schema)


def _fit_logistic_regression(
    vectors: DataFrame, n_examples: int, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights for the scaled features and an intercept, without collecting the examples.

    Spark does not support L1 regularization with bounded coefficients. It is emulated by a low-weight
    synthetic clean example with large values for all features, whose loss is proportional to the sum
    of the coefficients.
    """
    penalty_example = vectors.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("label"),
        array_to_vector(array_repeat(lit(_PENALTY_SCALE), n_features)).alias(
            "features"
        ),
        lit(_L1_PENALTY / _PENALTY_SCALE).alias("weight"),
    )
    training_data = vectors.withColumn("weight", lit(1.0)).unionByName(penalty_example)
    model = LogisticRegression(
        maxIter=_MAX_ITERATIONS,
        regParam=_L2_PENALTY / n_examples,
        standardization=False,
        weightCol="weight",
        lowerBoundsOnCoefficients=DenseMatrix(1, n_features, np.zeros(n_features)),
    ).fit(training_data.coalesce(math.ceil(n_examples / _VECTORS_PER_TASK)))
    return model.coefficients.toArray(), model.intercept


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
