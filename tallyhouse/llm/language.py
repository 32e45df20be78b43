"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams, so
closely related languages get a dedicated SVM that only has to learn their differences. Each SVM is
fitted in its own task, and prediction requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count_distinct, xxhash64

from tallyhouse.llm.characters import chunk_texts, hash_ngrams
from tallyhouse.llm.corpus import collect_at_most, sample_per_label

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# ISO 639-1 codes by language family. Labels not listed here are grouped into one additional family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_ORDERS = range(1, 5)
_BITS = 13
_LETTER = r"\p{L}"
# SVM penalty for margin violations (C) and the solver's stopping criteria.
_COST, _MAX_EPOCHS, _TOLERANCE = 10.0, 40, 0.02

# One or more languages that an SVM treats as a single class.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes, in `combinations` order. A positive margin favours the first class."""

    n_sides: int
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its minimum margin, which also breaks ties."""
        first, second = np.triu_indices(self.n_sides, 1)
        margins = np.full((len(features), self.n_sides, self.n_sides), np.inf)
        margins[:, first, second] = np.einsum("rf,mf->rm", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        predictions = np.argmax(
            (margins > 0).sum(axis=2) + np.tanh(min_margins) / 2, axis=1
        )
        return predictions, min_margins[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model: the languages in each family, a family classifier and one language classifier per family."""

    families: Sequence[LanguageGroup]
    between: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang` and a `score` from 0 to 1 that increases with the minimum margin of both stages.

        Returns `und` with score 0 for text that is null or has no letters, and for all text if the model is empty.
        """

        @arrow_udf("lang string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [self._identify(chunk) for chunk in chunk_texts(texts)]
                )

        return predict_language(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        if self.families:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            features = _extract_features(texts)
            family_ids, family_margins = self.between.play(features)
            for family_id in set(family_ids[has_letter]):
                mask = has_letter & (family_ids == family_id)
                language_ids, language_margins = self.within[family_id].play(
                    features[mask]
                )
                languages[mask] = np.array(self.families[family_id], object)[
                    language_ids
                ]
                margins[mask] = np.minimum(family_margins[mask], language_margins)
        scores = np.tanh(2 * margins.clip(min=0))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    examples_per_class: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null label or no letters.

    Each SVM trains on a deterministic sample of up to about `examples_per_class` distinct, untruncated
    texts per class, regardless of duplicates. A family's quota is split evenly among its languages.
    """
    train_df = labelled_docs.select(col("lang").alias("label"), "text").filter(
        "label IS NOT NULL"
    )
    train_df = train_df.filter(col("text").rlike(_LETTER))
    distinct_counts = train_df.groupBy("label").agg(count_distinct(xxhash64("text")))
    label_counts = dict(collect_at_most(distinct_counts, MAX_LANGUAGES, "languages"))
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str | None, list[str]] = {}
    for language in sorted(label_counts):
        languages_by_family.setdefault(family_by_language.get(language), []).append(
            language
        )

    observed_families = [tuple(languages) for languages in languages_by_family.values()]
    class_lists = [
        observed_families,
        *([(language,) for language in family] for family in observed_families),
    ]
    pairs = [pair for classes in class_lists for pair in combinations(classes, 2)]
    svm_weights = (
        _fit_pairwise_svms(train_df, label_counts, pairs, examples_per_class)
        if pairs
        else {}
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            len(classes),
            np.float32(
                [svm_weights[pair] for pair in combinations(classes, 2)]
            ).reshape(-1, 1 << _BITS),
        )
        for classes in class_lists
    )
    return LanguageModel(observed_families, family_classifier, language_classifiers)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return the rows with a language score of at least `min_score`, leaving their columns unchanged.

    Texts with no letters are always dropped. An empty model keeps all other rows.
    """
    with_letters = docs.filter(col("text").rlike(_LETTER))
    return (
        with_letters.filter(model.predict("text")["score"] >= min_score)
        if model.families
        else with_letters
    )


def _fit_pairwise_svms(
    train_df: DataFrame,
    label_counts: dict[str, int],
    pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    examples_per_class: int,
) -> dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]:
    assignments = [
        {
            "label": language,
            "machine": svm_id,
            "sign": sign,
            "quota": math.ceil(examples_per_class / len(group)),
        }
        for svm_id, pair in enumerate(pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    assignments = train_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    examples = sample_per_label(train_df, label_counts, col("text"), examples_per_class)
    examples = examples.select(
        "label",
        "draw",
        arrow_udf(_extract_packed_features, "binary")("text").alias("features"),
    )
    svm_examples = examples.join(broadcast(assignments), "label").filter("draw < quota")
    weights_by_svm = dict(
        svm_examples.groupBy("machine")
        .applyInArrow(_fit_pairwise_svm, "machine long, weights binary")
        .collect()
    )
    zero_weights = bytes(4 << _BITS)
    return {
        pair: np.frombuffer(weights_by_svm.get(svm_id, zero_weights), np.float32)
        for svm_id, pair in enumerate(pairs)
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies, a vector with unit L2 norm."""
    counts = np.zeros((len(texts), 1 << _BITS), np.uint32)
    for rows, buckets in hash_ngrams(texts, _ORDERS, _BITS):
        np.add.at(counts.reshape(-1), rows << _BITS | buckets, np.uint32(1))
    features = counts.astype(np.float32)
    features /= features.sum(axis=1, keepdims=True)
    return np.sqrt(features, out=features)


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    vectors = (
        vector
        for chunk in chunk_texts(texts)
        for vector in _extract_features(chunk).astype(np.float16)
    )
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def _fit_pairwise_svm(examples: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        examples, [("draw", "ascending"), ("label", "ascending")]
    ).to_numpy()
    features = np.float32(
        [
            np.frombuffer(examples["features"][row].as_buffer(), np.float16)
            for row in order
        ]
    )
    weights = _solve_linear_svm(features, examples["sign"].to_numpy()[order].tolist())
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _solve_linear_svm(features: np.ndarray, signs: Sequence[int]) -> np.ndarray:
    """Minimize the squared hinge loss on unit vectors by dual coordinate descent (Hsieh et al., 2008).

    No intercept is fitted, because it would dominate the few n-grams of a short text.
    """
    ridge = 1 / (2 * _COST)
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(signs)):
            gradient = (
                signs[row] * float(features[row] @ weights) - 1 + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights += step * signs[row] * features[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
