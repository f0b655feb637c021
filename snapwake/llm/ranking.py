"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A text's rating is linear in its features, and the probability of preferring one text to another is
the sigmoid of their rating difference. The weights are therefore fitted by logistic regression on
feature differences. Ratings are only relative, so filtering uses a quantile of the corpus ratings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, struct

from snapwake.llm.frames import sample_labels, uniform_hash, with_struct_fields
from snapwake.llm.quality_features import (
    FEATURE_COUNT,
    SUMMARY_COUNT,
    extract_quality_features,
)
from snapwake.llm.regression import fit_weights
from snapwake.llm.texts import matrix_to_list_array, make_text_udf
from snapwake.sources.scratch import create_local_table

# Ratings are rounded and clipped to bound the histogram size and allow exact quantiles.
_DECIMALS = 3
_MAX_RATING = 50.0

# Summary features are scaled by their standard deviation, subject to a minimum, and the z-scores
# are clipped so that no single feature can dominate on out-of-distribution text.
_MIN_FEATURE_SCALE = 0.02
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with its feature scaling and probability calibration parameters."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def rating(self, text: Column | str) -> Column:
        """Rate each full text independently. Null is treated as an empty text."""
        rating_udf = make_text_udf(
            lambda texts: pa.array(self.rate(extract_quality_features(texts))), "double"
        )
        return rating_udf(text)

    def probability(self, rating: Column) -> Column:
        """Convert a rating to a probability."""
        return 1 / (1 + exp(-(rating * self.slope + self.intercept)))

    def rate(self, features: np.ndarray) -> np.ndarray:
        """Return the rating for each row of the feature matrix."""
        ratings = _standardize(features, self.centre, self.spread) @ self.weights
        return ratings.clip(-_MAX_RATING, _MAX_RATING).round(_DECIMALS)


def learn_from_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 20_000, seed: int = 0
) -> QualityRanker:
    """Train a ranker on `pairs` of `better` and `worse` document IDs.

    At most `max_pairs` are sampled by hash. Pairs with an unknown or null ID are ignored.
    The ranker predicts the probability that a text is preferred to an average one.
    """
    non_null_df = pairs.select("better", "worse").dropna()
    sampled_pairs = non_null_df.orderBy(uniform_hash(seed, "better", "worse")).take(
        max_pairs
    )
    row_by_id, features = _collect_features_by_id(
        docs, {doc_id for pair in sampled_pairs for doc_id in pair}
    )
    index_pairs = [
        [row_by_id[a], row_by_id[b]]
        for a, b in sampled_pairs
        if a in row_by_id and b in row_by_id
    ]
    return _fit(features, *np.array(index_pairs, np.int64).reshape(-1, 2).T)


def learn_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    max_pairs: int = 20_000,
    seed: int = 0,
) -> QualityRanker:
    """Train a ranker on up to `max_pairs` random pairs of positive (1) and negative (0) documents.

    At most `max_examples` labelled documents are sampled by a hash of `doc_id`; null and
    conflicting labels are ignored. Platt scaling then calibrates ratings to the probability of
    label 1. If either class is missing, all texts get the same rating.
    """
    label_by_id = dict(sample_labels(labels, label_col, max_examples, seed).collect())
    row_by_id, features = _collect_features_by_id(docs, set(label_by_id))
    is_positive = np.array([label_by_id[doc_id] for doc_id in row_by_id], bool)
    class_indices = np.flatnonzero(is_positive), np.flatnonzero(~is_positive)
    n_pairs = min(max_pairs, len(class_indices[0]) * len(class_indices[1]))
    rng = np.random.default_rng(seed)
    ranker = _fit(
        features, *(rng.choice(indices, n_pairs) for indices in class_indices)
    )

    targets = np.where(
        is_positive,
        1 - 1 / (len(class_indices[0]) + 2),
        1 / (len(class_indices[1]) + 2),
    )
    design_matrix = np.column_stack([ranker.rate(features), np.ones(len(is_positive))])
    slope, intercept = fit_weights(design_matrix, targets, penalty=1e-3).tolist()
    return replace(ranker, slope=slope, intercept=intercept)


def _fit(features: np.ndarray, better: np.ndarray, worse: np.ndarray) -> QualityRanker:
    mean = np.zeros(FEATURE_COUNT)
    scale = np.ones(FEATURE_COUNT)
    if len(features):
        mean = features.mean(axis=0, dtype=float)
        scale[:SUMMARY_COUNT] = (
            features[:, :SUMMARY_COUNT].std(axis=0).clip(_MIN_FEATURE_SCALE)
        )
    scaled = _standardize(features, mean, scale)
    weights = fit_weights(
        scaled[better] - scaled[worse], np.ones(len(better)), penalty=1.0
    )
    return QualityRanker(mean, scale, weights)


def _standardize(
    features: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return ((features - mean) / scale).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)


def _collect_features_by_id(docs: DataFrame, doc_ids: set) -> tuple[dict, np.ndarray]:
    """Return an ID-to-row mapping and a feature matrix for a bounded set of IDs, one row per ID."""
    ids_df = docs.select("doc_id")
    requested_ids_df = create_local_table(
        docs.sparkSession, [(doc_id,) for doc_id in doc_ids], ids_df.schema
    )
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(extract_quality_features(texts)),
        "array<float>",
    )
    matched_df = docs.join(broadcast(requested_ids_df), "doc_id", "left_semi")
    features_df = matched_df.select("doc_id", features_udf("text").alias("features"))
    table = (
        features_df.groupBy("doc_id").agg(F.min("features")).toArrow().sort_by("doc_id")
    )
    features = table[1].combine_chunks().flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    return {doc_id: row for row, doc_id in enumerate(table[0].to_pylist())}, features


def rate_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add the text's `rating` and a `score` between 0 and 1 to every row of `docs`."""
    rated_df = with_struct_fields(docs, struct(ranker.rating("text").alias("rating")))
    return rated_df.withColumn("score", ranker.probability(col("rating")))


def flag_top_fraction(rated_df: DataFrame, share: float) -> DataFrame:
    """Add a `kept` flag that is true for the top `share` of rows by `rating`.

    The quantile is exact. Ties at the threshold are kept, and duplicate rows are counted
    separately. `rated_df` is read twice, so it should be materialized first.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    histogram = sorted(
        rated_df.groupBy("rating").count().dropna().collect(), reverse=True
    )
    remaining = round(share * sum(count for _, count in histogram))
    threshold = math.inf
    for rating, count in histogram:
        if remaining <= 0:
            break
        threshold, remaining = rating, remaining - count
    return rated_df.withColumn("kept", col("rating") >= threshold)
