"""Logistic regression fitted with MLlib and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit

from snapwake.sources.scratch import materialize, scratch_scope

# Round coefficients to this many decimals to keep scores deterministic: task completion order
# affects the last bits of a floating-point sum.
_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per named feature, on the log-odds scale."""

    intercept: float
    weights: Mapping[str, float]

    def probability(
        self, features: Mapping[str, Column], prior: Column | None = None
    ) -> Column:
        """Return the predicted probability. Pass the same features and prior used for fitting."""
        log_odds = lit(self.intercept) if prior is None else prior + self.intercept
        for name, weight in self.weights.items():
            log_odds += _to_double_or_zero(features[name]) * weight
        return 1 / (1 + exp(-log_odds))


def fit_logistic(
    training_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    prior: Column | None = None,
    penalty: float = 1.0,
) -> LogisticModel:
    """Fit a logistic regression for the boolean `label`. Null features are treated as 0.

    `prior` is a fixed log-odds offset. `penalty` is the L2 regularization strength, whose effect
    shrinks as the training set grows. Examples with identical features are pre-aggregated, so the
    large table is scanned once and the solver iterates over the counts.
    """
    vector = array(*(_to_double_or_zero(feature) for feature in features.values()))
    offset = lit(0.0) if prior is None else prior
    grouped_df = training_df.groupBy(
        vector.alias("features"), offset.alias("offset")
    ).agg(count("*").alias("weight"), count_if(label).alias("positives"))
    values = {name: col("features")[index] for index, name in enumerate(features)}
    varies = {
        f"{name}_varies": F.min(value) < F.max(value) for name, value in values.items()
    }
    with scratch_scope():
        counts = materialize(
            grouped_df,
            "examples",
            total=F.sum("weight"),
            positives=F.sum("positives"),
            **varies,
        )
        total = counts.measures["total"] or 0
        positives = counts.measures["positives"] or 0
        # Drop constant features, which carry no information and would make the fit singular.
        varying_features = [
            name for name in features if counts.measures[f"{name}_varies"]
        ]
        if positives in (0, total) or not varying_features:
            return _fit_intercept_only(counts.rows, positives, total)
        labeled_df = counts.rows.withColumns(
            {
                "features": array_to_vector(
                    array(*(values[name] for name in varying_features))
                ),
                "label": col("positives") / col("weight"),
            }
        )
        model = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            offsetCol="offset",
            regParam=penalty / total,
        ).fit(labeled_df)
    weights = (round(float(weight), _DECIMALS) for weight in model.coefficients)
    return LogisticModel(
        round(model.intercept, _DECIMALS), dict(zip(varying_features, weights))
    )


def _fit_intercept_only(
    counts_df: DataFrame, positives: int, total: int
) -> LogisticModel:
    """Fit an intercept-only model that predicts the smoothed base rate at the mean offset."""
    mean_offset = counts_df.agg(
        F.sum(col("offset") * col("weight")) / F.sum("weight")
    ).first()[0]
    log_odds = math.log((positives + 1) / (total - positives + 1))
    return LogisticModel(round(log_odds - (mean_offset or 0.0), _DECIMALS), {})


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
