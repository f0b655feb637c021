"""Resample sources to match target mixture weights, using only built-in Spark functions.

Each source's word count and share of the budget determine its sampling rate. Every document is
emitted floor(rate) times, plus once more with probability equal to the rate's fractional part.
Only the per-source sums are shuffled, so large sources do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from snapwake.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    with_row_index,
    make_unique_column_name,
    stored,
    text_or_empty,
    uniform_hash,
)

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    `budget` is the output size as a multiple of the corpus size. `max_rate` caps the average
    number of times a source is repeated.
    """

    weighting: Weighting
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_rate <= 0:
            raise ValueError(
                "the budget must not be negative, and max_rate must be positive"
            )


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to `others`. A None key matches a null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*cases, lit(float(others))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned_df = sources_df.repartitionByRange(order).withColumn(
            "part", spark_partition_id()
        )
        indexed_df = with_row_index(
            stored(partitioned_df, "sources"), col("part"), [order], "place"
        )
        weight = lit([float(w) for w in weights])[
            (col("place") % len(weights)).cast("int")
        ]
        return indexed_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per `source` with its `source_size`, `weight`, `target` size and `rate`.

    The budget is allocated in proportion to weight. Any allocation above a source's `max_rate` is
    redistributed to the others in the same way, or left unused if all are capped. A source with no
    words or no positive weight gets a target of 0.
    """
    sizes_df = docs.groupBy("source").agg(
        F.sum(word_count("text")).alias("source_size")
    )
    sources_df = stored(mixture.weighting(stored(sizes_df, "sources")), "sources")
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    capacity = size * float(mixture.max_rate)
    target = least(
        capacity,
        weight * _solve_words_per_weight(sources_df, weight, capacity, mixture.budget),
    )
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources_df.select(
        "source", size, "weight", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(
    sources_df: DataFrame, weight: Column, capacity: Column, budget: float
) -> float:
    """Find words per unit weight by water-filling: iterate until no more sources reach capacity."""
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, capacity).otherwise(0.0)
        )
        next_estimate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def sample_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each document's `size` and sampled number of `copies`, along with its source's
    `source_size`, `target` and `rate`.

    Sampling uses a hash of the seed, `doc_id` and `text`, so it is deterministic across reruns and
    task retries. Duplicate rows are counted separately and get the same number of copies. Rows with
    a null source are treated as one separate source.
    """
    fields = ["source_size", "target", "rate"]
    plan_df = plan_mixture(docs, mixture)
    lookup_df = plan_df.select(
        col("source").alias("key"), struct(*fields).alias("value")
    )
    plan_col = make_unique_column_name(docs, "_plan")
    plan_fields = {field: col(plan_col)[field] for field in fields}
    base_copies = floor(plan_fields["rate"])
    has_extra_copy = (
        uniform_hash(mixture.seed, "doc_id", "text") < plan_fields["rate"] - base_copies
    )
    new_columns = {
        "size": word_count("text"),
        **plan_fields,
        "copies": base_copies + has_extra_copy.cast("long"),
    }
    return (
        join_lookup(docs, col("source"), lookup_df, plan_col)
        .withColumns(new_columns)
        .drop(plan_col)
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Explode `sample_copy_counts` into one row per copy, with a zero-based `copy` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return sample_copy_counts(docs, mixture).withColumn("copy", explode(copy_indices))
