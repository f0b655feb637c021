"""DataFrame helpers shared by several operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from snapwake.functions.columns import evaluate_once
from snapwake.operators.skew import size_aware_lookup
from snapwake.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is reused or used in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, evaluating it once per row."""
    temp_col = make_unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, evaluate_once(struct))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to the shared scratch directory and read it back.

    Aggregates are materialized before being joined back to their input, so that Spark knows their
    size and can split skewed partitions, which it cannot do when joining an aggregation directly.
    """
    return materialize(df, label).rows


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the `value` in `lookup_df` for each row's `key` as `output_col`, or null if unmatched.

    `lookup_df` must have one row per `key`, and the join is null-safe. `df` is not shuffled if the
    lookup table's measured size is small; otherwise all rows except those with hot keys are.
    """
    join_key = make_unique_column_name(df, f"{output_col}_key")
    entries = lookup_df.select(
        F.struct("key").alias(join_key), col("value").alias(output_col)
    )
    keyed_df = df.withColumn(join_key, F.struct(key.alias("key")))
    return size_aware_lookup(keyed_df, entries, [join_key]).drop(join_key)


def with_row_index(
    df: DataFrame, partition_by: Column, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global zero-based row index, ordered by `partition_by` and then `order_by`.

    `df` must be materialized, and each partition is sorted by a single task. The caller must bound
    the cardinality of `partition_by`, because one offset per partition is broadcast.
    """
    key_col = make_unique_column_name(df, "_part")
    offset_col = make_unique_column_name(df, "_start")
    df = df.withColumn(key_col, partition_by)
    preceding_count = F.sum("count").over(Window.orderBy(key_col)) - col("count")
    offsets = (
        df.groupBy(key_col).count().select(key_col, preceding_count.alias(offset_col))
    )
    local_index = row_number().over(Window.partitionBy(key_col).orderBy(*order_by)) - 1
    joined_df = df.join(broadcast(offsets), key_col)
    return joined_df.withColumn(output_col, col(offset_col) + local_index).drop(
        key_col, offset_col
    )


def sample_labels(
    labels: DataFrame, label_col: str, limit: int, seed: int
) -> DataFrame:
    """Sample at most `limit` rows of `doc_id` and a boolean `good`, by a hash of the id.

    Ignores null ids and null labels, and drops documents with conflicting labels.
    """
    is_good = col(label_col).cast("boolean")
    labels_with_id = labels.filter(col("doc_id").isNotNull())
    label_bounds = labels_with_id.groupBy("doc_id").agg(
        F.min(is_good).alias("good"), F.max(is_good).alias("any_good")
    )
    consistent_labels = label_bounds.filter(col("good") == col("any_good")).select(
        "doc_id", "good"
    )
    return consistent_labels.orderBy(uniform_hash(seed, "doc_id"), "doc_id").limit(
        limit
    )
