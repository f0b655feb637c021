"""Test that skew-safe operators match native Spark and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, when

from snapwake.booktrade.match_features import enrich_pairs
from snapwake.booktrade.tables import CATALOG_LAYOUT
from snapwake.operators import skew
from snapwake.operators.skew import (
    HotKeys,
    lookup,
    size_aware_lookup,
    pair_join,
    repeat_rows,
    with_group_totals,
)
from tests.support import bag, get_physical_plan, settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_partition_share(df):
    arrow_table = df.select(spark_partition_id().alias("partition"), "*").toArrow()
    return (
        max(Counter(arrow_table["partition"].to_pylist()).values())
        / arrow_table.num_rows
    )


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 120,000 rows, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield spark.range(120_000, numPartitions=8).withColumn("k", key)


@pytest.mark.parametrize("how", ["full", "inner"])
def test_pair_join_matches_native_join(table, either_path, how):
    rng = random.Random(0)
    key_counts = list(
        enumerate((m, n) for m in (0, 1, 2, 4, 30) for n in (0, 1, 2, 4, 30))
    )
    left_df = table(
        "k int, a int",
        [(k, rng.randrange(3)) for k, (m, _) in key_counts for _ in range(m)],
    )
    right_df = table(
        "k int, b int",
        [(k, rng.randrange(9)) for k, (_, n) in key_counts for _ in range(n)],
    )
    assert bag(pair_join(left_df, right_df, "k", how)) == bag(
        left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(table, either_path, how):
    keys = [(1, None), (None, 1), (1, 1), (2, 2), (None, None)]
    df = table(
        "v int, a int, b int",
        [(n, *key) for key in keys for n in range(5)] + [(0, 3, 3)],
    )
    lookup_df = table(
        "b int, a int, w int", [(1, 1, 10), (3, 3, 30), (None, 1, 40), (4, 4, 50)]
    )
    assert bag(lookup(df, lookup_df, ["a", "b"], how)) == bag(
        df.join(lookup_df, ["a", "b"], how)
    )


def test_group_totals_match_native_window(table, either_path):
    keys = [(1, None)] * 5 + [(None, 1)] * 2 + [(None, None)] * 4 + [(2, 2)]
    df = table("a int, b int, v int", [(*key, n) for n, key in enumerate(keys)])
    expected_df = df.withColumn("total", F.sum("v").over(Window.partitionBy("a", "b")))
    assert bag(with_group_totals(df, ["a", "b"], {"total": F.sum("v")})) == bag(
        expected_df
    )


def test_hot_keys_beyond_broadcast_limit_are_distributed(spark, table, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", 2)
    df = table("k int, v int", [(k, v) for k in range(6) for v in range(30)] + [(6, 0)])
    with settings(spark, {skew.HOT_ROWS_SETTING: "3"}):
        hot_keys = HotKeys.of(df, ["k"])
        assert (
            hot_keys.table.count(),
            hot_keys.further.count(),
            hot_keys.outside(df).count(),
        ) == (2, 4, 1)
        counts_df = with_group_totals(df, ["k"], {"count": count("*")}, hot_keys)
        assert bag(counts_df) == bag(
            lookup(df, df.groupBy("k").count(), ["k"], hot=hot_keys)
        )
        pair_counts = bag(
            pair_join(df, df.toDF("k", "w"), "k").select("k", spark_partition_id())
        )
    assert pair_counts.total() == 6 * 900 + 1 and max(pair_counts.values()) < 450


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows_produces_exact_counts(table, spread):
    counts = [0, 1, 2, 10_000, 10_001, 25_000]
    repeated_df = repeat_rows(
        table("n bigint", [(n,) for n in counts]), col("n"), spread
    )
    assert bag(repeated_df.groupBy("n").count()) == bag([(n, n) for n in counts if n])


def test_pair_join_uses_single_join_without_hot_keys(spark):
    plan = get_physical_plan(pair_join(spark.range(50_000), spark.range(60_000), "id"))
    assert plan.count("Join") == 1 and "Broadcast" not in plan


def test_full_join_distributes_hot_key(spark, skewed):
    right_df = spark.range(1000).select(col("id").alias("k"), col("id").alias("v"))
    assert largest_partition_share(skewed.join(right_df, "k", "full")) > 1 / 3
    assert largest_partition_share(pair_join(skewed, right_df, "k")) < 0.2


def test_lookup_distributes_hot_key(skewed):
    assert (
        largest_partition_share(lookup(skewed, skewed.groupBy("k").count(), ["k"]))
        < 0.15
    )


def test_group_totals_distribute_hot_key(skewed):
    assert (
        largest_partition_share(with_group_totals(skewed, ["k"], {"n": count("*")}))
        < 0.15
    )


def test_pair_join_distributes_duplicate_rows(spark):
    # Always 0. Avoid a literal, which the optimizer would remove from the join key.
    key = least("id", lit(0)).alias("k")
    duplicates_df = spark.range(40_000, numPartitions=32).select(key)
    right_df = spark.range(3).select(key, "id")
    assert largest_partition_share(pair_join(duplicates_df, right_df, "k")) < 0.5


def test_frequent_keys_are_not_hot_when_many_share_a_partition(spark):
    uniform_df = spark.range(3_000_000).select((col("id") % 100).alias("k"))
    assert not HotKeys.of(uniform_df, ["k"])
    assert (
        HotKeys.of(
            uniform_df.select(least("k", lit(66)).alias("k")), ["k"]
        ).table.count()
        == 1
    )


@pytest.mark.parametrize("width, is_broadcast", [(10, True), (1000, False)])
def test_broadcast_decision_uses_uncompressed_size(spark, width, is_broadcast):
    lookup_df = spark.range(0, 200, 2).withColumn("text", lit("x" * width))
    with settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {skew.BROADCAST_BYTES_SETTING: "50000"}
    ):
        joined_df = size_aware_lookup(spark.range(1000), lookup_df, ["id"])
        plan = get_physical_plan(joined_df)
    assert ("Broadcast" in plan, "hashpartitioning" in plan) == (
        is_broadcast,
        not is_broadcast,
    )
    assert bag(joined_df) == bag(spark.range(1000).join(lookup_df, "id", "left"))


def test_many_to_many_isbn_does_not_cause_join_explosion(spark):
    # Joining every pair to every book with the placeholder ISBN would produce ten billion rows.
    id_string = col("id").cast("string")
    books_df = spark.range(100_000).withColumns(
        dict.fromkeys(CATALOG_LAYOUT.columns, id_string)
    )
    old_df = books_df.filter("id % 2 = 0").withColumn("isbn_10", lit("stand-in"))
    pairs_df = (
        spark.range(200_000)
        .select(lit("stand-in"), id_string)
        .toDF("old_isbn", "new_isbn")
    )
    enriched_df = enrich_pairs(pairs_df, old_df, books_df)
    assert bag(enriched_df.groupBy("same_label").count()) == bag(
        [(True, 50_000), (None, 150_000)]
    )
