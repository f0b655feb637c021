"""Cell-level comparison of the row pairs returned by `keys.pair_unambiguous_rows`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from snapwake.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    NEW,
    OLD,
    REPORTED_CHANGE_TYPES,
    UNCHANGED,
    UPDATE,
    has_change_type,
    get_latest_image,
)
from snapwake.functions.columns import get_columns, pack_struct, unpack_struct
from snapwake.functions.equality import Equality
from snapwake.layout import Layout
from snapwake.operators.diff import classify_by_rules
from snapwake.operators.keys import all_not_null

COSMETIC = "C"


def changed_cells(pairs_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per changed value of a matched key, in both tracked and ignored columns.

    The output has the key, `column_name`, `old_value` and `new_value` as strings, and `is_tracked`.
    """
    images = {"old_value": OLD, "new_value": NEW}
    cells_df = _unpivot_cells(
        pairs_df.filter(has_change_type(UPDATE, UNCHANGED)),
        layout.keys,
        layout.values,
        images,
    )
    changed_df = cells_df.filter(~col("old_value").eqNullSafe(col("new_value")))
    return changed_df.withColumn(
        "is_tracked", col("column_name").isin(list(layout.tracked))
    )


def mark_cosmetic(pairs_df: DataFrame, rules: Mapping[str, Equality]) -> DataFrame:
    """Return inserts, deletes and updates, with `change_type` C for updates equal under `rules`."""
    reclassified_df = classify_by_rules(
        pairs_df.filter(has_change_type(*REPORTED_CHANGE_TYPES)), rules
    )
    return reclassified_df.replace(UNCHANGED, COSMETIC, [CHANGE_TYPE])


def three_way_merge(
    pairs_df: DataFrame, patched_df: DataFrame, layout: Layout
) -> DataFrame:
    """Merge the new rows with `patched_df` (one row per key), using the old rows as the base.

    For keys present in all three, returns one row per tracked value that either side changed, with
    `base_value`, `extract_value`, `patch_value`, the `resolution` ('extract', 'patch', 'both' or
    'conflict') and the `merged_value`, which keeps the base value in a conflict.
    """
    patches_df = patched_df.select(
        *get_columns(layout.keys), pack_struct(layout.tracked).alias("_patch")
    )
    joined_df = pairs_df.filter(has_change_type(UPDATE, UNCHANGED)).join(
        patches_df, list(layout.keys)
    )
    images = {"base_value": OLD, "extract_value": NEW, "patch_value": "_patch"}
    base, extract, patch = get_columns(images)
    extract_changed = ~extract.eqNullSafe(base)
    patch_changed = ~patch.eqNullSafe(base)

    def build_result(resolution: str, value: Column) -> Column:
        return struct(lit(resolution).alias("resolution"), value.alias("merged_value"))

    merge_result = (
        when(~patch_changed, build_result("extract", extract))
        .when(~extract_changed, build_result("patch", patch))
        .when(extract.eqNullSafe(patch), build_result("both", extract))
        .otherwise(build_result("conflict", base))
    )
    cells_df = _unpivot_cells(joined_df, layout.keys, layout.tracked, images).filter(
        extract_changed | patch_changed
    )
    return cells_df.select(
        "*", *unpack_struct(merge_result, ["resolution", "merged_value"])
    )


def find_rekeyed_pairs(
    pairs_df: DataFrame, identity_columns: Sequence[str]
) -> DataFrame:
    """Find deletes and inserts that match one-to-one on `identity_columns`.

    Returns those columns and the `old` and `new` images. Rows are aggregated rather than joined,
    so a placeholder value shared by thousands of rows cannot cause a join explosion.
    """
    candidates_df = pairs_df.filter(has_change_type(INSERT, DELETE)).select(
        *unpack_struct(get_latest_image(), identity_columns), OLD, NEW
    )
    is_unique = (count(OLD) == 1) & (count(NEW) == 1)
    grouped_df = (
        candidates_df.filter(all_not_null(identity_columns))
        .groupBy(*get_columns(identity_columns))
        .agg(F.max(OLD).alias(OLD), F.max(NEW).alias(NEW), is_unique.alias("_unique"))
    )
    return grouped_df.filter("_unique").drop("_unique")


def _unpivot_cells(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    images: Mapping[str, str],
) -> DataFrame:
    """Unpivot to one row per key and column. `images` maps output names to source structs."""
    cells = [
        struct(
            lit(name).alias("column_name"),
            *(
                col(image)[name].cast("string").alias(alias)
                for alias, image in images.items()
            ),
        )
        for name in columns
    ]
    return df.select(*get_columns(keys), inline(array(*cells)))
