"""Compare two snapshots by key.

Rows are matched on their concatenated key columns and compared on their concatenated tracked
columns. A key with m old and n new rows yields m * n pairs. Only operators that return one row per
pair build those pairs; the others count matches instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    conv,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    substring,
    when,
)

from snapwake.changes import (
    CHANGE_TYPE,
    CHANGE_TYPE_NAMES,
    DELETE,
    INSERT,
    NEW,
    OLD,
    REPORTED_CHANGE_TYPES,
    UNCHANGED,
    UPDATE,
    classify_change,
    has_change_type,
)
from snapwake.functions.columns import get_columns, pack_struct, unpack_struct
from snapwake.functions.equality import Equality
from snapwake.functions.hashing import hash_columns, build_hash_input
from snapwake.layout import HashMode, Layout
from snapwake.operators.sieve import sieve
from snapwake.operators.skew import (
    HotKeys,
    lookup,
    size_aware_lookup,
    pair_join,
    repeat_rows,
)
from snapwake.sources.scratch import materialize

_KEY = "_key"
_TRACKED = "_tracked"
_IS_NEW = "_is_new"
_ROW = "_row"
_COMPARED = (INSERT, UPDATE, DELETE, UNCHANGED)


def pair_rows(
    old: DataFrame, new: DataFrame, layout: Layout, unique: bool = False
) -> DataFrame:
    """Full outer join two snapshots by key, returning the `old` and `new` row images.

    Set `unique` when keys are known to be unique, to skip hot key detection.
    """
    sides = [
        df.select(_key_text(df, layout), pack_struct(layout.columns).alias(image))
        for image, df in ((OLD, old), (NEW, new))
    ]
    return pair_join(*sides, _KEY, hot=HotKeys() if unique else None).drop(_KEY)


def classify(
    old: DataFrame, new: DataFrame, layout: Layout, unique: bool = False
) -> DataFrame:
    """Return the output of `pair_rows` with a leading `change_type` column: I, U, D or N."""
    pairs = pair_rows(old, new, layout, unique)
    before, after = (
        build_hash_input(pairs, layout.tracked, layout.hash_mode, side)
        for side in (OLD, NEW)
    )
    change_type = classify_change(col(OLD), col(NEW), before != after)
    return pairs.select(change_type.alias(CHANGE_TYPE), OLD, NEW)


def build_change_feed(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Flatten the output of `classify` into columns prefixed with `old_` and `new_`."""
    return classify(old, new, layout).select(
        CHANGE_TYPE,
        *unpack_struct(OLD, layout.columns, "old_"),
        *unpack_struct(NEW, layout.columns, "new_"),
    )


def build_next_snapshot(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows a run would store: new rows for inserts and updates, old if unchanged."""
    retained = classify(old, new, layout).filter(~has_change_type(DELETE))
    image = when(has_change_type(UNCHANGED), col(OLD)).otherwise(col(NEW))
    return retained.select(unpack_struct(image, layout.columns))


def diff_by_hash(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return the inserts, updates and deletes between snapshots with wide rows and unique keys.

    The result has `change_type` and the new values, or the old values for a delete. The comparison
    shuffles only keys and hashes. A second scan then prefilters the rows to the changed keys,
    however many there are, so very few unchanged rows are shuffled.
    """
    old_hashes, new_hashes = (
        df.select(
            _key_text(df, layout), hash_columns(df, layout.tracked, layout.hash_mode)
        )
        for df in (old, new)
    )
    hashes = old_hashes.toDF(_KEY, OLD).join(new_hashes.toDF(_KEY, NEW), _KEY, "full")
    change_type = classify_change(col(OLD), col(NEW), col(OLD) != col(NEW))
    side_and_key = struct(col(NEW).isNotNull().alias(_IS_NEW), _KEY).alias("_image")
    classified = hashes.select(side_and_key, change_type.alias(CHANGE_TYPE))
    changed_keys = materialize(
        classified.filter(has_change_type(*REPORTED_CHANGE_TYPES)), "changed-keys"
    )
    sides = (
        df.select(
            struct(lit(is_new).alias(_IS_NEW), _key_text(df, layout)).alias("_image"),
            pack_struct(layout.columns).alias(_ROW),
        )
        for is_new, df in ((False, old), (True, new))
    )
    changed_rows = sieve(DataFrame.union(*sides), changed_keys, "_image").join(
        changed_keys.rows, "_image"
    )
    return changed_rows.select(CHANGE_TYPE, *unpack_struct(_ROW, layout.columns))


def inserted_rows(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return the new rows whose key is not in `old`. Only the key columns of `old` are read."""
    old_keys = old.select(_key_text(old, layout)).distinct()
    new_rows = new.select(_key_text(new, layout), *get_columns(layout.columns))
    return lookup(new_rows, old_keys, [_KEY], "left_anti").drop(_KEY)


def deleted_rows(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return the old rows whose key is not in `new`."""
    return inserted_rows(old=new, new=old, layout=layout)


def updated_rows(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return each new row once per old row with the same key and different tracked values."""
    return _select_by_change_type(UPDATE, new, old, layout)


def unchanged_rows(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return each old row once per new row with the same key and tracked values."""
    return _select_by_change_type(UNCHANGED, old, new, layout)


def count_changes(old: DataFrame, new: DataFrame, layout: Layout) -> DataFrame:
    """Return one row with the `inserted`, `updated`, `deleted` and `unchanged` counts."""
    weighted, _ = _weigh(old, new, layout)
    return weighted.agg(*_change_type_sums())


def count_changes_by(
    old: DataFrame, new: DataFrame, layout: Layout, column: str
) -> DataFrame:
    """Count changes per value of `column`, always adding a grand total row flagged `is_total`.

    Deletes are grouped by their old value and all other change types by their new value.
    """
    weighted, _ = _weigh(old, new, layout, old_columns=[column], new_columns=[column])
    group_value = col(_ROW)[column]
    new_or_deleted = weighted.filter(col(_IS_NEW) | (col(DELETE) > 0))
    exploded = new_or_deleted.withColumn("is_total", explode(lit([False, True])))
    total_placeholder = old.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    return (
        exploded.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(when(~col("is_total"), group_value).alias(column), "is_total")
        .agg(*_change_type_sums())
    )


def estimate_changes(
    old: DataFrame, new: DataFrame, layout: Layout, hex_digits: int = 1
) -> DataFrame:
    """Estimate change counts by sampling the keys whose hash starts with `hex_digits` zeros.

    The sample is deterministic and includes a key's rows on both sides or on neither. Returns one
    row per change type, with `sampled_rows` and the extrapolated `estimated_rows`.
    """
    samples = [
        df.filter(
            hash_columns(df, layout.keys, layout.hash_mode).startswith("0" * hex_digits)
        )
        for df in (old, new)
    ]
    counts = count_changes(*samples, layout).toDF(*_COMPARED)
    counts_by_type = counts.unpivot([], list(_COMPARED), CHANGE_TYPE, "sampled_rows")
    return counts_by_type.withColumn(
        "estimated_rows", col("sampled_rows") * 16**hex_digits
    )


def multiset_diff(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value combinations of `columns` whose `old_copies` and `new_copies` differ.

    No key is required. `change_type` is I if the count increased and D if it decreased.
    """
    is_new = col(_IS_NEW)
    combined = old.select(*get_columns(columns), lit(False).alias(_IS_NEW)).union(
        new.select(*get_columns(columns), lit(True))
    )
    old_count = count_if(~is_new)
    new_count = count_if(is_new)
    counts = combined.groupBy(*get_columns(columns)).agg(
        when(new_count > old_count, INSERT).otherwise(DELETE).alias(CHANGE_TYPE),
        old_count.alias("old_copies"),
        new_count.alias("new_copies"),
    )
    return counts.filter(col("old_copies") != col("new_copies"))


def have_same_rows(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> bool:
    """Check whether `multiset_diff` would be empty, without shuffling the input rows.

    Row hashes from one side are added to two checksums and those from the other are subtracted,
    using 60 hash bits for each. A false match is about as unlikely as a hash collision.
    """
    left_hashes, right_hashes = (
        df.select(hash_columns(df, columns, HashMode.FRAMED), lit(sign)).toDF(
            "hash", "sign"
        )
        for df, sign in ((left, 1), (right, -1))
    )
    hash_parts = (
        conv(substring("hash", start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    checksums = [
        F.sum((part * col("sign")).cast("decimal(28,0)")) for part in hash_parts
    ]
    return not any(left_hashes.union(right_hashes).agg(*checksums).first())


def membership_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys present on only one side, with their `change_type` and `row_count`."""
    return (
        multiset_diff(old, new, keys)
        .filter(least("old_copies", "new_copies") == 0)
        .withColumn("row_count", greatest("old_copies", "new_copies"))
        .drop("old_copies", "new_copies")
    )


def classify_by_rules(pairs: DataFrame, rules: Mapping[str, Equality]) -> DataFrame:
    """Classify pairs of row images using an equality rule for each tracked column.

    Adds `change_type` and, for updates, the array `changed_columns` in the order of `rules`.
    """
    old, new = col(OLD), col(NEW)
    changed_names = [
        when(~is_equal(old[name], new[name]), name) for name, is_equal in rules.items()
    ]
    changed_columns = col("changed_columns")
    return (
        pairs.withColumn("changed_columns", array_compact(array(*changed_names)))
        .withColumn(
            CHANGE_TYPE, classify_change(old, new, array_size(changed_columns) > 0)
        )
        .withColumn("changed_columns", when(has_change_type(UPDATE), changed_columns))
    )


def _key_text(rows: DataFrame, layout: Layout) -> Column:
    return build_hash_input(rows, layout.keys, layout.hash_mode).alias(_KEY)


def _weigh(
    old: DataFrame,
    new: DataFrame,
    layout: Layout,
    old_columns: Sequence[str] = (),
    new_columns: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Add a weight column per change type, holding the number of changes each row represents.

    Each pair is counted on its new row. Only the requested columns are shuffled, packed in the
    `_ROW` struct. Also returns whether any hot keys were found.
    """

    def prepare_side(
        rows: DataFrame, is_new: bool, columns: Sequence[str]
    ) -> DataFrame:
        return rows.select(
            _key_text(rows, layout),
            hash_columns(rows, layout.tracked, layout.hash_mode).alias(_TRACKED),
            lit(is_new).alias(_IS_NEW),
            *([pack_struct(columns).alias(_ROW)] if columns else []),
        )

    is_new, old_count, new_count, equal_count = (
        col(name) for name in (_IS_NEW, "olds", "news", "equals")
    )
    combined = prepare_side(old, False, old_columns).unionByName(
        prepare_side(new, True, new_columns), allowMissingColumns=True
    )
    hot = HotKeys.of(combined, [_KEY])
    with_counts = _count_matches(hot.outside(combined))
    if hot:
        with_counts = with_counts.unionByName(
            _count_hot_key_matches(hot.inside(combined), hot)
        )
    weights = {
        INSERT: (is_new & (old_count == 0)).cast("bigint"),
        UPDATE: when(is_new, old_count - equal_count).otherwise(0),
        DELETE: (~is_new & (new_count == 0)).cast("bigint"),
        UNCHANGED: when(is_new, equal_count).otherwise(0),
    }
    return with_counts.withColumns(weights), bool(hot)


def _count_matches(rows: DataFrame) -> DataFrame:
    """Add per-key counts: `olds`, `news` and `equals` (old rows with this row's tracked hash)."""
    is_new = col(_IS_NEW)
    window = Window.partitionBy(_KEY).orderBy(_TRACKED)
    key_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_hash_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return rows.withColumns(
        {
            "olds": count_if(~is_new).over(key_window),
            "news": count_if(is_new).over(key_window),
            "equals": count_if(~is_new).over(same_hash_window),
        }
    )


def _count_hot_key_matches(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the `_count_matches` counts by partial aggregation, for keys too large for a window."""
    is_new = col(_IS_NEW)
    variant_keys = [_KEY, _TRACKED]
    variant_counts = rows.groupBy(variant_keys).agg(
        count_if(~is_new).alias("equals"), count_if(is_new).alias("new_equals")
    )
    key_counts = variant_counts.groupBy(_KEY).agg(
        F.sum("equals").alias("olds"), F.sum("new_equals").alias("news")
    )
    counts = variant_counts.join(hot.for_joining(key_counts), _KEY)
    return size_aware_lookup(rows, counts, variant_keys, "inner").drop("new_equals")


def _change_type_sums() -> list[Column]:
    return [
        coalesce(F.sum(kind), lit(0)).alias(CHANGE_TYPE_NAMES[kind])
        for kind in _COMPARED
    ]


def _select_by_change_type(
    change_type: str, output_side: DataFrame, other_side: DataFrame, layout: Layout
) -> DataFrame:
    """Return the `output_side` row of every U or N pair; both change types are symmetric."""
    weighted, is_skewed = _weigh(
        other_side, output_side, layout, new_columns=layout.columns
    )
    repeated = repeat_rows(weighted, col(change_type), spread=is_skewed)
    return repeated.select(unpack_struct(_ROW, layout.columns))
