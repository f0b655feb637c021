"""Apply individual change records, which may be late, duplicated or invalid, to a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, unhex, when

from snapwake.changes import CHANGE_TYPE, DELETE, REPORTED_CHANGE_TYPES
from snapwake.functions.columns import get_columns
from snapwake.functions.hashing import hash_columns
from snapwake.layout import HashMode, Layout
from snapwake.operators.keys import all_not_null, get_latest_rows
from snapwake.operators.skew import size_aware_lookup

# Hash of a key, or of a key and its tracked values, used to test membership in a snapshot.
FACT = "fact"


@dataclass(frozen=True)
class PatchFormat:
    """Describes change records with a full row, an ID, a change time and an op code (I, U or D).

    Records with the same ID are exact duplicates.
    """

    layout: Layout
    id_column: str = "patch_id"
    time_column: str = "changed_at"
    code_column: str = "op_code"

    @property
    def order(self) -> tuple[str, str]:
        """The columns that sort patches from earliest to latest."""
        return self.time_column, self.id_column

    def is_valid(self) -> Column:
        """Return whether a patch has a key, a change time and a known op code; never null."""
        required_columns = [*self.layout.keys, self.time_column, self.code_column]
        return all_not_null(required_columns) & col(self.code_column).isin(
            *REPORTED_CHANGE_TYPES
        )

    def is_delete(self) -> Column:
        """Return whether a valid patch deletes its key."""
        return col(self.code_column) == DELETE

    def facts(self, df: DataFrame) -> list[Column]:
        """Return two membership hashes per row: of its key, and of its key and tracked values."""
        keys = self.layout.keys
        tracked = self.layout.tracked
        return [
            unhex(hash_columns(df, columns, HashMode.FRAMED))
            for columns in (keys, keys + tracked)
        ]

    def distinct_facts(self, df: DataFrame) -> DataFrame:
        """Return the distinct membership hashes of a snapshot or a set of patches."""
        return df.select(explode(array(*self.facts(df))).alias(FACT)).distinct()

    def winners(self, patches: DataFrame) -> DataFrame:
        """Return the latest valid patch for each key."""
        return get_latest_rows(
            patches.filter(self.is_valid()), self.layout.keys, self.order
        )


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    code_column: str = CHANGE_TYPE,
) -> DataFrame:
    """Apply upserts and deletes to a snapshot, replacing all existing rows of each changed key.

    Keys are compared column by column with null-safe equality. Columns that exist only in `changes`
    are null on unchanged rows. The operation is idempotent.
    """
    join_key = struct(*get_columns(keys)).alias("_key")
    changed_keys = changes.select(join_key).distinct()
    unchanged = size_aware_lookup(
        snapshot.select(join_key, "*"), changed_keys, ["_key"], "left_anti"
    )
    upserts = changes.filter(col(code_column) != DELETE).drop(code_column)
    return unchanged.drop("_key").unionByName(upserts, allowMissingColumns=True)


def classify_patch_effects(
    patches: DataFrame, snapshot_hashes: DataFrame, patch_format: PatchFormat
) -> DataFrame:
    """Return each patch's ID, key and the `effect` it would have on a snapshot if applied alone.

    `snapshot_hashes` holds the snapshot's `distinct_facts`, or at least those the patches look up.
    The effect is 'invalid', 'delete', 'unknown_delete', 'insert', 'no_change' or 'update'.
    """
    keys = patch_format.layout.keys
    flags = ("_has_key", "_has_values")
    flagged_patches = patches.select(
        patch_format.id_column,
        *get_columns(keys),
        *(
            hash_expr.alias(f"{flag}_fact")
            for flag, hash_expr in zip(flags, patch_format.facts(patches))
        ),
        patch_format.is_valid().alias("_valid"),
        patch_format.is_delete().alias("_deletes"),
    )
    for flag in flags:
        hash_lookup = snapshot_hashes.select(
            col(FACT).alias(f"{flag}_fact"), lit(True).alias(flag)
        )
        flagged_patches = flagged_patches.join(hash_lookup, f"{flag}_fact", "left")
    has_key = col("_has_key").isNotNull()
    effect = (
        when(~col("_valid"), "invalid")
        .when(col("_deletes"), when(has_key, "delete").otherwise("unknown_delete"))
        .when(~has_key, "insert")
        .when(col("_has_values"), "no_change")
        .otherwise("update")
    )
    return flagged_patches.select(
        patch_format.id_column, *get_columns(keys), effect.alias("effect")
    )
