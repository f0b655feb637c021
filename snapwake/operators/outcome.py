"""Compare an extract with the stored state.

The two hashes of a stored row take 64 bytes and compress poorly, often using as much space as its
values, which must be shuffled anyway. Rows are therefore matched and compared on the hash input
strings, and hashed after the shuffle. Stored hashes are read only when needed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from snapwake.changes import (
    CHANGE_TYPE,
    HELD,
    INSERT,
    NEW,
    OLD,
    UPDATE,
    classify_change,
    has_change_type,
)
from snapwake.config import DuplicateKeys, Feed
from snapwake.errors import StateError
from snapwake.functions.columns import get_columns, pack_struct, quoted
from snapwake.functions.hashing import build_hash_input
from snapwake.layout import (
    STORED_KEY_HASH,
    STORED_NONKEY_HASH,
    HashMode,
    Layout,
    fold_case,
    stored_name,
)
from snapwake.operators.skew import HotKeys, size_aware_lookup, pair_join
from snapwake.sources.store import State
from snapwake.sources.stored_format import compute_hash_columns

log = logging.getLogger(__name__)

_KEY = "_key"
_PROTECTED = "_protected"


@dataclass(frozen=True)
class Baseline:
    """A stored state aligned with the current schema for comparison with extracts.

    `rows` has the current stored columns. Those in `added` did not exist when the state was written
    and are null; `layout` is the current layout without them. `hashes` lists the stored hash
    columns that are compared instead of the values.
    """

    rows: DataFrame
    layout: Layout
    added: tuple[str, ...]
    hashes: tuple[str, ...]

    @classmethod
    def of(cls, state: State, feed: Feed, schema: StructType) -> Baseline:
        """Build a baseline by aligning `state` with the current stored `schema`."""
        stored_fields = {fold_case(field.name): field for field in state.rows.schema}
        added = tuple(
            n
            for n in feed.layout.columns
            if fold_case(stored_name(n)) not in stored_fields
        )
        missing_keys = [name for name in feed.layout.keys if name in added]
        if missing_keys:
            raise StateError(f"the stored state lacks the key columns {missing_keys}")

        columns, schema_matches = [], True
        for field in schema:
            stored_field = stored_fields.get(fold_case(field.name))
            column = col(quoted(stored_field.name)) if stored_field else lit(None)
            if (
                not stored_field
                or stored_field.dataType.simpleString() != field.dataType.simpleString()
            ):
                column = column.cast(field.dataType)
                schema_matches = False
            columns.append(column.alias(field.name))
        hashes = _get_reusable_hash_columns(state, feed, schema_matches)
        return cls(
            state.rows.select(columns), feed.layout.without(added), added, hashes
        )

    def key(self, df: DataFrame) -> Column:
        """Return the join key for rows in the stored format."""
        if STORED_KEY_HASH in self.hashes:
            return col(STORED_KEY_HASH)
        return self.text(df, self.layout.keys)

    def tracked(self, pairs: DataFrame, image: str) -> Column:
        """Return the expression used to detect changes between row images in the stored format."""
        if STORED_NONKEY_HASH in self.hashes:
            return col(image)[STORED_NONKEY_HASH]
        return self.text(pairs, self.layout.tracked, image)

    def text(
        self, df: DataFrame, columns: Sequence[str], image: str | None = None
    ) -> Column:
        """Build the hash input for the given feed columns from stored-format rows or row images."""
        return build_hash_input(
            df, [stored_name(name) for name in columns], self.layout.hash_mode, image
        )


def _get_reusable_hash_columns(
    state: State, feed: Feed, schema_matches: bool
) -> tuple[str, ...]:
    record = state.record
    layout_matches = (
        record.layout == feed.layout if record else feed.trust_stored_hashes
    )
    if not (layout_matches and schema_matches):
        log.info(
            "%s: the state's columns or roles differ or are unknown; rehashing",
            feed.name,
        )
        return ()
    if feed.trust_stored_hashes:
        return STORED_KEY_HASH, STORED_NONKEY_HASH
    return (STORED_KEY_HASH,) if state.is_bucketed else ()


@dataclass(frozen=True)
class DeleteScope:
    """Limits which rows missing from an extract are deleted; the rest are retained as `HELD`.

    `listed` has a subset of the feed's columns and selects the stored rows with matching values.
    Values are matched the same way as the feed's keys or, if `exact`, column by column.
    """

    listed: DataFrame
    deletes_listed: bool
    exact: bool = False

    @classmethod
    def only(cls, listed: DataFrame) -> DeleteScope:
        """Delete only the listed rows, such as those from sources that delivered data."""
        return cls(listed, deletes_listed=True)

    @classmethod
    def excluding(cls, listed: DataFrame) -> DeleteScope:
        """Delete all but the listed rows, such as those with quarantined keys."""
        return cls(listed, deletes_listed=False)

    def protect(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Flag the stored rows that this scope protects from deletion, keeping existing flags."""
        hash_mode = HashMode.FRAMED if self.exact else layout.hash_mode
        scope_columns = [name for name in layout.columns if name in self.listed.columns]
        if len(scope_columns) != len(self.listed.columns):
            raise StateError(
                f"the state lacks some of the scope columns {self.listed.columns}"
            )
        df = df.withColumn(
            "_scope",
            build_hash_input(df, list(map(stored_name, scope_columns)), hash_mode),
        )
        scope_keys = self.listed.select(
            build_hash_input(self.listed, scope_columns, hash_mode), lit(True)
        )
        joined = size_aware_lookup(
            df, scope_keys.toDF("_scope", "_listed").distinct(), ["_scope"]
        )
        is_protected = col(_PROTECTED) | (
            col("_listed").isNotNull() != self.deletes_listed
        )
        return joined.withColumn(_PROTECTED, is_protected).drop("_listed", "_scope")


def compare_with_baseline(
    incoming: DataFrame,
    baseline: Baseline,
    feed: Feed,
    scopes: Sequence[DeleteScope] = (),
) -> DataFrame:
    """Return every matched pair and unmatched row in the stored format, with its change type.

    Inserts and updates take the incoming values. All other rows keep their stored values, even in
    ignored columns, so the state reflects what was last published to consumers. Columns not yet in
    the state are excluded from the comparison and populated from the extract.
    """
    stored = baseline.rows.withColumn(_PROTECTED, lit(feed.partial_extracts))
    for scope in () if feed.partial_extracts else scopes:
        stored = scope.protect(stored, baseline.layout)

    image_columns = [*map(stored_name, feed.layout.columns), *baseline.hashes]
    pairs = pair_join(
        stored.select(
            baseline.key(stored).alias(_KEY),
            _PROTECTED,
            pack_struct(image_columns).alias(OLD),
        ),
        incoming.select(
            baseline.key(incoming).alias(_KEY), pack_struct(image_columns).alias(NEW)
        ),
        _KEY,
        hot=None if feed.duplicate_keys is DuplicateKeys.PAIR else HotKeys(),
    )
    old, new = col(OLD), col(NEW)
    change_type = when(new.isNull() & col(_PROTECTED), HELD).otherwise(
        classify_change(
            old, new, baseline.tracked(pairs, OLD) != baseline.tracked(pairs, NEW)
        )
    )
    output_image = when(has_change_type(INSERT, UPDATE), new).otherwise(old)
    values = {name: output_image[name] for name in image_columns}
    values |= {stored_name(name): new[stored_name(name)] for name in baseline.added}
    outcome = pairs.withColumn(CHANGE_TYPE, change_type).withColumns(values)
    hash_exprs = compute_hash_columns(outcome, feed.layout)
    hashed = outcome.withColumns(
        {name: hash_exprs[name] for name in hash_exprs if name not in image_columns}
    )
    return hashed.select(*get_columns(incoming.columns), CHANGE_TYPE)
