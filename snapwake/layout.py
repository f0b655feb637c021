"""A feed's columns, their roles, and their stored names."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from snapwake.errors import ConfigError

# Storage format: the hash column names for extracts and state, the prefix for state data
# columns, and the characters that are not allowed in stored column names.
KEY_HASH = "keyhash"
NONKEY_HASH = "nonkeyhash"
STORED_KEY_HASH = "currentkeyhash"
STORED_NONKEY_HASH = "currentnonkeyhash"
STORED_PREFIX = "PCP"
INVALID_NAME_CHARS_PATTERN = r"[\s,;{}()]+"

RESERVED_NAMES = (KEY_HASH, NONKEY_HASH, STORED_KEY_HASH, STORED_NONKEY_HASH)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class HashMode(StrEnum):
    """How column values are concatenated before hashing."""

    CONCAT = "concat"
    """No separator, with null encoded as 'null'. Compatible with existing state, but
    ('ab', 'c') collides with ('a', 'bc')."""

    FRAMED = "framed"
    """Each value is length-prefixed, so hash inputs are equal only if all their values are."""


def stored_name(name: str) -> str:
    """Return a data column's name in the state: 'Qty in Stock' becomes 'PCPQty_in_Stock'."""
    return STORED_PREFIX + re.sub(INVALID_NAME_CHARS_PATTERN, "_", name, flags=re.ASCII)


def fold_case(name: str) -> str:
    """Lowercase the ASCII letters in `name` for case-insensitive collision checks."""
    return name.translate(_ASCII_LOWER)


@dataclass(frozen=True)
class Layout:
    """Column roles: keys identify a row, tracked columns are compared, ignored ones pass through.

    Every column that is neither in `keys` nor in `ignored` is tracked. A column in both is
    ignored. Values are hashed and written in the order of `columns`.
    """

    columns: Sequence[str]
    keys: Sequence[str]
    ignored: Sequence[str] = ()
    hash_mode: HashMode = HashMode.CONCAT

    def __post_init__(self) -> None:
        unknown = [
            name for name in (*self.keys, *self.ignored) if name not in self.columns
        ]
        if unknown:
            raise ConfigError(f"roles are given for unknown columns {unknown}")
        ignored = tuple(name for name in self.columns if name in self.ignored)
        keys = tuple(
            name for name in self.columns if name in self.keys and name not in ignored
        )
        object.__setattr__(self, "columns", tuple(self.columns))
        object.__setattr__(self, "keys", keys)
        object.__setattr__(self, "ignored", ignored)
        object.__setattr__(self, "hash_mode", HashMode(self.hash_mode))
        errors = self._problems()
        if errors:
            raise ConfigError("; ".join(errors))

    @property
    def tracked(self) -> tuple[str, ...]:
        """The columns compared to detect updates."""
        return tuple(name for name in self.values if name not in self.ignored)

    @property
    def values(self) -> tuple[str, ...]:
        """All non-key columns."""
        return tuple(name for name in self.columns if name not in self.keys)

    def without(self, names: Iterable[str]) -> Layout:
        """Return a copy of this layout with the named columns dropped."""
        dropped = set(names)
        return replace(
            self,
            columns=[name for name in self.columns if name not in dropped],
            keys=[name for name in self.keys if name not in dropped],
            ignored=[name for name in self.ignored if name not in dropped],
        )

    def framed(self) -> Layout:
        """Return a copy that uses `HashMode.FRAMED`, so rows are compared column by column."""
        return replace(self, hash_mode=HashMode.FRAMED)

    def _problems(self) -> list[str]:
        errors = []
        if not self.keys:
            errors.append("no column is a key")
        if not all(self.columns):
            errors.append("a column has no name")
        seen: dict[str, str] = {}
        for name in filter(None, self.columns):
            if fold_case(name) in RESERVED_NAMES:
                errors.append(f"the name {name!r} is reserved")
            stored = fold_case(stored_name(name))
            if stored in seen:
                errors.append(
                    f"the names {seen[stored]!r} and {name!r} clash when stored"
                )
            seen[stored] = name
        return errors
