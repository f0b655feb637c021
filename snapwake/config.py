"""Feed configuration classes and YAML loading."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlsplit

import yaml

from snapwake.errors import ConfigError
from snapwake.layout import HashMode, Layout

# YAML boolean literals. A flag with no value is treated as false.
_TRUE_WORDS = ("true", "yes", "on")
_FALSE_WORDS = ("false", "no", "off", "null", "~")

_Choice = TypeVar("_Choice", bound=StrEnum)


class DuplicateKeys(StrEnum):
    """Policy for handling duplicate keys."""

    PAIR = "pair"
    """Compare every stored row with every incoming row that has the same key."""

    REFUSE = "refuse"
    """Fail with a report before anything is written."""

    TRUST_UNIQUE = "trustUnique"
    """Skip the duplicate check because the source guarantees unique keys."""


class MalformedRecords(StrEnum):
    """Policy for handling bad quoting, wrong field counts and invalid headers."""

    TOLERATE = "tolerate"
    """Parse quotes leniently, pad short records and truncate long ones. An invalid header still
    fails the run."""

    REFUSE = "refuse"
    """Fail with a report and leave the state unchanged."""

    QUARANTINE = "quarantine"
    """Process valid records, report malformed ones, and retain any stored rows that the malformed
    records might correspond to."""


@dataclass(frozen=True)
class CsvFormat:
    """The CSV dialect of a feed's extracts and change files."""

    header: bool = True

    multi_line: bool = False
    """Whether quoted values in an extract may contain line breaks. Spark cannot split such files,
    so a large extract should be delivered as multiple files."""

    escape: str = "\\"
    """The character that escapes a quote inside a quoted value: a backslash or another quote."""

    line_separator: str | None = None
    """The line separator for extracts. Detected from each file's first record by default."""

    single_file: bool = False
    """Whether to write each change type as a single file instead of a directory of part files."""

    malformed: MalformedRecords = MalformedRecords.TOLERATE
    """When records are validated, even a `multi_line` file is read in parallel."""

    def __post_init__(self) -> None:
        if len(self.escape) != 1:
            raise ConfigError(
                f"the quote escape must be one character, not {self.escape!r}"
            )


@dataclass(frozen=True)
class FeedPaths:
    """Storage paths for a feed. `{run}` in `output_prefix` is a placeholder for the run number."""

    current: str
    staging: str
    output_prefix: str

    def __post_init__(self) -> None:
        if not (self.current and self.staging and self.output_prefix):
            raise ConfigError(
                "the current table, the new table and the output each need a path"
            )
        current, staging = (
            posixpath.normpath(path) + "/" for path in (self.current, self.staging)
        )
        if current.startswith(staging) or staging.startswith(current):
            raise ConfigError("the current and the new table need separate paths")
        if posixpath.normpath(self.output_prefix + "_").startswith((current, staging)):
            raise ConfigError(
                "change files cannot lie inside the current or the new table"
            )

    @property
    def reports(self) -> str:
        """The directory for rejection and quarantine reports, next to the state directory."""
        return self.current.rstrip("/") + ".reports"

    @classmethod
    def under(cls, base_dir: str) -> FeedPaths:
        """Return the default paths under `base_dir`, with a separate output directory per run."""
        return cls("current", "staging", "outbox/{run}/changes").relative_to(base_dir)

    def relative_to(self, base_dir: str) -> FeedPaths:
        """Return a copy with relative paths resolved against `base_dir`."""
        paths = (self.current, self.staging, self.output_prefix)
        return FeedPaths(
            *(p if urlsplit(p).scheme else posixpath.join(base_dir, p) for p in paths)
        )


@dataclass(frozen=True)
class Feed:
    """The complete configuration for one data source."""

    name: str
    layout: Layout

    paths: FeedPaths | None = None
    """Required only when state and changes are stored in files."""

    csv: CsvFormat = CsvFormat()
    duplicate_keys: DuplicateKeys = DuplicateKeys.PAIR

    partial_extracts: bool = False
    """Whether extracts may be incomplete. If so, a missing row is never treated as a delete."""

    trust_stored_hashes: bool = False
    """Whether to compare using the state's stored hashes, even if stale, instead of its values.
    A state with no recorded column roles is assumed to use the feed's."""

    state_table: str | None = None
    """Store the state as a bucketed table with this name, located under the current path."""

    state_buckets: int | None = None
    """The state table's bucket count. Defaults to the session's number of shuffle partitions."""

    keep_runs: int | None = None
    """The number of previous states to retain for rollback. All are retained by default."""


def load_feed(path: str | Path, base_dir: str | None = None) -> Feed:
    """Load a feed from a local YAML file, resolving relative paths against `base_dir`."""
    try:
        # BaseLoader keeps scalars as strings, so column names like 2020 or No are not coerced.
        config = yaml.load(
            Path(path).read_text(encoding="utf-8"), Loader=yaml.BaseLoader
        )
        feed = parse_feed(config)
        return (
            replace(feed, paths=feed.paths.relative_to(base_dir)) if base_dir else feed
        )
    except (OSError, UnicodeError, yaml.YAMLError) as error:
        raise ConfigError(f"cannot read the configuration {path}: {error}") from error
    except ConfigError as error:
        raise ConfigError(f"invalid configuration {path}: {error}") from error


def parse_feed(config: Mapping) -> Feed:
    """Build a feed from a parsed YAML or JSON configuration."""
    settings = _Settings(config, "the configuration")
    current = settings.text("currentTablePath")
    table = settings.text("stateTable", "") or None
    # A state table is never staged, so its staging path is optional.
    unused_staging = current.rstrip("/") + ".staging" if table else None
    feed = Feed(
        name=settings.text("name"),
        layout=_parse_layout(settings),
        paths=FeedPaths(
            current=current,
            staging=settings.text("newTablePath", default=unused_staging),
            output_prefix=settings.text("outputCSVPathPrefix"),
        ),
        csv=CsvFormat(
            header=settings.flag("columnHeaders"),
            multi_line=settings.flag("multiLine"),
            escape=settings.text("quoteEscape", default="\\"),
            line_separator=settings.text("lineSeparator", default="") or None,
            single_file=settings.flag("singleFile", default=True),
            malformed=settings.choice(
                "malformedRecords", default=MalformedRecords.TOLERATE
            ),
        ),
        duplicate_keys=settings.choice("duplicateKeys", default=DuplicateKeys.PAIR),
        partial_extracts=settings.flag("partialExtracts"),
        trust_stored_hashes=settings.flag("trustStoredHashes"),
        state_table=table,
        state_buckets=settings.number("stateBuckets", least=1),
        keep_runs=settings.number("keepRuns", least=0),
    )
    settings.reject_unread()
    return feed


def _parse_layout(settings: _Settings) -> Layout:
    columns, keys, ignored = [], [], []
    for position, entry in enumerate(settings.entries("columnsMetadata"), start=1):
        column = _Settings(entry, f"column {position}")
        name = column.text("name")
        columns.append(name)
        if column.flag("key"):
            keys.append(name)
        if column.flag("ignore"):
            ignored.append(name)
        column.reject_unread()
    return Layout(
        columns, keys, ignored, settings.choice("hashMode", default=HashMode.CONCAT)
    )


class _Settings:
    """Typed accessors for a config mapping. Tracks unread keys to catch misspelled settings."""

    def __init__(self, values: object, section: str):
        if not isinstance(values, Mapping):
            raise ConfigError(f"{section} must be a mapping")
        self._unread = dict(values)
        self._where = section

    def text(self, key: str, default: str | None = None) -> str:
        value = self._unread.pop(key, None) or default
        if not isinstance(value, str):
            raise ConfigError(f"{self._where} needs a text for {key}")
        return value

    def flag(self, key: str, default: bool = False) -> bool:
        value = str(self._unread.pop(key, default) or False).lower()
        if value not in _TRUE_WORDS + _FALSE_WORDS:
            raise ConfigError(f"{key} of {self._where} must be true or false")
        return value in _TRUE_WORDS

    def number(self, key: str, least: int) -> int | None:
        value = self._unread.pop(key, None)
        if value is None:
            return None
        if not str(value).isdecimal() or int(value) < least:
            raise ConfigError(f"{key} must be a whole number from {least}")
        return int(value)

    def choice(self, key: str, default: _Choice) -> _Choice:
        options = type(default)
        try:
            return options(self.text(key, default))
        except ValueError:
            raise ConfigError(f"{key} must be one of {', '.join(options)}") from None

    def entries(self, key: str) -> list:
        value = self._unread.pop(key, None)
        if not isinstance(value, list):
            raise ConfigError(f"{self._where} needs a list for {key}")
        return value

    def reject_unread(self) -> None:
        if self._unread:
            raise ConfigError(
                f"{self._where} has unknown settings {sorted(self._unread)}"
            )
