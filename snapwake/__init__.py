"""Change data capture from full extracts, on Apache Spark."""

from snapwake.changes import Counts
from snapwake.config import (
    CsvFormat,
    DuplicateKeys,
    Feed,
    FeedPaths,
    MalformedRecords,
    load_feed,
    parse_feed,
)
from snapwake.errors import SnapwakeError
from snapwake.layout import HashMode, Layout
from snapwake.operators.outcome import DeleteScope
from snapwake.plans.capture import Capture
from snapwake.plans.rollback import roll_back
from snapwake.sources.file_store import FileStore
from snapwake.sources.store import Extract, RunRecord, State, Store
from snapwake.sources.table_store import TableStore

__all__ = [
    "Capture",
    "Counts",
    "CsvFormat",
    "DeleteScope",
    "DuplicateKeys",
    "Extract",
    "Feed",
    "FeedPaths",
    "FileStore",
    "HashMode",
    "Layout",
    "MalformedRecords",
    "RunRecord",
    "SnapwakeError",
    "State",
    "Store",
    "TableStore",
    "load_feed",
    "parse_feed",
    "roll_back",
]
