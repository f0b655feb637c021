"""Handling of corrupt records and rejected files in an extract."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql.functions import explode, split, translate

from snapwake.config import Feed, MalformedRecords
from snapwake.errors import ExtractError
from snapwake.operators.outcome import DeleteScope
from snapwake.sources.store import ReadErrors

log = logging.getLogger(__name__)


def quarantine_corrupt_input(read_errors: ReadErrors, feed: Feed) -> str:
    """Write `bad_lines` and `rejected_files` to a new report directory and return its path.

    Raises `ExtractError` after writing the report if the feed rejects malformed records.
    """
    report_dir = f"{feed.paths.reports}/damage-{uuid.uuid4().hex}"
    read_errors.bad_lines.write.parquet(f"{report_dir}/bad_lines")
    read_errors.rejected_files.write.parquet(f"{report_dir}/rejected_files")
    if feed.csv.malformed is MalformedRecords.REFUSE:
        file, reason, *_ = (
            read_errors.rejected_files.first() or read_errors.bad_lines.first()
        )
        raise ExtractError(
            f"{file} is damaged ({reason}); everything is listed in {report_dir}"
        )
    log.warning("%s: unreadable lines are in %s", feed.name, report_dir)
    return report_dir


def protect_bad_line_keys(read_errors: ReadErrors, feed: Feed) -> DeleteScope:
    """Return a delete scope that excludes keys that may appear in a malformed line.

    Field boundaries in such a line are unknown, so each comma-separated token, with double quotes
    removed, is a candidate key. For a composite key only the last column is matched, which errs on
    the side of retaining rows.
    """
    tokens = explode(split(translate("line_text", '"', ""), ",", -1))
    candidate_keys_df = read_errors.bad_lines.select(tokens.alias(feed.layout.keys[-1]))
    return DeleteScope(candidate_keys_df, deletes_listed=False, exact=True)
