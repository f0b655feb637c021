"""Change capture that quarantines rows with invalid keys instead of failing or matching them."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from snapwake.functions.columns import get_columns
from snapwake.operators.keys import REASON, validate_keys
from snapwake.operators.outcome import DeleteScope
from snapwake.plans.capture import Capture, Source
from snapwake.sources.scratch import materialize
from snapwake.sources.store import Extract, RunRecord
from snapwake.sources.tables import PublishedTable


def run_with_quarantine(
    capture: Capture, source: Source, is_well_formed: Column, quarantine: PublishedTable
) -> RunRecord:
    """Capture changes from rows with valid keys and quarantine the rest with their `reason`.

    A quarantined key still exists in the source, so its stored row is retained, not deleted.
    """
    keys = capture.feed.layout.keys
    extract = capture.open(source)
    quarantine.recover()
    validated = materialize(
        validate_keys(extract.rows, keys, is_well_formed), "screened"
    )
    quarantine.publish(validated.rows.filter(col(REASON).isNotNull()))

    valid_df = validated.rows.filter(col(REASON).isNull()).drop(REASON)
    delete_scope = DeleteScope.excluding(quarantine.read().select(get_columns(keys)))
    record = capture.run(
        Extract(valid_df, extract.identity, extract.damage), delete_scope
    )
    # Clean up only on success: the report for a rejected run still reads these rows.
    validated.folder.remove()
    return record
