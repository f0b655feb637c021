"""DuckDB reference queries for the output of the jobs in `streams` once all input is processed."""

from snapwake.booktrade.shared_sql import (
    BOOK_COLUMNS,
    OFFER_DIFF_CTES,
    PATCH_CTES,
    render_per_column,
)

STREAM_EXTRACT_RUNS = f"""
WITH {OFFER_DIFF_CTES}
SELECT * EXCLUDE (isbn_10, seller_note) FROM steps WHERE change_type <> 'N'
"""

STREAM_PATCH_UPSERT = f"""
WITH {PATCH_CTES}
SELECT isbn_10, {render_per_column("if(op_code = 'D', NULL, #) AS #", BOOK_COLUMNS[1:])},
       op_code = 'D' AS is_deleted, patch_id, changed_at
FROM winners
"""

STREAM_PATCH_CLASSIFY = f"""
WITH {PATCH_CTES}
SELECT DISTINCT patch_id, isbn_10,
       CASE WHEN patch_id NOT IN (SELECT patch_id FROM valid_patches) THEN 'invalid'
            WHEN NOT EXISTS (FROM catalog_old o WHERE o.isbn_10 = p.isbn_10)
                THEN if(op_code = 'D', 'unknown_delete', 'insert')
            WHEN op_code = 'D' THEN 'delete'
            WHEN EXISTS (FROM catalog_old o WHERE o.isbn_10 = p.isbn_10
                         AND {render_per_column("o.# IS NOT DISTINCT FROM p.#", BOOK_COLUMNS[3:], " AND ")})
                THEN 'no_change'
            ELSE 'update' END AS effect
FROM catalog_patches p
"""

STREAM_HOURLY_CHANGE_COUNTS = f"""
WITH {PATCH_CTES}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (op_code = 'I') AS inserts, count(*) FILTER (op_code = 'U') AS updates,
       count(*) FILTER (op_code = 'D') AS deletes, count(DISTINCT isbn_10) AS keys_touched
FROM valid_patches GROUP BY ALL
"""
