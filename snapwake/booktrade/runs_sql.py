"""DuckDB reference queries for the jobs in `runs`."""

from snapwake.booktrade.shared_sql import (
    CHANGE_RECORDS,
    CHANGE_TYPE_COUNTS,
    CSV_PAIRS_CTE,
    EDITION_SNAPSHOT_JOIN,
    FIELDS_BY_POSITION,
    LAST_RUN_DATE,
    CSV_LINE_CTES,
    OFFER_DIFF_CTES,
    build_book_pairs_cte,
    build_snapshot_subquery,
    render_per_column,
    joined,
    simulate_csv_round_trip,
)

_STORED_COLUMNS = f"""{render_per_column("# AS pcp#")}, md5({joined("isbn_10")}) AS currentkeyhash,
    md5({joined("publisher", "price", "qty_in_stock")}) AS currentnonkeyhash"""

INITIAL_LOAD_RUN = (
    f"SELECT {_STORED_COLUMNS} FROM {simulate_csv_round_trip('catalog_old')}"
)

INCREMENTAL_RUN = f"WITH {CSV_PAIRS_CTE} {CHANGE_RECORDS}"

TWO_RUN_STATE = f"""
WITH {CSV_PAIRS_CTE}
SELECT {_STORED_COLUMNS}
FROM (SELECT {render_per_column("if(change_type = 'N', old_#, new_#) AS #")} FROM pairs WHERE change_type <> 'D')
"""

HEADERLESS_RUN = f"""
WITH {CSV_LINE_CTES},
bare AS (FROM lines WHERE NOT has_header),
records AS (
    SELECT extract_date, {FIELDS_BY_POSITION} FROM bare WHERE fields IS NOT NULL AND NOT is_blank),
first_day AS (FROM records WHERE extract_date = (SELECT min(extract_date) FROM bare)),
last_day AS (FROM records WHERE extract_date = (SELECT max(extract_date) FROM bare)),
{build_book_pairs_cte("first_day", "last_day")}
{CHANGE_RECORDS}
"""

_OFFER_TEXT_COLUMNS = ("sku", "isbn_10", "price", "qty_in_stock", "seller_note")

COMPOSITE_KEY_RUN = f"""
WITH offers AS (
    SELECT dense_rank() OVER (ORDER BY extract_date DESC) AS age, seller_id,
           {render_per_column("nullif(#, '') AS #", _OFFER_TEXT_COLUMNS)}
    FROM offer_extracts)
SELECT CASE WHEN o.age IS NULL THEN 'I' WHEN n.age IS NULL THEN 'D' ELSE 'U' END AS change_type,
       {render_per_column("if(n.age IS NULL, o.#, n.#) AS #", ("seller_id", *_OFFER_TEXT_COLUMNS))}
FROM (FROM offers WHERE age = 2) o
FULL JOIN (FROM offers WHERE age = 1) n
  ON {joined("o.seller_id::VARCHAR", "o.sku")} = {joined("n.seller_id::VARCHAR", "n.sku")}
WHERE o.age IS NULL OR n.age IS NULL
   OR {joined("o.price", "o.qty_in_stock")} <> {joined("n.price", "n.qty_in_stock")}
"""

LONG_TEXT_CHANGE_FILES = f"""
SELECT coalesce(o.edition_id, n.edition_id) AS edition_id,
       CASE WHEN o.edition_id IS NULL THEN 'I' WHEN n.edition_id IS NULL THEN 'D'
            ELSE 'U' END AS change_type,
       nullif(if(n.edition_id IS NULL, o.blurb, n.blurb), '') AS blurb
FROM {EDITION_SNAPSHOT_JOIN}
WHERE change_type <> 'U' OR nullif(o.blurb, '') IS DISTINCT FROM nullif(n.blurb, '')
"""

COMMAND_LINE_RUN = f"""
WITH {CSV_PAIRS_CTE},
outputs AS (
    SELECT 1 AS run_no, unnest(['changes_inserted.csv', 'state']) AS output_name,
           count(*) AS row_count
    FROM catalog_old
    UNION ALL SELECT 2, 'state', count(*) FROM pairs WHERE change_type <> 'D'
    UNION ALL
    SELECT 2, CASE change_type WHEN 'I' THEN 'changes_inserted.csv'
                               WHEN 'U' THEN 'changes_updated.csv'
                               ELSE 'changes_deleted.csv' END, count(*)
    FROM pairs WHERE change_type <> 'N' GROUP BY change_type)
SELECT *, if(output_name = 'state',
             'PCPISBN-10,PCPTitle,PCPAuthor,PCPPublisher,PCPPrice,PCPQty_in_Stock,'
                 || 'currentkeyhash,currentnonkeyhash',
             'ISBN-10,Title,Author,Publisher,Price,Qty in Stock') AS column_names
FROM outputs
"""

OBJECT_STORAGE_RUN = f"""
WITH {CSV_PAIRS_CTE}
SELECT 'state_at_stop' AS output_name, * FROM {simulate_csv_round_trip("catalog_old")}
UNION ALL
SELECT unnest(CASE change_type WHEN 'I' THEN ['inserted', 'state'] WHEN 'D' THEN ['deleted']
                               WHEN 'U' THEN ['updated', 'state'] ELSE ['state'] END),
       {render_per_column("if(change_type IN ('I', 'U'), new_#, old_#)")}
FROM pairs
"""

STATE_RETENTION_RUN = f"""
WITH {OFFER_DIFF_CTES}
SELECT o.extract_date AS state_date, o.seller_id, o.sku, s.isbn_10, o.price, o.qty_in_stock,
       s.seller_note, o.extract_date = {LAST_RUN_DATE} AS is_current
FROM offers o
JOIN steps s ON s.seller_id = o.seller_id AND s.sku = o.sku AND s.extract_date <= o.extract_date
WHERE o.run_no > (SELECT max(run_no) - 3 FROM runs) AND change_type IN ('I', 'U')
QUALIFY s.extract_date = max(s.extract_date) OVER (PARTITION BY o.extract_date, o.seller_id, o.sku)
"""

_EDITION_FACT_COLUMNS = ("isbn_10", "list_price", "page_count", "in_print")

EMBEDDED_LIBRARY_RUN = f"""
SELECT coalesce(o.edition_id, n.edition_id) AS edition_id,
       CASE WHEN o.edition_id IS NULL THEN 'I' WHEN n.edition_id IS NULL THEN 'D'
            WHEN {render_per_column("o.# IS DISTINCT FROM n.#", _EDITION_FACT_COLUMNS, " OR ")} THEN 'U'
            ELSE 'N' END AS change_type,
       {render_per_column("if(change_type IN ('I', 'U'), n.#, o.#) AS #", (*_EDITION_FACT_COLUMNS, "modified_at"))}
FROM {EDITION_SNAPSHOT_JOIN}
"""

REPEATED_EXTRACT_RUN = f"""
WITH {build_book_pairs_cte(simulate_csv_round_trip("catalog_new"), simulate_csv_round_trip("catalog_new"))}
SELECT {CHANGE_TYPE_COUNTS}, (SELECT count(*) FROM catalog_new) AS state_before, count(*) AS state_after
FROM pairs
"""

RESTART_AFTER_STOP = f"""
WITH {CSV_PAIRS_CTE}
SELECT unnest(['after_changes', 'after_staging', 'during_publish']) AS stop_point,
       inserted, updated, deleted, inserted + updated + unchanged AS state_rows
FROM (SELECT {CHANGE_TYPE_COUNTS} FROM pairs)
"""


def _build_feed_counts_query(
    feed_name: str,
    old_relation: str,
    new_relation: str,
    key_columns: tuple[str, ...],
    tracked_columns: tuple[str, ...],
) -> str:
    return f"""
SELECT '{feed_name}' AS feed_name, {CHANGE_TYPE_COUNTS}
FROM (SELECT CASE WHEN o.present IS NULL THEN 'I' WHEN n.present IS NULL THEN 'D'
                  WHEN {render_per_column("o.# IS DISTINCT FROM n.#", tracked_columns, " OR ")} THEN 'U'
                  ELSE 'N' END AS change_type
      FROM (SELECT *, true AS present FROM {old_relation}) o
      FULL JOIN (SELECT *, true AS present FROM {new_relation}) n
        ON {render_per_column("o.# IS NOT DISTINCT FROM n.#", key_columns, " AND ")})"""


MULTI_FEED_RUN = " UNION ALL ".join(
    [
        _build_feed_counts_query(
            "catalog",
            "catalog_old",
            "catalog_new",
            ("isbn_10",),
            ("publisher", "price", "qty_in_stock"),
        ),
        _build_feed_counts_query(
            "offers",
            build_snapshot_subquery("offer_extracts", "min"),
            build_snapshot_subquery("offer_extracts", "max"),
            ("seller_id", "sku"),
            ("price", "qty_in_stock"),
        ),
        _build_feed_counts_query(
            "editions",
            build_snapshot_subquery("edition_extracts", "min"),
            build_snapshot_subquery("edition_extracts", "max"),
            ("edition_id",),
            ("list_price", "page_count", "in_print"),
        ),
    ]
)
