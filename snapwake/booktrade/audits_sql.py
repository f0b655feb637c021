"""DuckDB reference queries for the jobs in `audits`."""

from snapwake.booktrade.shared_sql import (
    BOOK_COLUMNS,
    EDITION_CONTENT_COLUMNS,
    EDITION_SNAPSHOT_JOIN,
    OFFER_DIFF_CTES,
    build_book_pairs_cte,
    render_per_column,
    joined,
)

_TRACKED_COLUMNS = BOOK_COLUMNS[3:]

KEY_COLLISION_AUDIT = f"""
SELECT {joined("seller_id::VARCHAR", "sku")} AS key_text, seller_id, sku,
       count(*) OVER (PARTITION BY key_text) AS keys_sharing, row_count
FROM (SELECT seller_id, sku, count(*) AS row_count FROM offer_extracts GROUP BY ALL)
QUALIFY keys_sharing > 1
"""

MISSED_UPDATE_AUDIT = f"""
WITH {build_book_pairs_cte()}
SELECT new_isbn_10 AS isbn_10,
       if({render_per_column("coalesce(old_#, 'null') = coalesce(new_#, 'null')", _TRACKED_COLUMNS, " AND ")},
          'null_text', 'boundary_shift') AS cause,
       {render_per_column("old_#", _TRACKED_COLUMNS)}, {render_per_column("new_#", _TRACKED_COLUMNS)}
FROM pairs
WHERE change_type = 'N' AND ({render_per_column("old_# IS DISTINCT FROM new_#", _TRACKED_COLUMNS, " OR ")})
"""

IGNORED_COLUMN_DRIFT = f"""
WITH {build_book_pairs_cte()}
SELECT new_isbn_10 AS isbn_10, {render_per_column("old_# AS stored_#, new_# AS latest_#", ("title", "author"))}
FROM pairs
WHERE change_type = 'N'
  AND (old_title IS DISTINCT FROM new_title OR old_author IS DISTINCT FROM new_author)
"""

STATE_HASH_AUDIT = f"""
SELECT {render_per_column("pcp#")},
       currentkeyhash = md5({joined("pcpisbn_10", "pcppublisher")}) AS key_hash_ok,
       currentnonkeyhash = md5({joined("pcptitle", "pcpprice", "pcpqty_in_stock")})
           AS nonkey_hash_ok
FROM legacy_state WHERE NOT (key_hash_ok AND nonkey_hash_ok)
"""

SILENT_CHANGE_AUDIT = f"""
WITH compared AS (
    SELECT n.edition_id, o.modified_at AS old_modified_at, n.modified_at AS new_modified_at,
           {render_per_column("o.# IS DISTINCT FROM n.#", EDITION_CONTENT_COLUMNS, " OR ")} AS changed,
           n.modified_at IS NOT NULL AND (o.modified_at IS NULL OR o.modified_at < n.modified_at)
               AS moved
    FROM {EDITION_SNAPSHOT_JOIN} WHERE o.edition_id = n.edition_id)
SELECT edition_id, if(changed, 'silent_change', 'empty_touch') AS finding,
       old_modified_at, new_modified_at
FROM compared WHERE changed <> moved
"""

_COLUMN_ACTIVITY = """
SELECT '#' AS column_name, '#' IN ('price', 'qty_in_stock') AS is_tracked,
       count(*) AS compared_rows, count(*) FILTER ('#' IN changed) AS changed_rows,
       count(*) FILTER ('#' IN changed AND NOT list_has_any(
           [name FOR name IN changed IF name <> '#'], ['price', 'qty_in_stock'])) AS decisive_rows
FROM compared"""

_OFFER_VALUE_COLUMNS = ("isbn_10", "price", "qty_in_stock", "seller_note")

COLUMN_ROLE_AUDIT = f"""
WITH {OFFER_DIFF_CTES}, compared AS (
    SELECT [{render_per_column("if(o.# IS DISTINCT FROM n.#, '#', '')", _OFFER_VALUE_COLUMNS)}] AS changed
    FROM offers o JOIN offers n
      ON o.next_date = n.extract_date AND o.seller_id = n.seller_id AND o.sku = n.sku)
{render_per_column(_COLUMN_ACTIVITY, _OFFER_VALUE_COLUMNS, " UNION ALL ")}
"""
