"""DuckDB reference queries for the expected output of the jobs in `safeguards`."""

from snapwake.booktrade.intake_sql import CSV_BAD_LINES, CSV_HEADER_SCAN
from snapwake.booktrade.shared_sql import (
    BOOK_SELECT_LIST,
    BOOK_COLUMNS,
    CHANGE_RECORDS,
    LAST_RUN_DATE,
    LAST_KNOWN_VALUES,
    OFFER_DIFF_CTES,
    build_book_pairs_cte,
    render_per_column,
    frame,
    joined,
    build_unique_books_cte,
    simulate_csv_round_trip,
)

STORED_STATE_RUN = f"""
WITH incoming AS (
    SELECT *, md5({joined("isbn_10", "publisher")}) AS keyhash,
           md5({joined("title", "price", "qty_in_stock")}) AS nonkeyhash
    FROM {simulate_csv_round_trip("catalog_old")})
SELECT CASE WHEN currentkeyhash IS NULL THEN 'I' WHEN keyhash IS NULL THEN 'D'
            ELSE 'U' END AS change_type,
       {render_per_column("if(keyhash IS NULL, nullif(pcp#, ''), #) AS #")}
FROM legacy_state FULL JOIN incoming ON keyhash = currentkeyhash
WHERE nonkeyhash IS DISTINCT FROM currentnonkeyhash
"""

ROLE_CHANGE_RUN = f"""
WITH {build_book_pairs_cte(simulate_csv_round_trip("legacy_state", "pcp"), simulate_csv_round_trip("catalog_new"))}
{CHANGE_RECORDS}
"""

ADDED_COLUMN_RUN = f"""
WITH {build_unique_books_cte(copies="ALL")},
compared AS (
    SELECT * REPLACE (
        if(change_type = 'U' AND old_publisher IS NOT DISTINCT FROM new_publisher
           AND old_price IS NOT DISTINCT FROM new_price, 'N', change_type) AS change_type)
    FROM books)
SELECT isbn_10, change_type,
       {render_per_column("if(change_type IN ('I', 'U'), new_#, old_#) AS #", ("title", "publisher", "price"))},
       new_qty_in_stock AS qty_in_stock
FROM compared
"""

DUPLICATE_KEY_GATE = f"""
WITH o AS (SELECT {joined("isbn_10")} AS key_text, count(*) AS n FROM catalog_old GROUP BY ALL),
n AS (
    SELECT {joined("isbn_10")} AS key_text, count(*) AS n,
           count(DISTINCT [publisher, price, qty_in_stock]) AS variants
    FROM catalog_new GROUP BY ALL)
SELECT key_text, coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows,
       old_rows * new_rows AS paired_rows, coalesce(variants, 0) AS new_variants
FROM o FULL JOIN n USING (key_text)
WHERE old_rows > 1 OR new_rows > 1
"""


def _with_quarantine_reason(table: str) -> str:
    return f"""(
    SELECT *, CASE WHEN coalesce(isbn_10, '') = '' THEN 'missing_key'
                   WHEN NOT regexp_full_match(isbn_10, '[0-9]{{9}}[0-9X]') THEN 'bad_key'
                   WHEN count(*) OVER (PARTITION BY isbn_10) > 1 THEN 'duplicate_key' END AS reason
    FROM (SELECT DISTINCT * FROM {table}))"""


QUARANTINE_RUN = f"""
WITH stored AS (FROM {_with_quarantine_reason("catalog_old")} WHERE reason IS NULL),
incoming AS {_with_quarantine_reason("catalog_new")}
SELECT reason AS outcome, {BOOK_SELECT_LIST} FROM incoming WHERE reason IS NOT NULL
UNION ALL
SELECT if(o.isbn_10 IS NULL, 'I', 'U'), {render_per_column("n.#")}
FROM incoming n LEFT JOIN stored o ON o.isbn_10 = n.isbn_10
WHERE n.reason IS NULL
  AND (o.isbn_10 IS NULL OR {render_per_column("o.# IS DISTINCT FROM n.#", BOOK_COLUMNS[3:], " OR ")})
UNION ALL
SELECT 'D', {BOOK_SELECT_LIST} FROM stored ANTI JOIN incoming USING (isbn_10)
"""

PARTIAL_EXTRACT_UPSERT = f"""
WITH {build_unique_books_cte()}
SELECT {render_per_column("if(change_type IN ('I', 'U'), new_#, old_#) AS #")},
       CASE change_type WHEN 'I' THEN 'inserted' WHEN 'U' THEN 'updated' WHEN 'D' THEN 'kept'
                        ELSE 'unchanged' END AS outcome
FROM books
"""

SCOPED_DELETE_RUN = f"""
WITH {OFFER_DIFF_CTES}
SELECT seller_id, sku,
       if(change_type = 'D' AND seller_id NOT IN (
              SELECT seller_id FROM offer_deliveries WHERE extract_date = {LAST_RUN_DATE}),
          'H', change_type) AS change_type,
       {LAST_KNOWN_VALUES}
FROM steps WHERE extract_date = {LAST_RUN_DATE} AND change_type <> 'N'
"""

GUARDED_RUNS = f"""
WITH RECURSIVE {OFFER_DIFF_CTES},
sizes AS (SELECT seller_id, extract_date, count(*) AS n FROM offers GROUP BY ALL),
common AS (
    SELECT seller_id, a.extract_date AS earlier, b.extract_date AS later, count(*) AS n
    FROM offers a JOIN offers b USING (seller_id, sku) GROUP BY ALL),
verdicts AS (
    SELECT seller_id, min(extract_date) AS extract_date, NULL::DATE AS baseline_date,
           0::BIGINT AS baseline_offers, 0::BIGINT AS would_delete, true AS accepted
    FROM sizes GROUP BY seller_id
    UNION ALL
    SELECT v.seller_id, v.next_date, v.baseline, coalesce(s.n, 0) AS held,
           held - coalesce(c.n, 0) AS lost, NOT (held >= 10 AND lost * 10 > held * 3)
    FROM (SELECT seller_id, next_date, if(accepted, extract_date, baseline_date) AS baseline
          FROM verdicts JOIN runs USING (extract_date) WHERE next_date IS NOT NULL) v
    LEFT JOIN sizes s ON s.seller_id = v.seller_id AND s.extract_date = v.baseline
    LEFT JOIN common c
      ON c.seller_id = v.seller_id AND c.earlier = v.baseline AND c.later = v.next_date)
FROM verdicts
"""

STATE_ROLLBACK = f"""
WITH {OFFER_DIFF_CTES}
SELECT seller_id, sku, translate(change_type, 'ID', 'DI') AS undo_type,
       if(change_type = 'I', new_price, old_price) AS price,
       if(change_type = 'I', new_qty, old_qty) AS qty_in_stock
FROM steps WHERE extract_date = {LAST_RUN_DATE} AND change_type <> 'N'
"""

STATE_REPAIR = """
SELECT *, count(*) OVER (PARTITION BY currentkeyhash) AS key_variants
FROM (SELECT *, count(*) AS copies FROM legacy_state GROUP BY ALL)
"""

_TRACKED_COLUMNS = BOOK_COLUMNS[3:]

HASH_MODE_MIGRATION_RUN = f"""
WITH {build_unique_books_cte(simulate_csv_round_trip("catalog_old"), simulate_csv_round_trip("catalog_new"))},
runs AS (
    SELECT change_type = 'U' AND {joined(*(f"old_{name}" for name in _TRACKED_COLUMNS))}
               = {joined(*(f"new_{name}" for name in _TRACKED_COLUMNS))} AS was_hidden,
           {render_per_column("if(change_type = 'N', old_#, new_#) AS #")}
    FROM books WHERE change_type <> 'D')
SELECT {BOOK_SELECT_LIST}, if(was_hidden, 'U', 'N') AS change_type, md5({frame("isbn_10")}) AS currentkeyhash,
       md5({" || ".join(map(frame, _TRACKED_COLUMNS))}) AS currentnonkeyhash
FROM runs
"""

DAMAGED_FILES_RUN = f"""
WITH good AS (FROM ({CSV_HEADER_SCAN}) ANTI JOIN ({CSV_BAD_LINES}) USING (file_id, line_no)),
headed AS (FROM catalog_lines WHERE has_header),
old_lines AS (FROM headed WHERE extract_date = (SELECT min(extract_date) FROM headed)),
new_lines AS (FROM headed WHERE extract_date = (SELECT max(extract_date) FROM headed)),
first_day AS (FROM good SEMI JOIN old_lines USING (file_id, line_no)),
last_day AS (FROM good SEMI JOIN new_lines USING (file_id, line_no)),
pieces AS (
    SELECT unnest(string_split(replace(line_text, '"', ''), ',')) AS piece
    FROM new_lines ANTI JOIN good USING (file_id, line_no)
    WHERE line_no > 1 AND NOT regexp_full_match(line_text, ' *')),
{build_book_pairs_cte("first_day", "last_day")}
SELECT if(change_type = 'D' AND isbn_10 IN (FROM pieces), 'H', change_type) AS change_type, {BOOK_SELECT_LIST}
FROM ({CHANGE_RECORDS})
"""
