"""DuckDB reference queries for the jobs in `diffs`."""

from snapwake.booktrade.shared_sql import (
    BOOK_SELECT_LIST,
    BOOK_COLUMNS,
    CHANGE_TYPE_COUNTS,
    EDITION_CONTENT_COLUMNS,
    EDITION_SNAPSHOT_JOIN,
    build_book_pairs_cte,
    build_snapshot_subquery,
    render_per_column,
    frame,
    joined,
    build_unique_books_cte,
)

ROW_HASHES = f"""
SELECT load_seq, md5({joined("seller_id::VARCHAR", "sku")}) AS keyhash,
       md5({joined("price", "qty_in_stock")}) AS nonkeyhash
FROM offer_extracts
"""

FRAMED_ROW_HASHES = f"""
SELECT *, md5({frame("isbn_10")}) AS keyhash,
       md5({render_per_column(frame("#"), BOOK_COLUMNS[1:], " || ")}) AS nonkeyhash
FROM catalog_new
"""

CHANGE_FEED = f"WITH {build_book_pairs_cte()} FROM pairs"
INSERTED_ROWS = f"SELECT {render_per_column('new_# AS #')} FROM ({CHANGE_FEED}) WHERE change_type = 'I'"
UPDATED_ROWS = f"SELECT {render_per_column('new_# AS #')} FROM ({CHANGE_FEED}) WHERE change_type = 'U'"
DELETED_ROWS = f"SELECT {render_per_column('old_# AS #')} FROM ({CHANGE_FEED}) WHERE change_type = 'D'"
UNCHANGED_ROWS = f"SELECT {render_per_column('old_# AS #')} FROM ({CHANGE_FEED}) WHERE change_type = 'N'"

NEXT_SNAPSHOT = f"""
SELECT {render_per_column("new_# AS #")} FROM ({CHANGE_FEED}) WHERE change_type IN ('I', 'U')
UNION ALL {UNCHANGED_ROWS}
"""

CHANGE_COUNTS = f"SELECT {CHANGE_TYPE_COUNTS} FROM ({CHANGE_FEED})"

WIDE_ROW_CHANGES = f"""
SELECT CASE WHEN o.edition_id IS NULL THEN 'I' WHEN n.edition_id IS NULL THEN 'D'
            ELSE 'U' END AS change_type,
       {render_per_column("if(n.edition_id IS NULL, o.#, n.#) AS #", ("edition_id", *EDITION_CONTENT_COLUMNS, "modified_at"))}
FROM {EDITION_SNAPSHOT_JOIN}
WHERE {render_per_column("o.# IS DISTINCT FROM n.#", ("edition_id", *EDITION_CONTENT_COLUMNS), " OR ")}
"""

PUBLISHER_CHANGE_ROLLUP = f"""
WITH {build_book_pairs_cte()}
SELECT if(change_type = 'D', old_publisher, new_publisher) AS publisher, false AS is_total,
       {CHANGE_TYPE_COUNTS}
FROM pairs GROUP BY 1
UNION ALL SELECT NULL, true, {CHANGE_TYPE_COUNTS} FROM pairs
"""

KEYLESS_DIFF = f"""
SELECT {BOOK_SELECT_LIST}, if(sum(n) > sum(o), 'I', 'D') AS change_type,
       sum(o)::BIGINT AS old_copies, sum(n)::BIGINT AS new_copies
FROM (SELECT *, 1 AS o, 0 AS n FROM catalog_old UNION ALL SELECT *, 0, 1 FROM catalog_new)
GROUP BY {BOOK_SELECT_LIST} HAVING sum(o) <> sum(n)
"""

KEY_ONLY_DIFF = f"""
WITH o AS {build_snapshot_subquery("offer_extracts", "min")}, n AS {build_snapshot_subquery("offer_extracts", "max")}
SELECT seller_id, isbn_10, change_type, count(*) AS row_count
FROM (SELECT *, 'I' AS change_type FROM n ANTI JOIN o USING (seller_id, isbn_10)
      UNION ALL SELECT *, 'D' FROM o ANTI JOIN n USING (seller_id, isbn_10))
WHERE isbn_10 IS NOT NULL GROUP BY ALL
"""

TYPED_NESTED_DIFF = f"""
WITH compared AS (
    SELECT coalesce(o.edition_id, n.edition_id) AS edition_id,
           CASE WHEN o.edition_id IS NULL THEN 'I' WHEN n.edition_id IS NULL THEN 'D'
                ELSE 'U' END AS change_type,
           concat_ws(',',
               if(o.list_price IS DISTINCT FROM n.list_price, 'list_price', NULL),
               if(o.page_count IS DISTINCT FROM n.page_count, 'page_count', NULL),
               if(o.weight_kg IS NOT DISTINCT FROM n.weight_kg
                  OR abs(o.weight_kg - n.weight_kg) <= 1e-6, NULL, 'weight_kg'),
               if(o.in_print IS DISTINCT FROM n.in_print, 'in_print', NULL),
               if(list_sort(o.subjects) IS DISTINCT FROM list_sort(n.subjects), 'subjects', NULL),
               if(o.trim_size IS DISTINCT FROM n.trim_size, 'trim_size', NULL)) AS names
    FROM {EDITION_SNAPSHOT_JOIN})
SELECT edition_id, change_type, if(change_type = 'U', names, NULL) AS changed_columns
FROM compared WHERE change_type <> 'U' OR names <> ''
"""

NORMALIZED_DIFF = r"""
WITH stripped AS (
    SELECT *, replace(replace(replace(isbn_10, '-', ''), ' ', ''), 'x', 'X') AS bare
    FROM (SELECT 'old' AS side, * FROM catalog_old UNION SELECT 'new', * FROM catalog_new)),
forms AS (
    SELECT side, isbn_10, repeat('0', 10 - length(bare)) || bare AS norm_key,
           [isbn_10, publisher, price, qty_in_stock] AS raw,
           [trim(regexp_replace(lower(nfc_normalize(publisher)), ' +', ' ', 'g'), ' '),
            if(price[1] = '$', price[2:], price),
            if(regexp_full_match(qty_in_stock, '[0-9]+'),
               coalesce(nullif(ltrim(qty_in_stock, '0'), ''), '0'), qty_in_stock)] AS normal
    FROM stripped WHERE bare <> ''),
single AS (
    FROM forms ANTI JOIN (SELECT side, norm_key FROM forms GROUP BY ALL HAVING count(*) > 1)
    USING (norm_key))
SELECT norm_key,
       CASE WHEN o.side IS NULL THEN 'I' WHEN n.side IS NULL THEN 'D'
            WHEN o.normal IS DISTINCT FROM n.normal THEN 'U' ELSE 'C' END AS change_type,
       o.isbn_10 AS old_isbn, n.isbn_10 AS new_isbn
FROM (FROM single WHERE side = 'old') o
FULL JOIN (FROM single WHERE side = 'new') n USING (norm_key)
WHERE o.raw IS DISTINCT FROM n.raw
"""

_CELL_CHANGE_TEMPLATE = """
SELECT isbn_10, '#' AS column_name, old_# AS old_value, new_# AS new_value,
       '#' NOT IN ('title', 'author') AS is_tracked
FROM books WHERE change_type IN ('U', 'N') AND old_# IS DISTINCT FROM new_#"""

CELL_CHANGES = f"WITH {build_unique_books_cte()} {render_per_column(_CELL_CHANGE_TEMPLATE, BOOK_COLUMNS[1:], ' UNION ALL ')}"
