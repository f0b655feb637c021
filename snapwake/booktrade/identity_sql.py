"""DuckDB reference queries for the exact-match jobs in `identity`."""

from snapwake.booktrade.shared_sql import (
    BOOK_COLUMNS,
    render_per_column,
    build_unique_books_cte,
)

REKEYED_ROWS = f"""
WITH {build_unique_books_cte()},
gone AS (
    FROM books WHERE change_type = 'D'
    QUALIFY count(*) OVER (PARTITION BY old_title, old_author) = 1),
come AS (
    FROM books WHERE change_type = 'I'
    QUALIFY count(*) OVER (PARTITION BY new_title, new_author) = 1)
SELECT o.isbn_10 AS old_isbn, n.isbn_10 AS new_isbn, o.old_title AS title, o.old_author AS author,
       {render_per_column("o.old_# IS DISTINCT FROM n.new_#", BOOK_COLUMNS[3:], " OR ")} AS tracked_changed
FROM gone o JOIN come n ON o.old_title = n.new_title AND o.old_author = n.new_author
"""

ISBN_SUCCESSORS = """
WITH RECURSIVE links AS (
    FROM isbn_replacements WHERE old_isbn <> new_isbn
    QUALIFY row_number() OVER (
        PARTITION BY old_isbn ORDER BY issued_on DESC NULLS LAST, notice_id DESC) = 1),
chains AS (
    SELECT old_isbn, new_isbn AS final_isbn, 1 AS hops
    FROM links WHERE new_isbn NOT IN (SELECT old_isbn FROM links)
    UNION ALL
    SELECT l.old_isbn, c.final_isbn, c.hops + 1
    FROM chains c JOIN links l ON l.new_isbn = c.old_isbn)
SELECT old_isbn, final_isbn, hops,
       CASE WHEN hops IS NULL THEN 'cycle'
            WHEN final_isbn IN (SELECT isbn_10 FROM catalog_new) THEN 'listed'
            ELSE 'unlisted' END AS status
FROM links LEFT JOIN chains USING (old_isbn)
"""

BOOK_IDENTITY_GROUPS = """
WITH RECURSIVE books AS (FROM catalog_old UNION FROM catalog_new),
links AS (
    SELECT a.isbn_10 AS isbn_10, b.isbn_10 AS other
    FROM books a JOIN books b USING (title, author) WHERE title <> '' AND author <> ''
    UNION SELECT old_isbn, new_isbn FROM isbn_replacements
    UNION SELECT new_isbn, old_isbn FROM isbn_replacements),
reached AS (
    SELECT isbn_10, isbn_10 AS origin
    FROM (SELECT isbn_10 FROM books UNION SELECT isbn_10 FROM links) WHERE isbn_10 IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (isbn_10) WHERE other > origin)
SELECT *, count(*) OVER (PARTITION BY group_isbn) AS group_size
FROM (SELECT isbn_10, min(origin) AS group_isbn FROM reached GROUP BY ALL)
"""
