"""DuckDB reference query for the only job in `estimates` with an exact expected result."""

from snapwake.booktrade.shared_sql import build_book_pairs_cte

SAMPLED_CHANGE_ESTIMATE = f"""
WITH {build_book_pairs_cte()},
sampled AS (
    SELECT change_type, count(*) AS n FROM pairs
    WHERE md5(coalesce(new_isbn_10, old_isbn_10, 'null')) LIKE '0%' GROUP BY ALL)
SELECT change_type, coalesce(n, 0) AS sampled_rows, 16 * sampled_rows AS estimated_rows
FROM (SELECT unnest(['I', 'U', 'D', 'N']) AS change_type) LEFT JOIN sampled USING (change_type)
"""
