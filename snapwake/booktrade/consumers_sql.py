"""DuckDB reference queries for `consumers`, except JSON events, which have no canonical text."""

from snapwake.booktrade.shared_sql import (
    BOOK_SELECT_LIST,
    BOOK_COLUMNS,
    PATCH_CTES,
    render_per_column,
    build_unique_books_cte,
    simulate_csv_round_trip,
)

REPLICA_SYNC = f"""
WITH {build_unique_books_cte(simulate_csv_round_trip("catalog_old"), simulate_csv_round_trip("catalog_new"))}
SELECT {render_per_column("if(change_type = 'N', old_#, new_#) AS #")} FROM books WHERE change_type <> 'D'
"""

PATCH_MERGE = f"""
WITH {PATCH_CTES}
SELECT {BOOK_SELECT_LIST}, patch_id FROM winners WHERE op_code <> 'D'
UNION ALL SELECT *, NULL FROM catalog_old ANTI JOIN winners USING (isbn_10)
"""

_THREE_WAY_CELL_TEMPLATE = """
    SELECT isbn_10, '#' AS column_name, old_# AS base_value, new_# AS extract_value,
           # AS patch_value
    FROM books JOIN winners USING (isbn_10) WHERE change_type IN ('U', 'N') AND op_code <> 'D'"""

THREE_WAY_CONFLICTS = f"""
WITH {build_unique_books_cte()}, {PATCH_CTES},
cells AS ({render_per_column(_THREE_WAY_CELL_TEMPLATE, BOOK_COLUMNS[3:], " UNION ALL ")})
SELECT *, CASE WHEN patch_value IS NOT DISTINCT FROM base_value THEN 'extract'
               WHEN extract_value IS NOT DISTINCT FROM base_value THEN 'patch'
               WHEN extract_value IS NOT DISTINCT FROM patch_value THEN 'both'
               ELSE 'conflict' END AS resolution,
       CASE resolution WHEN 'conflict' THEN base_value WHEN 'patch' THEN patch_value
                       ELSE extract_value END AS merged_value
FROM cells
WHERE extract_value IS DISTINCT FROM base_value OR patch_value IS DISTINCT FROM base_value
"""
