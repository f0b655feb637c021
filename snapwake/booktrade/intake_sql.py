"""DuckDB reference queries for the jobs in `intake`."""

from itertools import combinations

from snapwake.booktrade.shared_sql import (
    BOOK_COLUMNS,
    FIELDS_BY_POSITION,
    CSV_LINE_CTES,
    OFFER_DIFF_CTES,
    render_per_column,
    frame,
)

_CSV_HEADER_CTES = f"""{CSV_LINE_CTES},
headers AS (
    SELECT file_id, fields AS names,
           ['ISBN-10', 'Title', 'Author', 'Publisher', 'Price', 'Qty in Stock'] AS expected
    FROM lines WHERE is_header),
checked AS (
    SELECT *, [e FOR e IN expected IF len([n FOR n IN names IF n = e]) = 0] AS missing,
           [e FOR e IN expected IF len([n FOR n IN names IF n = e]) > 1] AS repeated
    FROM headers)"""

_FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, expected[{position}])] AS {name}"
    for position, name in enumerate(BOOK_COLUMNS, 1)
)

CSV_HEADER_SCAN = f"""
WITH {_CSV_HEADER_CTES}
SELECT file_id, line_no, {_FIELDS_BY_NAME}
FROM lines JOIN checked USING (file_id)
WHERE has_header AND NOT is_header AND NOT is_blank AND fields IS NOT NULL
  AND names IS NOT NULL AND missing = [] AND repeated = []
"""

CSV_POSITIONAL_SCAN = f"""
WITH {CSV_LINE_CTES}
SELECT file_id, line_no, {FIELDS_BY_POSITION}
FROM lines WHERE NOT has_header AND NOT is_blank AND fields IS NOT NULL
"""

CSV_HEADER_CHECK = f"""
WITH {_CSV_HEADER_CTES}
SELECT file_id,
       CASE WHEN names IS NULL THEN 'malformed'
            WHEN missing <> [] OR repeated <> [] THEN 'rejected'
            WHEN names IS NOT DISTINCT FROM expected THEN 'exact' ELSE 'remapped' END AS status,
       if(names IS NULL, NULL, coalesce(array_to_string(missing, '|'), '')) AS missing_columns,
       if(names IS NULL, NULL, coalesce(array_to_string(repeated, '|'), '')) AS repeated_columns,
       (len(names) - len([n FOR n IN names IF list_contains(expected, n)]))::INT AS extra_fields
FROM checked
"""

CSV_BAD_LINES = f"""
WITH {_CSV_HEADER_CTES},
measured AS (
    SELECT *, if(is_blank, NULL, len(fields))::INT AS field_count,
           if(has_header, len(names), 6)::INT AS expected_fields
    FROM lines LEFT JOIN headers USING (file_id) WHERE NOT is_header)
SELECT file_id, line_no,
       CASE WHEN is_blank THEN 'blank' WHEN fields IS NULL THEN 'malformed'
            WHEN expected_fields IS NULL THEN 'no_header'
            WHEN field_count < expected_fields THEN 'short'
            WHEN field_count > expected_fields THEN 'long' END AS reason,
       field_count, expected_fields, line_text
FROM measured WHERE reason IS NOT NULL
"""

_CONFIG_ENTRY_CTES = r"""
listed AS (
    SELECT config_name, generate_subscripts(columns_metadata, 1)::INT AS column_no,
           unnest(columns_metadata) AS entry
    FROM job_configs),
entries AS (
    SELECT config_name, column_no, entry.column_name,
           CASE WHEN entry.is_ignored THEN 'ignored' WHEN entry.is_key THEN 'key'
                ELSE 'tracked' END AS column_role,
           'PCP' || regexp_replace(entry.column_name, '[ \t\n\v\f\r,;{}()]+', '_', 'g')
               AS stored_name
    FROM listed)"""

STORED_COLUMN_NAMES = f"WITH {_CONFIG_ENTRY_CTES} FROM entries"

CONFIG_CHECK = f"""
WITH {_CONFIG_ENTRY_CTES},
folded AS (
    SELECT config_name, translate(stored_name[4:], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') AS name
    FROM entries WHERE column_name <> ''),
problems AS (
    SELECT config_name, 'no_key' AS problem
    FROM job_configs ANTI JOIN (FROM entries WHERE column_role = 'key') USING (config_name)
    UNION SELECT config_name, 'blank_name' FROM entries WHERE coalesce(column_name, '') = ''
    UNION SELECT config_name, 'name_clash' FROM folded GROUP BY 1, name HAVING count(*) > 1
    UNION SELECT config_name, 'reserved_name' FROM folded
    WHERE name IN ('keyhash', 'nonkeyhash', 'currentkeyhash', 'currentnonkeyhash')
    UNION SELECT config_name, 'missing_path' FROM job_configs
    WHERE '' IN (coalesce(current_table_path, ''), coalesce(new_table_path, ''),
                 coalesce(output_csv_path_prefix, ''))
    UNION SELECT config_name, 'same_path' FROM job_configs
    WHERE current_table_path <> '' AND new_table_path <> ''
      AND rtrim(current_table_path, '/') = rtrim(new_table_path, '/'))
SELECT config_name, coalesce(problem, 'ok') AS problem
FROM job_configs LEFT JOIN problems USING (config_name)
"""

DELIVERY_RECONCILIATION = """
SELECT delivery_id, coalesce(n, 0) AS loaded_rows, declared_rows,
       CASE WHEN received_at IS NULL THEN 'unlogged' WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN loaded_rows = declared_rows THEN 'complete' WHEN loaded_rows = 0 THEN 'lost'
            WHEN loaded_rows < declared_rows THEN 'short' ELSE 'surplus' END AS status,
       if(received_at IS NULL, NULL,
          greatest(make_timestamp(epoch_us(received_at))::DATE - extract_date, 0))::INT AS days_late
FROM offer_deliveries
FULL JOIN (SELECT delivery_id, count(*) AS n FROM offer_extracts GROUP BY ALL) USING (delivery_id)
"""

SELLER_CHECKSUMS = f"""
WITH {OFFER_DIFF_CTES},
sums AS (
    SELECT seller_id, extract_date, run_no, count(*) AS offer_count,
           sum(('0x' || md5({frame("sku")} || {frame("price")} || {frame("qty_in_stock")})[:8])
               ::BIGINT)::BIGINT AS checksum
    FROM offers GROUP BY ALL)
SELECT n.seller_id, n.extract_date, n.offer_count, n.checksum,
       coalesce(o.offer_count = n.offer_count AND o.checksum = n.checksum, false)
           AS same_as_previous
FROM sums n LEFT JOIN sums o ON o.seller_id = n.seller_id AND o.run_no = n.run_no - 1
"""


def _build_profile_query(table: str) -> str:
    metrics_template = f"""
    SELECT '#' AS column_name, count(*) AS rows, count(*) - count(#) AS nulls,
           count(*) FILTER (regexp_full_match(#, ' *')) AS blanks,
           count(DISTINCT #) AS "distinct", max(length(#))::INT AS max_length
    FROM {table}"""
    return f"({render_per_column(metrics_template, joiner=' UNION ALL ')})"


_PROFILE_METRICS = ("rows", "nulls", "blanks", "distinct", "max_length")

EXTRACT_PROFILE_DRIFT = f"""
SELECT column_name, {render_per_column('o."#" AS old_#, n."#" AS new_#', _PROFILE_METRICS)}
FROM {_build_profile_query("catalog_old")} o JOIN {_build_profile_query("catalog_new")} n USING (column_name)
"""


def _build_candidate_key_query(columns: tuple[str, ...]) -> str:
    return f"""
SELECT '{",".join(columns)}' AS key_columns, count(*) AS group_count,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS repeated_rows,
       coalesce(max(n), 0) AS largest_group,
       coalesce(sum(n) FILTER ({render_per_column("# IS NULL", columns, " OR ")}), 0)::BIGINT AS null_rows
FROM (SELECT extract_date, {render_per_column("#", columns)}, count(*) AS n FROM offer_extracts GROUP BY ALL)"""


KEY_CANDIDATE_SEARCH = " UNION ALL ".join(
    _build_candidate_key_query(columns)
    for size in (1, 2, 3, 4)
    for columns in combinations(("seller_id", "sku", "isbn_10", "price"), size)
)
