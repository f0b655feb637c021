"""DuckDB common table expressions that several jobs' SQL statements start from.

The statements compare values directly, by plain joins, and share no logic with the jobs.
"""

BOOK_COLUMNS = ("isbn_10", "title", "author", "publisher", "price", "qty_in_stock")
BOOK_SELECT_LIST = ", ".join(BOOK_COLUMNS)


def render_per_column(
    template: str, columns: tuple[str, ...] = BOOK_COLUMNS, joiner: str = ", "
) -> str:
    """`template` once per column, with the column's name in place of `#`."""
    return joiner.join(template.replace("#", name) for name in columns)


def joined(*values: str) -> str:
    """Values written together without separator, null reading as 'null'."""
    return "(" + " || ".join(f"coalesce({value}, 'null')" for value in values) + ")"


def simulate_csv_round_trip(table: str, prefix: str = "") -> str:
    """A subquery with a table's book columns, and null for empty text."""
    values = render_per_column(f"nullif({prefix}#, '') AS #")
    return f"(SELECT {values} FROM {table})"


def build_snapshot_subquery(table: str, pick: str) -> str:
    """A subquery with the rows of a table's `min` or `max` date."""
    return f"(FROM {table} WHERE extract_date = (SELECT {pick}(extract_date) FROM {table}))"


def build_book_pairs_cte(old: str = "catalog_old", new: str = "catalog_new") -> str:
    """`pairs`: every pair and unmatched row of two catalogs, with class and both images."""
    return f"""pairs AS (
    SELECT CASE WHEN o.present IS NULL THEN 'I'
                WHEN n.present IS NULL THEN 'D'
                WHEN {joined("o.publisher", "o.price", "o.qty_in_stock")}
                  <> {joined("n.publisher", "n.price", "n.qty_in_stock")} THEN 'U'
                ELSE 'N' END AS change_type,
           {render_per_column("o.# AS old_#")}, {render_per_column("n.# AS new_#")}
    FROM (SELECT *, true AS present FROM {old}) o
    FULL JOIN (SELECT *, true AS present FROM {new}) n
      ON {joined("o.isbn_10")} = {joined("n.isbn_10")})"""


CSV_PAIRS_CTE = build_book_pairs_cte(
    simulate_csv_round_trip("catalog_old"), simulate_csv_round_trip("catalog_new")
)

# The records of the change files that `pairs` leads to.
CHANGE_RECORDS = f"""
SELECT change_type, {render_per_column("if(change_type = 'D', old_#, new_#) AS #")}
FROM pairs WHERE change_type <> 'N'"""

CHANGE_TYPE_COUNTS = """
    count(*) FILTER (change_type = 'I') AS inserted,
    count(*) FILTER (change_type = 'U') AS updated,
    count(*) FILTER (change_type = 'D') AS deleted,
    count(*) FILTER (change_type = 'N') AS unchanged"""


def build_unique_books_cte(
    old: str = "catalog_old", new: str = "catalog_new", copies: str = "DISTINCT"
) -> str:
    """`books`: class and both images of each ISBN with at most one row in either catalog."""
    return f"""
old_rows AS (SELECT {copies} * FROM {old} WHERE isbn_10 IS NOT NULL),
new_rows AS (SELECT {copies} * FROM {new} WHERE isbn_10 IS NOT NULL),
repeated AS (
    SELECT isbn_10 FROM old_rows GROUP BY ALL HAVING count(*) > 1
    UNION SELECT isbn_10 FROM new_rows GROUP BY ALL HAVING count(*) > 1),
books AS (
    SELECT coalesce(o.isbn_10, n.isbn_10) AS isbn_10,
           CASE WHEN o.isbn_10 IS NULL THEN 'I'
                WHEN n.isbn_10 IS NULL THEN 'D'
                WHEN {render_per_column("o.# IS DISTINCT FROM n.#", BOOK_COLUMNS[3:], " OR ")} THEN 'U'
                ELSE 'N' END AS change_type,
           {render_per_column("o.# AS old_#")}, {render_per_column("n.# AS new_#")}
    FROM (FROM old_rows ANTI JOIN repeated USING (isbn_10)) o
    FULL JOIN (FROM new_rows ANTI JOIN repeated USING (isbn_10)) n ON o.isbn_10 = n.isbn_10)"""


# The columns that make up an edition's content.
EDITION_CONTENT_COLUMNS = ("isbn_10", "list_price", "page_count", "in_print", "blurb")

EDITION_SNAPSHOT_JOIN = f"""{build_snapshot_subquery("edition_extracts", "min")} o
FULL JOIN {build_snapshot_subquery("edition_extracts", "max")} n ON o.edition_id = n.edition_id"""

RUNS_CTE = """runs AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS run_no,
           lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM offer_extracts))"""

LAST_RUN_DATE = "(SELECT max(extract_date) FROM runs)"
FIRST_RUN_DATE = "(SELECT min(extract_date) FROM runs)"


def build_offer_diff_ctes(source: str = "offer_extracts", prefix: str = "") -> str:
    """`offers`, the rows that count, and `steps`, each offer against the run before."""
    return f"""
{prefix}offers AS (
    SELECT * FROM {source} JOIN runs USING (extract_date) WHERE sku IS NOT NULL
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY seller_id, sku, extract_date)),
{prefix}steps AS (
    SELECT coalesce(n.extract_date, o.next_date) AS extract_date,
           coalesce(n.seller_id, o.seller_id) AS seller_id, coalesce(n.sku, o.sku) AS sku,
           CASE WHEN o.sku IS NULL THEN 'I'
                WHEN n.sku IS NULL THEN 'D'
                WHEN o.price IS DISTINCT FROM n.price
                  OR o.qty_in_stock IS DISTINCT FROM n.qty_in_stock THEN 'U'
                ELSE 'N' END AS change_type,
           o.price AS old_price, n.price AS new_price,
           o.qty_in_stock AS old_qty, n.qty_in_stock AS new_qty, n.isbn_10, n.seller_note
    FROM (FROM {prefix}offers WHERE next_date IS NOT NULL) o
    FULL JOIN {prefix}offers n
      ON o.next_date = n.extract_date AND o.seller_id = n.seller_id AND o.sku = n.sku)"""


OFFER_DIFF_CTES = f"{RUNS_CTE}, {build_offer_diff_ctes()}"

# The last known price and quantity of a row of `steps`.
LAST_KNOWN_VALUES = """if(change_type = 'D', old_price, new_price) AS price,
    if(change_type = 'D', old_qty, new_qty) AS qty_in_stock"""


def parse_price_cents(price: str) -> str:
    """A readable price in cents, or else null."""
    return rf"""CASE WHEN regexp_full_match({price}, '\$[0-9]{{1,7}}\.[0-9]{{2}}')
        THEN replace({price}[2:], '.', '')::BIGINT END"""


def frame(value: str) -> str:
    """A value led by its length, or a dash for null."""
    return f"coalesce(length({value}) || ':' || {value}, '-')"


PATCH_CTES = """
valid_patches AS (
    SELECT DISTINCT * FROM catalog_patches
    WHERE isbn_10 IS NOT NULL AND changed_at IS NOT NULL AND op_code IN ('I', 'U', 'D')),
winners AS (
    FROM valid_patches
    QUALIFY row_number() OVER (PARTITION BY isbn_10 ORDER BY changed_at DESC, patch_id DESC) = 1)"""

_CSV_FIELD_PATTERN = r'("(?:[^"\\]|\\["\\])*"|[^",]*)'

# `lines`: the raw lines with their `fields`, which are null if a line is malformed.
CSV_LINE_CTES = rf"""
cleaned AS (
    SELECT *, has_header AND line_no = 1 AS is_header,
           regexp_full_match(line_text, ' *') AS is_blank,
           if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS body
    FROM catalog_lines),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(?:{_CSV_FIELD_PATTERN},)+') THEN [
        nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all(body, '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM cleaned)"""

FIELDS_BY_POSITION = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(BOOK_COLUMNS, 1)
)
