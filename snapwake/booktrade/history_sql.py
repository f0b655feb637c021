"""DuckDB reference queries for the jobs in `history`."""

from snapwake.booktrade.shared_sql import (
    CHANGE_TYPE_COUNTS,
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    LAST_KNOWN_VALUES,
    OFFER_DIFF_CTES,
    parse_price_cents,
    build_offer_diff_ctes,
)

RUN_CHANGE_COUNTS = f"""
WITH {OFFER_DIFF_CTES}
SELECT extract_date, input_rows, {CHANGE_TYPE_COUNTS},
       count(*) FILTER (change_type = 'U' AND old_price IS DISTINCT FROM new_price)
           AS price_updates,
       count(*) FILTER (change_type = 'U' AND old_qty IS DISTINCT FROM new_qty) AS qty_updates,
       count(*) FILTER (change_type <> 'D') AS state_rows
FROM (SELECT extract_date, count(*) AS input_rows FROM offer_extracts GROUP BY ALL)
LEFT JOIN steps USING (extract_date)
GROUP BY ALL
"""

BACKFILL_RUNS = f"""
WITH {OFFER_DIFF_CTES}
SELECT seller_id, sku, isbn_10, new_price AS price, new_qty AS qty_in_stock, seller_note,
       extract_date AS image_date
FROM steps SEMI JOIN (FROM offers WHERE extract_date = {LAST_RUN_DATE}) USING (seller_id, sku)
WHERE change_type IN ('I', 'U')
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY seller_id, sku)
"""

PARTITIONED_CHANGE_LOG = f"""
WITH {OFFER_DIFF_CTES}
SELECT extract_date, seller_id, sku, change_type, {LAST_KNOWN_VALUES} FROM steps WHERE change_type <> 'N'
"""

STATE_AS_OF = f"""
WITH {OFFER_DIFF_CTES},
days AS (
    SELECT as_of, max(extract_date) AS in_force
    FROM (SELECT {FIRST_RUN_DATE} + unnest([2, 6, 9]) AS as_of) JOIN runs ON extract_date <= as_of
    GROUP BY ALL)
SELECT as_of, s.seller_id, s.sku, s.extract_date AS valid_from, new_price AS price,
       new_qty AS qty_in_stock, s.seller_note
FROM days JOIN offers o ON o.extract_date = in_force
JOIN steps s ON s.seller_id = o.seller_id AND s.sku = o.sku AND s.extract_date <= as_of
WHERE change_type IN ('I', 'U')
QUALIFY s.extract_date = max(s.extract_date) OVER (PARTITION BY as_of, s.seller_id, s.sku)
"""

VERSION_HISTORY = f"""
WITH {OFFER_DIFF_CTES},
versions AS (
    SELECT *, (SELECT min(extract_date) FROM steps later
               WHERE later.seller_id = s.seller_id AND later.sku = s.sku
                 AND later.extract_date > s.extract_date
                 AND later.change_type IN ('U', 'D')) AS valid_to
    FROM steps s WHERE change_type IN ('I', 'U'))
SELECT seller_id, sku,
       (row_number() OVER (PARTITION BY seller_id, sku ORDER BY extract_date))::INT AS version_no,
       extract_date AS valid_from, valid_to, valid_to IS NULL AS is_current,
       isbn_10, new_price AS price, new_qty AS qty_in_stock
FROM versions
"""

SOFT_DELETE_STATE = f"""
WITH {OFFER_DIFF_CTES},
lives AS (
    SELECT seller_id, sku, min(extract_date) AS first_seen, max(extract_date) AS extract_date,
           count(*) FILTER (change_type = 'I') - 1 AS comebacks
    FROM steps WHERE change_type <> 'D' GROUP BY ALL)
SELECT seller_id, sku, first_seen, extract_date AS last_seen, next_date IS NOT NULL AS is_deleted,
       next_date AS deleted_on, comebacks, price, qty_in_stock
FROM lives JOIN offers USING (seller_id, sku, extract_date)
"""

STOCK_VALUE_MAINTENANCE = f"""
WITH {OFFER_DIFF_CTES},
totals AS (
    SELECT seller_id, extract_date, next_date, count(*) AS n,
           sum({parse_price_cents("price")} * CASE WHEN regexp_full_match(qty_in_stock, '[0-9]{{1,9}}')
                                       THEN qty_in_stock::BIGINT END
           )::DECIMAL(30, 0) * 0.01 AS worth
    FROM offers GROUP BY ALL)
SELECT c.seller_id, c.extract_date, coalesce(n.n, 0) AS offer_count,
       (coalesce(n.worth, 0) - coalesce(o.worth, 0))::DECIMAL(38, 2) AS value_delta,
       coalesce(n.worth, 0)::DECIMAL(38, 2) AS stock_value
FROM (SELECT DISTINCT seller_id, extract_date FROM steps WHERE change_type <> 'N') c
LEFT JOIN totals n ON n.seller_id = c.seller_id AND n.extract_date = c.extract_date
LEFT JOIN totals o ON o.seller_id = c.seller_id AND o.next_date = c.extract_date
"""

NET_CHANGES = f"""
WITH {OFFER_DIFF_CTES},
changed AS (
    SELECT seller_id, sku, count(*) AS change_count, max(extract_date) AS last_change_date
    FROM steps WHERE change_type <> 'N' AND extract_date > {FIRST_RUN_DATE} GROUP BY ALL)
SELECT seller_id, sku,
       CASE WHEN o.load_seq IS NULL AND n.load_seq IS NOT NULL THEN 'I'
            WHEN o.load_seq IS NOT NULL AND n.load_seq IS NULL THEN 'D'
            WHEN o.price IS DISTINCT FROM n.price
              OR o.qty_in_stock IS DISTINCT FROM n.qty_in_stock THEN 'U'
            ELSE 'none' END AS net_type,
       change_count, last_change_date, n.price, n.qty_in_stock
FROM changed
LEFT JOIN (FROM offers WHERE extract_date = {FIRST_RUN_DATE}) o USING (seller_id, sku)
LEFT JOIN (FROM offers WHERE extract_date = {LAST_RUN_DATE}) n USING (seller_id, sku)
"""

TRANSIENT_CHANGES = f"""
WITH {OFFER_DIFF_CTES},
changes AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, sku ORDER BY extract_date) AS place
    FROM steps WHERE change_type <> 'N')
SELECT a.seller_id, a.sku, a.extract_date AS changed_on, b.extract_date AS undone_on,
       if(a.change_type = 'D', 'reappeared', 'reverted') AS kind,
       a.old_price IS NOT DISTINCT FROM b.new_price AND a.old_qty IS NOT DISTINCT FROM b.new_qty
           AS same_values
FROM changes a
JOIN changes b ON a.seller_id = b.seller_id AND a.sku = b.sku AND b.place = a.place + 1
WHERE a.change_type = 'D' OR (a.change_type = 'U' AND b.change_type = 'U' AND same_values)
"""

TOP_CHANGING_OFFERS = f"""
WITH {OFFER_DIFF_CTES}
SELECT seller_id,
       (row_number() OVER (PARTITION BY seller_id ORDER BY update_count DESC, sku))::INT AS place,
       sku, update_count, runs_present
FROM (SELECT seller_id, sku, count(*) FILTER (change_type = 'U') AS update_count,
             count(*) FILTER (change_type <> 'D') AS runs_present
      FROM steps GROUP BY ALL)
WHERE update_count > 0 QUALIFY place <= 3
"""

SIGNIFICANT_PRICE_CHANGES = f"""
WITH RECURSIVE {OFFER_DIFF_CTES},
prices AS (
    SELECT seller_id, sku, extract_date, {parse_price_cents("price")} AS cents,
           row_number() OVER (PARTITION BY seller_id, sku ORDER BY extract_date) AS place
    FROM offers WHERE cents IS NOT NULL),
walk AS (
    SELECT *, NULL::BIGINT AS reported, true AS is_report FROM prices WHERE place = 1
    UNION ALL
    SELECT p.*, if(w.is_report, w.cents, w.reported) AS standing,
           p.cents <> standing AND abs(p.cents - standing) * 20 >= standing
    FROM walk w
    JOIN prices p ON p.seller_id = w.seller_id AND p.sku = w.sku AND p.place = w.place + 1)
SELECT seller_id, sku, extract_date, cents AS price_cents, reported AS previous_cents
FROM walk WHERE is_report
"""

LATE_DELIVERY_RESTATEMENT = f"""
WITH {OFFER_DIFF_CTES},
punctual AS (
    FROM offer_extracts e ANTI JOIN offer_deliveries d
      ON d.delivery_id = e.delivery_id
     AND make_timestamp(epoch_us(d.received_at))::DATE > e.extract_date),
{build_offer_diff_ctes("punctual", "punctual_")}
SELECT extract_date, seller_id, sku, coalesce(p.change_type, 'none') AS reported_type,
       coalesce(s.change_type, 'none') AS restated_type
FROM punctual_steps p FULL JOIN steps s USING (extract_date, seller_id, sku)
WHERE reported_type <> restated_type
"""
