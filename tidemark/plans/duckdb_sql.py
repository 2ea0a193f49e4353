"""DuckDB statements that state what the jobs return, as an independent check of the Spark jobs.

Each constant is one self-contained query over views named after the input
tables (``cdc_messages``, ``products``, ``partner_records``, ...). They are
written directly from the jobs' definitions, with no shared code with the
Spark implementation, and the tests compare every job with its statement.
"""

from __future__ import annotations


def _iso_ts(expr: str, separators: str = "T ") -> str:
    """Strict ISO-8601 text to a UTC TIMESTAMP: without an offset it is UTC already."""
    base = r"\d{4}-\d{2}-\d{2}[" + separators + r"]\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{base}') THEN TRY_CAST({expr} AS TIMESTAMP) "
        f"WHEN regexp_full_match({expr}, '{base}(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END)"
    )


# Messages with their parsed envelope; doc is null for tombstones, malformed and non-UTF-8 values.
_MSGS = """
msgs AS (
  SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
         CASE WHEN value IS NOT NULL AND json_valid(try(decode(value)))
              THEN CAST(try(decode(value)) AS JSON) END AS doc
  FROM cdc_messages
)"""

# Valid changes: JSON objects whose op is c, r, u or d, with the row image (after; before for d).
_CHANGES = _MSGS + """,
changes AS (
  SELECT topic, "partition", "offset", ts, doc,
         json_extract_string(doc, '$.op') AS op,
         TRY_CAST(json_extract(doc, '$.source.lsn') AS BIGINT) AS lsn,
         json_extract_string(doc, '$.source.file') AS source_file,
         TRY_CAST(json_extract(doc, '$.source.pos') AS BIGINT) AS source_pos,
         TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) AS commit_ms,
         TRY_CAST(json_extract(doc, '$.ts_ms') AS BIGINT) AS event_ts_ms,
         CASE WHEN json_extract_string(doc, '$.op') = 'd' THEN json_extract(doc, '$.before')
              ELSE json_extract(doc, '$.after') END AS img
  FROM msgs
  WHERE json_type(doc) = 'OBJECT' AND json_extract_string(doc, '$.op') IN ('c', 'r', 'u', 'd')
)"""

_ORDERS = _CHANGES + f""",
order_changes AS (
  SELECT topic, "partition", "offset", ts, op, lsn, event_ts_ms, commit_ms, img,
         json_extract_string(img, '$.order_id') AS order_id,
         json_extract_string(img, '$.customer_id') AS customer_id,
         json_extract_string(img, '$.country') AS country,
         json_extract_string(img, '$.currency') AS currency,
         {_iso_ts("json_extract_string(img, '$.placed_at')")} AS placed_at,
         TRY_CAST(json_extract_string(img, '$.total') AS DECIMAL(18,2)) AS total,
         json_extract_string(img, '$.email') AS email,
         json_extract_string(img, '$.phone') AS phone
  FROM changes WHERE topic = 'cdc.public.orders'
),
latest AS (
  SELECT * FROM order_changes WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC, "offset" DESC) = 1
),
live AS (
  SELECT order_id, customer_id, country, currency, placed_at, total,
         sha256(email) AS email_hash, CAST(placed_at AS DATE) AS ds
  FROM latest WHERE op <> 'd'
),
gold AS (
  SELECT ds, country, currency, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS gmv,
         count(DISTINCT customer_id) AS unique_customers
  FROM live GROUP BY ds, country, currency
)"""

_CUSTOMER_CTES = f"""
customer_changes AS (
  SELECT DISTINCT lsn, op, commit_ms,
         json_extract_string(img, '$.customer_id') AS customer_id,
         json_extract_string(img, '$.name') AS name,
         json_extract_string(img, '$.email') AS email,
         json_extract_string(img, '$.phone') AS phone,
         json_extract_string(img, '$.country') AS country,
         json_extract_string(img, '$.segment') AS segment,
         json_extract_string(img, '$.updated_at') AS updated_at
  FROM changes WHERE topic = 'cdc.public.customers' AND json_extract_string(img, '$.customer_id') IS NOT NULL
),
customers AS (
  SELECT customer_id, name, email, phone, country, segment,
         {_iso_ts("updated_at")} AS updated_at, lsn
  FROM customer_changes
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lsn DESC) = 1 AND op <> 'd'
)"""

_CUSTOMERS = _CHANGES + "," + _CUSTOMER_CTES

_PRODUCT_CTES = f"""
product_changes AS (
  SELECT DISTINCT TRY_CAST(json_extract(img, '$.product_id') AS BIGINT) AS product_id, op, source_file, source_pos,
         TRY_CAST(json_extract_string(img, '$.price') AS DECIMAL(12,2)) AS price,
         {_iso_ts("json_extract_string(img, '$.updated_at')")} AS updated_at,
         make_timestamp(commit_ms * 1000) AS commit_ts
  FROM changes WHERE topic = 'cdc.inventory.products' AND json_extract(img, '$.product_id') IS NOT NULL
),
last_change AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS price_changes FROM product_changes
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_pos DESC) = 1
),
current_products AS (
  SELECT coalesce(p.product_id, c.product_id) AS product_id, p.sku, p.name, p.category,
         CAST(CASE WHEN c.product_id IS NOT NULL THEN c.price ELSE p.price END AS DECIMAL(12,2)) AS price,
         CASE WHEN c.product_id IS NOT NULL THEN c.updated_at ELSE timezone('UTC', p.updated_at) END AS updated_at,
         coalesce(c.price_changes, 0) AS price_changes
  FROM products p FULL OUTER JOIN last_change c ON p.product_id = c.product_id
  WHERE c.op IS NULL OR c.op <> 'd'
)"""

_PRODUCT_CHANGES = _CHANGES + "," + _PRODUCT_CTES

_LINES = _ORDERS + """,
line_changes AS (
  SELECT DISTINCT lsn, op,
         json_extract_string(img, '$.order_id') AS order_id,
         TRY_CAST(json_extract(img, '$.line_no') AS INTEGER) AS line_no,
         TRY_CAST(json_extract(img, '$.product_id') AS BIGINT) AS product_id,
         TRY_CAST(json_extract(img, '$.qty') AS INTEGER) AS qty,
         TRY_CAST(json_extract_string(img, '$.unit_price') AS DECIMAL(18,2)) AS unit_price
  FROM changes WHERE topic = 'cdc.public.order_lines'
),
lines AS (
  SELECT order_id, line_no, product_id, qty, unit_price, lsn FROM line_changes
  QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY lsn DESC) = 1 AND op <> 'd'
)"""

_STOCK = _CHANGES + f""",
stock_changes AS (
  SELECT DISTINCT TRY_CAST(json_extract(img, '$.product_id') AS BIGINT) AS product_id,
         json_extract_string(img, '$.warehouse') AS warehouse, op, source_file, source_pos,
         TRY_CAST(json_extract(img, '$.qty') AS INTEGER) AS qty,
         json_extract_string(img, '$.updated_at') AS updated_at
  FROM changes WHERE topic = 'cdc.inventory.stock_levels'
),
stock AS (
  SELECT product_id, warehouse, qty, {_iso_ts("updated_at")} AS updated_at,
         count(*) OVER (PARTITION BY product_id, warehouse) AS changes, op
  FROM stock_changes
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse ORDER BY source_file DESC, source_pos DESC) = 1
)"""

_PARTNER = f"""
distinct_records AS (
  SELECT DISTINCT partner, order_id, total, placed_at, "cursor", load_id, timezone('UTC', loaded_at) AS loaded_at
  FROM partner_records
),
landing AS (
  SELECT r.order_id, r.partner, CAST(r.total AS DECIMAL(18,2)) AS total,
         {_iso_ts("r.placed_at", "T")} AS placed_at,
         r.load_id, r.loaded_at, (p.name IS NOT NULL) AS known_partner
  FROM distinct_records r LEFT JOIN (SELECT DISTINCT name FROM partners) p ON r.partner = p.name
  QUALIFY row_number() OVER (PARTITION BY r.order_id
    ORDER BY r.loaded_at DESC, r.load_id DESC, r."cursor" DESC, r.total DESC NULLS LAST,
             r.partner DESC NULLS LAST, r.placed_at DESC NULLS LAST) = 1
)"""


def _with(ctes: str, body: str) -> str:
    """``WITH <ctes> <body>``; a body starting with a comma adds more CTEs first."""
    body = body.strip()
    joiner = "" if body.startswith(",") else "\n"
    return "WITH " + ctes.strip() + joiner + body


# ---------------------------------------------------------------- orders

SILVER_ORDERS = _with(_ORDERS, "SELECT * FROM live")

GOLD_ORDERS_DAILY = _with(_ORDERS, "SELECT * FROM gold")

ORDERS_LATEST_VERSION = _with(
    _ORDERS,
    """
SELECT order_id, op, lsn, customer_id, country, currency, placed_at, total FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC, "offset" DESC) = 1
""",
)

TYPED_ORDER_CHANGES = _with(
    _ORDERS,
    """
SELECT topic, "partition", "offset", op, lsn, event_ts_ms, order_id, customer_id, country, currency,
       placed_at, total, email, phone FROM order_changes
""",
)

CUSTOMER_ORDER_SUMMARY = _with(
    _ORDERS,
    """
SELECT customer_id, currency, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS spend,
       min(placed_at) AS first_order_at, max(placed_at) AS last_order_at
FROM live WHERE customer_id IS NOT NULL GROUP BY customer_id, currency
""",
)

TOP_CUSTOMERS_BY_GMV = _with(
    _ORDERS,
    """
SELECT country, currency, CAST(rnk AS INTEGER) AS rank, customer_id, spend, orders FROM (
  SELECT country, currency, customer_id, CAST(sum(total) AS DECIMAL(18,2)) AS spend, count(*) AS orders,
         row_number() OVER (PARTITION BY country, currency ORDER BY sum(total) DESC NULLS LAST, customer_id) AS rnk
  FROM live WHERE customer_id IS NOT NULL GROUP BY country, currency, customer_id
) WHERE rnk <= 10
""",
)

GOLD_ROLLING_7D = _with(
    _ORDERS,
    """
SELECT ds, country, currency,
       CAST(sum(gmv) OVER w AS DECIMAL(18,2)) AS gmv_7d, CAST(sum(orders) OVER w AS BIGINT) AS orders_7d,
       count(*) OVER w AS days_with_orders
FROM gold WHERE ds IS NOT NULL
WINDOW w AS (PARTITION BY country, currency ORDER BY ds RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""",
)

GOLD_ORDERS_ROLLUP = _with(
    _ORDERS,
    """
SELECT month, level, country, currency, orders, gmv, unique_customers FROM (
  SELECT date_trunc('month', ds)::DATE AS month, 'country' AS level, country, currency, count(*) AS orders,
         CAST(sum(total) AS DECIMAL(18,2)) AS gmv, count(DISTINCT customer_id) AS unique_customers
  FROM live WHERE ds IS NOT NULL GROUP BY 1, 3, 4
  UNION ALL
  SELECT date_trunc('month', ds)::DATE, 'all_countries', NULL, currency, count(*),
         CAST(sum(total) AS DECIMAL(18,2)), count(DISTINCT customer_id)
  FROM live WHERE ds IS NOT NULL GROUP BY 1, 4
)
""",
)

CUSTOMER_RETENTION_COHORTS = _with(
    _ORDERS,
    """,
active AS (SELECT DISTINCT customer_id, date_trunc('month', ds)::DATE AS month FROM live
           WHERE customer_id IS NOT NULL AND ds IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3
""",
)

APPROX_ORDER_TOTAL_COUNTS = _with(
    _ORDERS,
    "SELECT country, currency, count(*) AS n FROM live WHERE total IS NOT NULL GROUP BY country, currency",
)

DAILY_ORDERS = _with(_ORDERS, "SELECT ds, count(*) AS orders FROM live WHERE ds IS NOT NULL GROUP BY ds")

SILVER_RULE_COUNTS = _with(
    _ORDERS,
    """
SELECT 'unique' AS rule, 'order_id' AS column_name, count(order_id) AS evaluated,
       coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM live WHERE order_id IS NOT NULL GROUP BY order_id) WHERE n > 1), 0) AS failed
FROM live
UNION ALL SELECT 'not_null', 'order_id', count(*), count(*) FILTER (WHERE order_id IS NULL) FROM live
UNION ALL SELECT 'not_null', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM live
UNION ALL SELECT 'regex', 'country', count(country), count(*) FILTER (WHERE NOT regexp_full_match(country, '[A-Z]{2}')) FROM live
UNION ALL SELECT 'in_set', 'currency', count(currency), count(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'INR')) FROM live
UNION ALL SELECT 'between', 'total', count(total), count(*) FILTER (WHERE total < 0 OR total > 100000) FROM live
UNION ALL SELECT 'column_exists', 'order_id', 1, 0
""",
)

GOLD_SERVING_VIEW = _with(_ORDERS, "SELECT ds, country, currency, orders, gmv, unique_customers FROM gold")

DAY_PARTITION_COUNTS = _with(_ORDERS, "SELECT ds, count(*) AS orders FROM live GROUP BY ds")

CONTRACT_QUALITY = _with(
    _ORDERS,
    """
SELECT 'uniqueness(order_id)' AS rule,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM live WHERE order_id IS NOT NULL GROUP BY order_id) WHERE n > 1), 0) AS DOUBLE) AS observed,
       coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM live WHERE order_id IS NOT NULL GROUP BY order_id) WHERE n > 1), 0) = 0 AS passed
UNION ALL
SELECT 'completeness(customer_id) > 0.999', count(customer_id) / nullif(count(*), 0),
       coalesce(count(customer_id) / nullif(count(*), 0) > 0.999, false)
FROM live
""",
)

OUT_OF_ORDER_CHANGES = _with(
    _ORDERS,
    """,
firsts AS (
  SELECT order_id, lsn, op, ts, "offset" FROM order_changes WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lsn ORDER BY ts, "offset") = 1
)
SELECT a.order_id, a.lsn, a.op, a.ts AS arrived, arg_max(b.op, b.lsn) AS newer_op
FROM firsts a JOIN firsts b ON a.order_id = b.order_id
 AND (b.ts < a.ts OR (b.ts = a.ts AND b."offset" < a."offset"))
GROUP BY a.order_id, a.lsn, a.op, a.ts
HAVING max(b.lsn) > a.lsn
""",
)

PAYLOAD_SCHEMA_DRIFT = _with(
    _ORDERS,
    """,
once AS (SELECT DISTINCT lsn, commit_ms, json_extract(doc, '$.before') AS b, json_extract(doc, '$.after') AS a
         FROM changes WHERE topic = 'cdc.public.orders'),
fields AS (
  SELECT lsn, commit_ms, unnest(list_distinct(list_concat(
           CASE WHEN json_type(b) = 'OBJECT' THEN json_keys(b) ELSE [] END,
           CASE WHEN json_type(a) = 'OBJECT' THEN json_keys(a) ELSE [] END))) AS field
  FROM once
)
SELECT field, count(DISTINCT lsn) AS changes, make_timestamp(min(commit_ms) * 1000) AS first_seen,
       make_timestamp(max(commit_ms) * 1000) AS last_seen
FROM fields
WHERE field NOT IN ('order_id', 'customer_id', 'country', 'currency', 'placed_at', 'total', 'email')
GROUP BY field
""",
)

# ---------------------------------------------------------------- messages

CHANGE_VOLUME_HOURLY = _with(
    _CHANGES,
    """
SELECT topic, op, date_trunc('hour', make_timestamp(commit_ms * 1000)) AS hour,
       count(DISTINCT (lsn, source_file, source_pos)) AS changes
FROM changes GROUP BY ALL
""",
)

CHANGE_COUNTS_HOURLY = _with(
    _MSGS,
    """,
events AS (
  SELECT DISTINCT topic, TRY_CAST(json_extract(doc, '$.source.lsn') AS BIGINT) AS lsn,
         json_extract_string(doc, '$.source.file') AS source_file,
         TRY_CAST(json_extract(doc, '$.source.pos') AS BIGINT) AS source_pos,
         date_trunc('hour', make_timestamp(TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) * 1000)) AS window_start
  FROM msgs
  WHERE json_type(doc) = 'OBJECT' AND json_extract_string(doc, '$.op') IS NOT NULL
    AND TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) IS NOT NULL
)
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS changes
FROM events GROUP BY topic, window_start
""",
)

CONTRACT_LATENCY = _with(
    _MSGS,
    """,
lag AS (
  SELECT topic, epoch_ms(ts) - TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) AS latency_ms
  FROM msgs WHERE json_type(doc) = 'OBJECT' AND TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) IS NOT NULL
)
SELECT topic, count(*) AS messages, max(latency_ms) AS max_latency_ms,
       count(*) FILTER (WHERE latency_ms > 300000) AS late,
       CAST(count(*) FILTER (WHERE latency_ms > 300000) AS DOUBLE) / count(*) AS late_share,
       count(*) FILTER (WHERE latency_ms > 300000) = 0 AS passed
FROM lag GROUP BY topic
""",
)

INGEST_LAG_DAILY = _with(
    _MSGS,
    """,
lag AS (
  SELECT topic, TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) AS commit_ms,
         epoch_ms(ts) - TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) AS lag_ms
  FROM msgs WHERE json_type(doc) = 'OBJECT' AND TRY_CAST(json_extract(doc, '$.source.ts_ms') AS BIGINT) IS NOT NULL
),
ranked AS (
  SELECT topic, CAST(make_timestamp(commit_ms * 1000) AS DATE) AS day, lag_ms,
         row_number() OVER (PARTITION BY topic, CAST(make_timestamp(commit_ms * 1000) AS DATE) ORDER BY lag_ms) AS rn,
         count(*) OVER (PARTITION BY topic, CAST(make_timestamp(commit_ms * 1000) AS DATE)) AS n
  FROM lag
)
SELECT topic, day, max(n) AS messages,
       min(lag_ms) FILTER (WHERE rn >= ceil(n * 0.50)) AS p50_ms,
       min(lag_ms) FILTER (WHERE rn >= ceil(n * 0.95)) AS p95_ms,
       min(lag_ms) FILTER (WHERE rn >= ceil(n * 0.99)) AS p99_ms,
       max(lag_ms) AS max_ms
FROM ranked GROUP BY topic, day
""",
)

REPLAYED_MESSAGES = """
SELECT topic, decode(key) AS key_text, sha256(value) AS value_sha256, count(*) AS deliveries,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM cdc_messages WHERE value IS NOT NULL
GROUP BY topic, key, value HAVING count(*) >= 2
"""

TOP_CHANGED_KEYS = """
SELECT topic, CAST(rnk AS INTEGER) AS rank, decode(key) AS key_text, messages,
       CAST(messages AS DOUBLE) / topic_rows AS share FROM (
  SELECT topic, key, count(*) AS messages, sum(count(*)) OVER (PARTITION BY topic) AS topic_rows,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key ASC NULLS LAST) AS rnk
  FROM cdc_messages GROUP BY topic, key
) WHERE rnk <= 20
"""

HEAVY_KEYS_EXACT = """
SELECT topic, decode(key) AS key_text, count(*) AS est_messages FROM cdc_messages
WHERE key IS NOT NULL GROUP BY topic, key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM cdc_messages m WHERE m.key IS NOT NULL AND m.topic = cdc_messages.topic)
"""

OFFSET_PROGRESS = """
WITH cur AS (SELECT topic, "partition", max("offset") + 1 AS current_offset FROM cdc_messages GROUP BY ALL),
base AS (SELECT DISTINCT topic, "partition", "offset" AS base_offset FROM offset_baselines)
SELECT c.topic, c."partition", c.current_offset, coalesce(b.base_offset, 0) AS base_offset,
       greatest(0, c.current_offset - coalesce(b.base_offset, 0)) AS delta
FROM cur c LEFT JOIN base b ON c.topic = b.topic AND c."partition" = b."partition"
"""

OFFSET_GATE = (
    "WITH progress AS (" + OFFSET_PROGRESS.strip() + ")\n"
    "SELECT CAST(coalesce(sum(delta), 0) AS BIGINT) AS total_delta, CAST(1 AS BIGINT) AS min_records, "
    "coalesce(sum(delta), 0) >= 1 AS advanced FROM progress"
)

TABLE_ROUTING = """
WITH sel(table_name, topic) AS (VALUES ('orders', 'cdc.public.orders'), ('order_lines', 'cdc.public.order_lines'),
  ('customers', 'cdc.public.customers'), ('products', 'cdc.inventory.products'), ('stock_levels', 'cdc.inventory.stock_levels'))
SELECT s.table_name, s.topic, count(m.topic) AS messages, count(DISTINCT m."partition") AS partitions
FROM sel s LEFT JOIN cdc_messages m ON m.topic = s.topic GROUP BY s.table_name, s.topic
"""

# ---------------------------------------------------------------- customers

CUSTOMERS_CURRENT = _with(_CUSTOMERS, "SELECT * FROM customers")

_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
_NORMALIZED = f"CASE WHEN phone IS NULL THEN NULL WHEN length({_DIGITS}) = 10 THEN '+1' || {_DIGITS} ELSE '+' || {_DIGITS} END"
_MASKED = ("CASE WHEN strpos(email, '@') > 0 THEN substr(sha256(split_part(email, '@', 1)), 1, 10) "
           "|| substr(email, strpos(email, '@')) END")

NORMALIZED_PHONES = _with(_CUSTOMERS, f"SELECT customer_id, phone, {_NORMALIZED} AS phone_norm FROM customers")

MASKED_EMAILS = _with(_CUSTOMERS, f"SELECT customer_id, email, {_MASKED} AS email_masked FROM customers")

CUSTOMER_TOKENS = _with(
    _CUSTOMERS,
    "SELECT customer_id, substr(sha256(email), 1, 32) AS email_token, substr(sha256(phone), 1, 32) AS phone_token FROM customers",
)

SQL_PII_FUNCTIONS = _with(
    _CUSTOMERS,
    f"SELECT customer_id, {_NORMALIZED} AS phone_norm, {_MASKED} AS email_masked, "
    "substr(sha256(email), 1, 32) AS email_token FROM customers",
)

MASKED_CUSTOMERS = _with(
    _CUSTOMERS,
    f"SELECT customer_id, name, country, segment, {_MASKED} AS email_masked, substr(sha256(email), 1, 32) AS email_token, "
    f"substr(sha256({_NORMALIZED}), 1, 32) AS phone_token FROM customers",
)

GMV_BY_SEGMENT_DAILY = _with(
    _ORDERS + "," + _CUSTOMER_CTES,
    """
SELECT o.ds, c.segment, o.currency, count(*) AS orders, CAST(sum(o.total) AS DECIMAL(18,2)) AS gmv,
       count(DISTINCT o.customer_id) AS customers
FROM live o LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY o.ds, c.segment, o.currency
""",
)

# ---------------------------------------------------------------- inventory

ORDER_LINES_CURRENT = _with(_LINES, "SELECT * FROM lines")

ORDER_LINES_ORPHANS = _with(
    _LINES,
    """
SELECT l.order_id, l.line_no, l.product_id,
       CASE WHEN EXISTS (SELECT 1 FROM order_changes o WHERE o.order_id = l.order_id) THEN 'deleted' ELSE 'never_existed' END AS reason
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM live v WHERE v.order_id = l.order_id)
""",
)

STOCK_LEVELS_CURRENT = _with(_STOCK, "SELECT product_id, warehouse, qty, updated_at, changes FROM stock WHERE op <> 'd'")

STOCK_ON_HAND = _with(
    _STOCK,
    """
SELECT s.product_id, p.sku, p.category, count(*) AS warehouses, CAST(sum(s.qty) AS BIGINT) AS qty_total,
       count(*) FILTER (WHERE s.qty < 0) AS negative_warehouses
FROM stock s LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.op <> 'd' GROUP BY s.product_id, p.sku, p.category
""",
)

PRODUCTS_CURRENT = _with(_PRODUCT_CHANGES, "SELECT * FROM current_products")

ORDER_LINES_REVENUE_DAILY = _with(
    _LINES + "," + _PRODUCT_CTES,
    """
SELECT o.ds, o.currency, p.category, count(*) AS lines, CAST(sum(l.qty) AS BIGINT) AS units,
       CAST(sum(l.qty * l.unit_price) AS DECIMAL(18,2)) AS revenue
FROM lines l JOIN live o ON l.order_id = o.order_id LEFT JOIN current_products p ON p.product_id = l.product_id
GROUP BY o.ds, o.currency, p.category
""",
)

PRODUCTS_SNAPSHOT = "SELECT product_id, sku, name, category, price, description, timezone('UTC', updated_at) AS updated_at FROM products"

# ---------------------------------------------------------------- partners

PARTNER_LANDING = _with(_PARTNER, "SELECT * FROM landing")

PARTNER_DUPLICATE_ORDERS = """
WITH d AS (SELECT DISTINCT * FROM partner_records),
winner AS (
  SELECT order_id, partner FROM d
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY loaded_at DESC, load_id DESC, "cursor" DESC, total DESC NULLS LAST, partner DESC NULLS LAST) = 1
)
SELECT d.order_id, any_value(w.partner) AS partner,
       count(DISTINCT d.total) + max(CASE WHEN d.total IS NULL THEN 1 ELSE 0 END) AS versions,
       min(d.total) AS min_total, max(d.total) AS max_total,
       timezone('UTC', min(d.loaded_at)) AS first_loaded_at, timezone('UTC', max(d.loaded_at)) AS last_loaded_at
FROM d JOIN winner w ON w.order_id = d.order_id GROUP BY d.order_id
HAVING count(DISTINCT d.total) + max(CASE WHEN d.total IS NULL THEN 1 ELSE 0 END) >= 2
"""

PARTNER_INGEST_SUMMARY = """
WITH per AS (SELECT partner, count(*) AS records, count(DISTINCT load_id) AS loads FROM partner_records GROUP BY partner),
rows AS (
  SELECT coalesce(p.name, r.partner) AS partner, coalesce(r.records, 0) AS records, coalesce(r.loads, 0) AS loads,
         p.rate_limit_qps, p.name IS NOT NULL AS listed
  FROM partners p FULL OUTER JOIN per r ON p.name = r.partner
)
SELECT *, sum(records) OVER () AS total_records, count(*) OVER () AS partner_count FROM rows
"""

# ---------------------------------------------------------------- envelopes and bronze

CHANGE_ENVELOPES = _with(
    _MSGS,
    """
SELECT topic, "partition", "offset",
       CASE WHEN json_type(json_extract(doc, '$.before')) <> 'NULL' THEN CAST(json_extract(doc, '$.before') AS VARCHAR) END AS before,
       CASE WHEN json_type(json_extract(doc, '$.after')) <> 'NULL' THEN CAST(json_extract(doc, '$.after') AS VARCHAR) END AS after,
       json_extract_string(doc, '$.op') AS op,
       TRY_CAST(json_extract(doc, '$.ts_ms') AS BIGINT) AS event_ts_ms,
       (value IS NOT NULL AND doc IS NULL) AS corrupt
FROM msgs
""",
)

UNWRAPPED_ORDERS = _with(
    _MSGS,
    """
SELECT topic, "partition", "offset", json_extract_string(doc, '$.op') AS op,
       CASE WHEN value IS NULL THEN json_extract_string(CAST(try(decode(key)) AS JSON), '$.order_id')
            ELSE json_extract_string(img, '$.order_id') END AS order_id,
       json_extract_string(img, '$.customer_id') AS customer_id,
       json_extract_string(img, '$.country') AS country,
       json_extract_string(img, '$.currency') AS currency,
       json_extract_string(img, '$.placed_at') AS placed_at,
       TRY_CAST(json_extract_string(img, '$.total') AS DECIMAL(18,2)) AS total,
       TRY_CAST(json_extract(doc, '$.source.lsn') AS BIGINT) AS lsn,
       coalesce(json_extract_string(doc, '$.op') = 'd', false) AS _deleted,
       value IS NULL AS _tombstone
FROM (SELECT *, CASE WHEN json_extract_string(doc, '$.op') = 'd' THEN json_extract(doc, '$.before')
                     ELSE json_extract(doc, '$.after') END AS img FROM msgs) m
WHERE topic = 'cdc.public.orders'
  AND (value IS NULL OR (json_type(doc) = 'OBJECT' AND json_extract_string(doc, '$.op') IS NOT NULL))
""",
)

DEDUPLICATED_BRONZE = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS message_ts,
       coalesce(CASE WHEN json_valid(try(decode(value)))
                     THEN json_type(CAST(try(decode(value)) AS JSON)) = 'OBJECT'
                          AND json_extract_string(CAST(try(decode(value)) AS JSON), '$.op') IS NOT NULL END, false) AS parse_ok
FROM cdc_messages
QUALIFY value IS NULL
     OR row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") = 1
"""

BRONZE_RETENTION_REPORT = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date, count(*) AS messages,
       CAST(timezone('UTC', "timestamp") AS DATE) < DATE '2026-05-01' - INTERVAL 90 DAYS AS expired
FROM cdc_messages
WHERE topic IN ('cdc.public.orders', 'cdc.public.order_lines', 'cdc.public.customers',
                'cdc.inventory.products', 'cdc.inventory.stock_levels')
GROUP BY 1
"""

RESUMED_BRONZE = _with(
    _MSGS,
    """
SELECT topic, "partition", "offset", ts AS message_ts,
       CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc, '$.op') END AS op,
       coalesce(json_type(doc) = 'OBJECT' AND json_extract_string(doc, '$.op') IS NOT NULL, false) AS parse_ok
FROM msgs
WHERE topic IN ('cdc.public.orders', 'cdc.public.order_lines', 'cdc.public.customers',
                'cdc.inventory.products', 'cdc.inventory.stock_levels')
""",
)

# ---------------------------------------------------------------- histories and alerts

CUSTOMER_HISTORY = _with(
    _CUSTOMERS,
    """,
seq AS (
  SELECT *, lag(op) OVER w AS prev_op,
         (email IS DISTINCT FROM lag(email) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w
          OR country IS DISTINCT FROM lag(country) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w) AS differs
  FROM customer_changes WINDOW w AS (PARTITION BY customer_id ORDER BY lsn)
),
events AS (
  SELECT *, op IN ('c', 'r') OR (op = 'u' AND (prev_op IS NULL OR prev_op = 'd' OR differs)) AS opens
  FROM seq
),
closing AS (
  SELECT *, lead(commit_ms) OVER (PARTITION BY customer_id ORDER BY lsn) AS close_ms
  FROM events WHERE opens OR op = 'd'
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY lsn) AS INTEGER) AS version,
       email, phone, country, segment, make_timestamp(commit_ms * 1000) AS valid_from,
       make_timestamp(close_ms * 1000) AS valid_to, close_ms IS NULL AS is_current
FROM closing WHERE opens
""",
)

PRICE_HISTORY = _with(
    _PRODUCT_CHANGES,
    """,
all_changes AS (
  SELECT product_id, 'u' AS op, NULL AS source_file, NULL AS source_pos, CAST(price AS DECIMAL(12,2)) AS price,
         timezone('UTC', updated_at) AS valid_at FROM products
  UNION ALL
  SELECT product_id, op, source_file, source_pos, price, commit_ts FROM product_changes
),
seq AS (
  SELECT *, lag(op) OVER w AS prev_op, price IS DISTINCT FROM lag(price) OVER w AS differs
  FROM all_changes WINDOW w AS (PARTITION BY product_id ORDER BY source_file NULLS FIRST, source_pos NULLS FIRST)
),
events AS (
  SELECT *, op <> 'd' AND (prev_op IS NULL OR prev_op = 'd' OR differs) AS opens FROM seq
),
closing AS (
  SELECT *, lead(valid_at) OVER (PARTITION BY product_id ORDER BY source_file NULLS FIRST, source_pos NULLS FIRST) AS valid_to
  FROM events WHERE opens OR op = 'd'
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY source_file NULLS FIRST, source_pos NULLS FIRST) AS INTEGER) AS version,
       price, valid_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM closing WHERE opens
""",
)

NEGATIVE_STOCK_ALERTS = _with(
    _STOCK,
    """,
ordered AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(qty) OVER w AS prev_qty
  FROM (SELECT DISTINCT product_id, warehouse, source_file, source_pos, op, qty, commit_ms
        FROM (SELECT TRY_CAST(json_extract(img, '$.product_id') AS BIGINT) AS product_id,
                     json_extract_string(img, '$.warehouse') AS warehouse, source_file, source_pos, op,
                     TRY_CAST(json_extract(img, '$.qty') AS INTEGER) AS qty, commit_ms
              FROM changes WHERE topic = 'cdc.inventory.stock_levels'))
  WHERE product_id IS NOT NULL AND warehouse IS NOT NULL
  WINDOW w AS (PARTITION BY product_id, warehouse ORDER BY source_file, source_pos)
)
SELECT product_id, warehouse, source_file, source_pos, qty, make_timestamp(commit_ms * 1000) AS alert_at
FROM ordered
WHERE op IN ('c', 'r', 'u') AND qty < 0 AND (prev_op IS NULL OR prev_op = 'd' OR prev_qty >= 0)
""",
)

# ---------------------------------------------------------------- quality and contracts

_SCORED = """,
hist AS (
  SELECT ds, country, currency, gmv,
         count(gmv) OVER w AS n, avg(CAST(gmv AS DOUBLE)) OVER w AS mean, var_samp(CAST(gmv AS DOUBLE)) OVER w AS v
  FROM gold WHERE ds IS NOT NULL AND gmv IS NOT NULL
  WINDOW w AS (PARTITION BY country, currency ORDER BY ds ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT ds, country, currency, gmv,
         CASE WHEN n < 7 THEN NULL
              WHEN CAST(gmv AS DOUBLE) - mean = 0 AND v = 0 THEN 0.0
              ELSE (CAST(gmv AS DOUBLE) - mean) ^ 2 / ((CAST(gmv AS DOUBLE) - mean) ^ 2 + v) END AS score
  FROM hist
  UNION ALL
  SELECT ds, country, currency, gmv, NULL FROM gold WHERE ds IS NULL OR gmv IS NULL
)"""

ANOMALY_SCORES = _with(
    _ORDERS + _SCORED,
    "SELECT ds, country, currency, gmv, score, coalesce(score >= 0.9, false) AS anomalous FROM scored WHERE ds IS NOT NULL",
)

_REPORT = """
SELECT rule, column_name, evaluated, failed,
       CASE WHEN evaluated > 0 THEN CAST(failed AS DOUBLE) / evaluated END AS observed, failed = 0 AS passed
FROM counts
"""

SILVER_QUALITY_REPORT = "WITH counts AS (\n" + SILVER_RULE_COUNTS + "\n)" + _REPORT

GOLD_QUALITY_REPORT = _with(
    _ORDERS + _SCORED,
    """,
counts AS (
  SELECT 'row_count' AS rule, '*' AS column_name, count(*) AS evaluated, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS failed FROM gold
  UNION ALL SELECT 'duplicate_count', 'ds,country,currency', (SELECT count(*) FROM gold),
         (SELECT count(*) FROM (SELECT 1 FROM gold GROUP BY ds, country, currency HAVING count(*) > 1))
  UNION ALL SELECT 'missing_count', 'ds', count(*), count(*) FILTER (WHERE ds IS NULL) FROM gold
  UNION ALL SELECT 'invalid_count', 'country', count(country), count(*) FILTER (WHERE NOT regexp_full_match(country, '[A-Z]{2}')) FROM gold
  UNION ALL SELECT 'allowed_values', 'currency', count(currency), count(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'INR')) FROM gold
  UNION ALL SELECT 'anomaly_score', 'gmv', count(score), count(*) FILTER (WHERE score >= 0.9) FROM scored
)
""" + _REPORT,
)

_ORDER_IMAGES = """,
images AS (
  SELECT DISTINCT lsn,
         json_extract_string(json_extract(doc, '$.after'), '$.order_id') AS order_id,
         json_extract_string(json_extract(doc, '$.after'), '$.customer_id') AS customer_id,
         json_extract_string(json_extract(doc, '$.after'), '$.country') AS country,
         json_extract_string(json_extract(doc, '$.after'), '$.currency') AS currency,
         json_extract_string(json_extract(doc, '$.after'), '$.placed_at') AS placed_at,
         json_extract_string(json_extract(doc, '$.after'), '$.total') AS total
  FROM changes WHERE topic = 'cdc.public.orders' AND op IN ('c', 'r', 'u')
)"""

CONTRACT_VALIDATION = _with(
    _CHANGES + _ORDER_IMAGES,
    f""",
counts AS (
  SELECT 'order_id' AS column_name, 'required' AS rule, count(*) AS evaluated, count(*) FILTER (WHERE order_id IS NULL) AS failed FROM images
  UNION ALL SELECT 'customer_id', 'required', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM images
  UNION ALL SELECT 'country', 'required', count(*), count(*) FILTER (WHERE country IS NULL) FROM images
  UNION ALL SELECT 'country', 'pattern', count(country), count(*) FILTER (WHERE NOT regexp_full_match(country, '[A-Z]{{2}}')) FROM images
  UNION ALL SELECT 'currency', 'required', count(*), count(*) FILTER (WHERE currency IS NULL) FROM images
  UNION ALL SELECT 'currency', 'values', count(currency), count(*) FILTER (WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'INR')) FROM images
  UNION ALL SELECT 'placed_at', 'required', count(*), count(*) FILTER (WHERE placed_at IS NULL) FROM images
  UNION ALL SELECT 'placed_at', 'type', count(placed_at), count(*) FILTER (WHERE placed_at IS NOT NULL AND {_iso_ts("placed_at")} IS NULL) FROM images
  UNION ALL SELECT 'total', 'type', count(total), count(*) FILTER (WHERE total IS NOT NULL AND NOT coalesce(
      TRY_CAST(total AS DECIMAL(38,18)) = round(TRY_CAST(total AS DECIMAL(38,18)), 2)
      AND abs(TRY_CAST(total AS DECIMAL(38,18))) < 10000000000000000, false)) FROM images
)
SELECT column_name, rule, evaluated, failed, failed = 0 AS passed FROM counts
""",
)

CONTRACT_QUARANTINE = _with(
    _ORDERS,
    """
SELECT DISTINCT lsn, order_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT lsn, order_id, list_filter([
      CASE WHEN order_id IS NULL THEN 'order_id_required' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id_required' END,
      CASE WHEN country IS NULL THEN 'country_required' END,
      CASE WHEN country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}') THEN 'country_pattern' END,
      CASE WHEN currency IS NULL THEN 'currency_required' END,
      CASE WHEN currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 'currency_values' END,
      CASE WHEN placed_at IS NULL THEN 'placed_at_required' END,
      CASE WHEN json_type(json_extract(img, '$.total')) = 'VARCHAR'
            AND TRY_CAST(json_extract_string(img, '$.total') AS DOUBLE) IS NULL THEN 'total_type' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM order_changes WHERE op IN ('c', 'r', 'u')
)
""",
)

# ---------------------------------------------------------------- coverage and backfill

DAILY_ORDER_COVERAGE = _with(
    _ORDERS,
    """,
per_day AS (SELECT ds, count(*) AS orders FROM live WHERE ds IS NOT NULL GROUP BY ds),
spine AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM per_day)
SELECT s.ds, coalesce(p.orders, 0) AS orders FROM spine s LEFT JOIN per_day p ON p.ds = s.ds
""",
)

BACKFILL_STATUS = _with(
    _ORDERS,
    """,
spine AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-01-07', INTERVAL 1 DAY)) AS DATE) AS ds)
SELECT s.ds, 'ok' AS status, count(l.order_id) AS orders FROM spine s LEFT JOIN live l ON l.ds = s.ds GROUP BY s.ds
""",
)

# ---------------------------------------------------------------- tables over several sources

ORDERS_WITH_CUSTOMER_VERSION = _with(
    _ORDERS,
    f""",
history AS ({CUSTOMER_HISTORY})
SELECT o.order_id, o.customer_id, o.placed_at, o.currency, o.total, h.version AS customer_version,
       h.segment, h.country AS customer_country, h.version IS NOT NULL AS matched
FROM live o LEFT JOIN history h
  ON o.customer_id = h.customer_id AND h.valid_from <= o.placed_at AND (h.valid_to IS NULL OR o.placed_at < h.valid_to)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY h.version DESC NULLS LAST) = 1
""",
)

CHANNEL_SALES_DAILY = _with(
    _ORDERS + "," + _PARTNER,
    """,
sales AS (
  SELECT ds, 'own' AS channel, NULL AS partner, currency, total FROM live
  UNION ALL
  SELECT CAST(placed_at AS DATE), 'partner', partner, NULL, total FROM landing
)
SELECT ds, channel, partner, currency, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS gmv
FROM sales GROUP BY ALL
""",
)

CLOSING_STOCK_DAILY = _with(
    _CHANGES,
    """,
moves AS (
  SELECT DISTINCT TRY_CAST(json_extract(img, '$.product_id') AS BIGINT) AS product_id,
         json_extract_string(img, '$.warehouse') AS warehouse, op, source_file, source_pos,
         TRY_CAST(json_extract(img, '$.qty') AS INTEGER) AS qty, CAST(make_timestamp(commit_ms * 1000) AS DATE) AS day
  FROM changes WHERE topic = 'cdc.inventory.stock_levels'
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS ds FROM moves)
SELECT ds, product_id, warehouse, arg_max_null(qty, (source_file, source_pos)) AS closing_qty,
       count(*) FILTER (day = ds) AS changes
FROM days JOIN moves ON day <= ds GROUP BY ds, product_id, warehouse
HAVING arg_max(op, (source_file, source_pos)) <> 'd'
""",
)

STOCK_RECONCILIATION = _with(
    _STOCK,
    """,
streamed AS (SELECT * FROM stock WHERE op <> 'd')
SELECT coalesce(t.product_id, s.product_id) AS product_id, coalesce(t.warehouse, s.warehouse) AS warehouse, t.stock_id,
       s.qty AS stream_qty, t.qty AS table_qty, CAST(s.qty AS BIGINT) - t.qty AS qty_diff,
       s.updated_at AS stream_updated_at, timezone('UTC', t.updated_at) AS table_updated_at,
       CASE WHEN s.op IS NULL THEN 'table_only' WHEN t.stock_id IS NULL THEN 'stream_only'
            WHEN s.qty = t.qty THEN 'equal' ELSE 'different' END AS status
FROM streamed s FULL OUTER JOIN stock_levels t ON s.product_id = t.product_id AND s.warehouse = t.warehouse
""",
)

PUBLISHED_ORDERS = _with(
    _ORDERS,
    """
SELECT order_id, customer_id, country, currency, placed_at, total,
       substr(sha256(email), 1, 32) AS email, substr(sha256(phone), 1, 32) AS phone
FROM latest WHERE op <> 'd'
""",
)
