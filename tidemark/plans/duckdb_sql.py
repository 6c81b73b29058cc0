"""The same results stated as DuckDB SQL over the input tables.

Each constant is an independent statement of what one report returns,
written against views named after the input tables (``landing_files``,
``order_lines``, ``order_snapshot``, ``taxi_trips``).  The test suite runs
them in DuckDB and compares with the Spark plans.
"""

# Data files, their lines, and the lines' classification.
_LINES = """
WITH data_files AS (
  SELECT * FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
), lines AS (
  SELECT l.file_path, l.line_no, l.body, f.landed_at, f.modified_at
  FROM order_lines l JOIN data_files f USING (file_path)
), objs AS (
  SELECT *, body::JSON AS j FROM lines
  WHERE CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END
), recs AS (
  SELECT file_path, line_no, landed_at,
    CASE WHEN json_type(j, '$.orderid') = 'VARCHAR' THEN json_extract_string(j, '$.orderid') END
      AS orderid,
    json_extract_string(j, '$.customer_id') AS customer_id,
    json_extract_string(j, '$.ts') AS ts,
    json_extract_string(j, '$.order_value') AS order_value,
    json_extract_string(j, '$.priority') AS priority,
    json_extract_string(j, '$.channel') AS channel,
    CASE WHEN json_type(j, '$.gift') = 'BOOLEAN' THEN json_extract(j, '$.gift')::BOOLEAN END
      AS gift,
    CASE WHEN json_type(j, '$.items') = 'ARRAY'
      THEN json_transform(json_extract(j, '$.items'), '[{"qty":"BIGINT","sku":"VARCHAR"}]')
    END AS items,
    json_extract_string(j, '$.note') AS note
  FROM objs
), valid AS (
  SELECT * FROM recs WHERE orderid IS NOT NULL AND orderid <> ''
)
"""

_ORDER_COLS = "orderid, customer_id, ts, order_value, priority, channel, gift, items, note"

# Batch winner per key: greatest ts as text (null lowest), then later arrival.
_WIN_ORDER = "(ts IS NOT NULL) DESC, ts DESC, landed_at DESC, file_path DESC, line_no DESC"

FILE_INVENTORY = """
SELECT file_path, modified_at FROM landing_files
WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
"""

FOLDER_INVENTORY = """
SELECT DISTINCT split_part(file_path, '/', 1) AS folder FROM landing_files
WHERE NOT regexp_matches(file_path, '(^|/)[_.]') AND strpos(file_path, '/') > 0
"""

FILES_AFTER = """
SELECT file_path, modified_at FROM landing_files
WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
  AND modified_at > TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

FILES_ORDERED = """
SELECT row_number() OVER (ORDER BY modified_at, file_path) AS position, file_path, modified_at
FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
"""

HIGH_WATER_MARK = """
SELECT file_path, modified_at,
       CASE WHEN strpos(file_path, '/') > 0 THEN split_part(file_path, '/', 1) END AS folder
FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
ORDER BY modified_at DESC, file_path DESC LIMIT 1
"""

LATE_FILES = """
WITH d AS (SELECT * FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')),
c AS (
  SELECT d.*, (SELECT max(e.modified_at) FROM d e WHERE e.landed_at < d.landed_at)
    AS cursor_before
  FROM d
)
SELECT file_path, modified_at, landed_at, cursor_before FROM c
WHERE modified_at <= cursor_before
"""

ARRIVAL_STATS = """
WITH d AS (SELECT * FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')),
per_file AS (
  SELECT file_path, count(*) AS n,
    count(*) FILTER (WHERE NOT regexp_matches(body, '^\\s*$') AND NOT
      (CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END)) AS bad
  FROM order_lines GROUP BY file_path
)
SELECT (d.landed_at AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN strpos(d.file_path, '/') > 0 THEN split_part(d.file_path, '/', 1) END AS folder,
       count(*) AS files, coalesce(sum(p.n), 0)::BIGINT AS lines,
       coalesce(sum(p.bad), 0)::BIGINT AS bad_lines
FROM d LEFT JOIN per_file p USING (file_path)
GROUP BY ALL
"""

DUPLICATE_DELIVERIES = _LINES + """
SELECT body, count(*) AS copies, count(DISTINCT file_path) AS files,
       arg_min(file_path, (landed_at, file_path, line_no)) AS first_file
FROM objs GROUP BY body HAVING count(*) >= 2
"""

JSON_SCAN = _LINES + f"""
SELECT file_path, line_no, {_ORDER_COLS} FROM recs
"""

LINE_PROBLEMS = """
WITH d AS (SELECT * FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')),
l AS (SELECT o.* FROM order_lines o JOIN d USING (file_path)
      WHERE NOT regexp_matches(body, '^\\s*$')),
c AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END
    AS is_obj FROM l
)
SELECT file_path, line_no,
  CASE WHEN NOT is_obj THEN 'malformed' ELSE 'no_key' END AS status, body
FROM c
WHERE NOT is_obj
   OR coalesce(json_type(body::JSON, '$.orderid'), 'NULL') <> 'VARCHAR'
   OR json_extract_string(body::JSON, '$.orderid') = ''
"""

LATEST_PER_KEY = _LINES + f"""
SELECT {_ORDER_COLS} FROM valid
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY {_WIN_ORDER}) = 1
"""

_BASE_INCOMING = _LINES + f""",
base AS (
  SELECT {_ORDER_COLS} FROM valid WHERE landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY {_WIN_ORDER}) = 1
), incoming AS (
  SELECT {_ORDER_COLS} FROM valid WHERE landed_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY {_WIN_ORDER}) = 1
)
"""

UPSERT = _BASE_INCOMING + f"""
SELECT * FROM incoming
UNION ALL
SELECT * FROM base WHERE orderid NOT IN (SELECT orderid FROM incoming)
"""

UPSERT_BY_ORDERING = _BASE_INCOMING + f"""
SELECT {_ORDER_COLS} FROM (
  SELECT *, 1 AS side FROM incoming UNION ALL SELECT *, 0 AS side FROM base
)
QUALIFY row_number() OVER (PARTITION BY orderid
                           ORDER BY (ts IS NOT NULL) DESC, ts DESC, side DESC) = 1
"""

WRITE_DELETE = _BASE_INCOMING + """
SELECT * FROM base WHERE orderid NOT IN (SELECT orderid FROM incoming)
"""

WRITE_INSERT = _BASE_INCOMING + f"""
SELECT 1 AS batch, * FROM base UNION ALL SELECT 2 AS batch, * FROM incoming
"""

_BASE_INCOMING_BY_PRIORITY = _LINES + f""",
base AS (
  SELECT {_ORDER_COLS} FROM valid WHERE landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY orderid, priority ORDER BY {_WIN_ORDER}) = 1
), incoming AS (
  SELECT {_ORDER_COLS} FROM valid WHERE landed_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY orderid, priority ORDER BY {_WIN_ORDER}) = 1
)
"""

UPSERT_PARTITION_SCOPED = _BASE_INCOMING_BY_PRIORITY + """
SELECT * FROM incoming
UNION ALL
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM incoming i
                  WHERE i.orderid = b.orderid AND i.priority IS NOT DISTINCT FROM b.priority)
"""

WRITE_REPLACE_PARTITIONS = _BASE_INCOMING + """
SELECT * FROM incoming
UNION ALL
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.priority IS NOT DISTINCT FROM b.priority)
"""

HISTORY_RETENTION = _LINES + f"""
SELECT * FROM (
  SELECT row_number() OVER (PARTITION BY orderid ORDER BY ts DESC NULLS LAST,
           landed_at DESC, file_path DESC, line_no DESC)::INTEGER AS version, {_ORDER_COLS}
  FROM valid
) WHERE version <= 3
"""

_ARRIVALS = _LINES + """,
arrivals AS (
  SELECT orderid, customer_id, ts, order_value, priority,
         NULL::VARCHAR AS file_path, NULL::INTEGER AS line_no, NULL::TIMESTAMPTZ AS landed_at,
         0 AS src
  FROM order_snapshot
  UNION ALL
  SELECT orderid, customer_id, ts, order_value, priority, file_path, line_no, landed_at, 1
  FROM valid
)
"""

_ARRIVAL_ORDER = "src, landed_at, file_path, line_no"

VERSION_HISTORY = _ARRIVALS + f"""
SELECT orderid,
  row_number() OVER (PARTITION BY orderid ORDER BY {_ARRIVAL_ORDER})::INTEGER AS version,
  customer_id, ts, order_value, priority, file_path, landed_at,
  row_number() OVER (PARTITION BY orderid ORDER BY {_ARRIVAL_ORDER}) =
    count(*) OVER (PARTITION BY orderid) AS is_current
FROM arrivals
"""

STATE_AS_OF = _ARRIVALS + f"""
SELECT orderid, customer_id, ts, order_value, priority FROM arrivals
WHERE landed_at IS NULL OR landed_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY src DESC, landed_at DESC,
                           file_path DESC, line_no DESC) = 1
"""

CHANGES_BETWEEN = _ARRIVALS + """,
s1 AS (
  SELECT * FROM arrivals
  WHERE landed_at IS NULL OR landed_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY src DESC, landed_at DESC,
                             file_path DESC, line_no DESC) = 1
), s2 AS (
  SELECT * FROM arrivals
  WHERE landed_at IS NULL OR landed_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY src DESC, landed_at DESC,
                             file_path DESC, line_no DESC) = 1
)
SELECT s2.orderid, CASE WHEN s1.orderid IS NULL THEN 'insert' ELSE 'update' END AS change,
  s1.ts AS old_ts, s2.ts AS new_ts, s1.order_value AS old_order_value,
  s2.order_value AS new_order_value, s1.priority AS old_priority, s2.priority AS new_priority
FROM s2 LEFT JOIN s1 USING (orderid)
WHERE s1.orderid IS NULL
   OR s1.customer_id IS DISTINCT FROM s2.customer_id OR s1.ts IS DISTINCT FROM s2.ts
   OR s1.order_value IS DISTINCT FROM s2.order_value
   OR s1.priority IS DISTINCT FROM s2.priority
"""

FIELD_CHANGES = _ARRIVALS + f""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY {_ARRIVAL_ORDER})::INTEGER
    AS version FROM arrivals
), pairs AS (
  SELECT n.orderid, n.version, f.field, f.old_value, f.new_value
  FROM numbered n JOIN numbered p ON p.orderid = n.orderid AND p.version = n.version - 1,
  LATERAL (VALUES ('customer_id', p.customer_id, n.customer_id), ('ts', p.ts, n.ts),
                  ('order_value', p.order_value, n.order_value),
                  ('priority', p.priority, n.priority)) f(field, old_value, new_value)
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""

URGENT_ORDERS = _LINES + """
SELECT file_path, line_no, orderid, customer_id, ts,
  CASE WHEN regexp_matches(order_value, '^-?[0-9]+(\\.[0-9]+)?$')
       THEN trunc(order_value::DECIMAL(38, 10))::BIGINT END AS order_value,
  priority
FROM recs
WHERE upper(regexp_replace(priority, '^[ \\t]+|[ \\t]+$', '', 'g')) = 'URGENT'
"""

_CURRENT_TABLE = _LINES + f""",
winners AS (
  SELECT {_ORDER_COLS} FROM valid
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY {_WIN_ORDER}) = 1
), cur AS (
  SELECT * FROM winners
  UNION ALL
  SELECT orderid, customer_id, ts, order_value, priority, NULL, NULL, NULL, NULL
  FROM order_snapshot WHERE orderid NOT IN (SELECT orderid FROM winners)
), v AS (
  SELECT *,
    CASE WHEN regexp_matches(order_value, '^-?[0-9]+(\\.[0-9]+)?$')
         THEN order_value::DECIMAL(38, 10) END AS val,
    CASE WHEN regexp_matches(ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(substr(ts, 1, 10), '%Y-%m-%d')::DATE END AS day,
    upper(regexp_replace(priority, '^[ \\t]+|[ \\t]+$', '', 'g')) AS npriority
  FROM cur
)
"""

ORDER_INGEST = _CURRENT_TABLE + f"SELECT {_ORDER_COLS} FROM cur"

ORDERS_DAILY_SUMMARY = _CURRENT_TABLE + """
SELECT day, npriority AS priority, count(*) AS orders, sum(val)::DOUBLE AS order_value_sum
FROM v GROUP BY ALL
"""

CUSTOMER_ORDER_TOTALS = _CURRENT_TABLE + """
SELECT customer_id, count(*) AS orders, sum(val)::DOUBLE AS value_sum,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY customer_id
"""

TOP_CUSTOMERS = _CURRENT_TABLE + """,
t AS (SELECT customer_id, count(*) AS orders, sum(val)::DOUBLE AS value_sum
      FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY value_sum DESC, customer_id)::INTEGER AS rank,
       customer_id, orders, value_sum
FROM t WHERE value_sum IS NOT NULL ORDER BY rank LIMIT 10
"""

MONTHLY_ACTIVE_CUSTOMERS = _CURRENT_TABLE + """
SELECT substr(ts, 1, 7) AS month, count(DISTINCT customer_id) AS customers, count(*) AS orders
FROM v WHERE day IS NOT NULL GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION = _CURRENT_TABLE + """,
m AS (SELECT DISTINCT customer_id, date_trunc('month', day) AS month FROM v
      WHERE day IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first FROM m),
n AS (SELECT first, date_diff('month', first, month) AS later, count(*) AS customers FROM c GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS cohort, later::INTEGER AS months_later, customers,
       customers / first_value(customers) OVER (PARTITION BY first ORDER BY later) AS share
FROM n
"""

SKU_MONTHLY_DEMAND = _CURRENT_TABLE + """,
i AS (SELECT orderid, substr(ts, 1, 7) AS month, unnest(items) AS item FROM v WHERE day IS NOT NULL)
SELECT month, item.sku AS sku, count(DISTINCT orderid) AS orders, sum(item.qty)::BIGINT AS units
FROM i WHERE item.sku IS NOT NULL GROUP BY ALL
"""

_TRIP_MONTH_DIFFERS = ("(year(pickup_datetime) <> TRY_CAST(taxi_trips.year AS INTEGER) OR "
                       "month(pickup_datetime) <> TRY_CAST(taxi_trips.month AS INTEGER))")

TRIP_ROLLUP = """
SELECT year, month, count(*) AS total_rides,
       sum(total_amount::DECIMAL(38, 10))::DOUBLE AS total_amount_earned
FROM taxi_trips GROUP BY year, month
"""

TRIP_MONTHLY_BY_TYPE = """
SELECT year, month, type, count(*) AS total_rides,
       sum(total_amount::DECIMAL(38, 10))::DOUBLE AS total_amount_earned
FROM taxi_trips GROUP BY year, month, type
"""

TRIP_PARTITIONS = "SELECT DISTINCT year, month, type FROM taxi_trips"

TRIP_ROWS_PER_PARTITION = """
SELECT year, month, type, count(*) AS rows FROM taxi_trips GROUP BY ALL
"""

TRIP_PARTITION_TOTALS = """
SELECT year, month, type, count(*) AS rows,
       sum(total_amount::DECIMAL(38, 10))::DOUBLE AS total_amount_earned
FROM taxi_trips GROUP BY ALL
"""

TRIP_DAILY_SUMMARY = """
SELECT pickup_datetime::DATE AS day, type, count(*) AS trips,
       sum(passenger_count)::BIGINT AS passengers,
       sum(trip_distance::DECIMAL(38, 10))::DOUBLE AS distance,
       sum(total_amount::DECIMAL(38, 10))::DOUBLE AS revenue
FROM taxi_trips GROUP BY ALL
"""

TRIP_QUALITY_REPORT = f"""
WITH d AS (
  SELECT year, month, type, sum(c - 1) AS repeats FROM (
    SELECT year, month, type, count(*) AS c FROM taxi_trips
    GROUP BY vendorid, pickup_datetime, dropoff_datetime, ratecode, passenger_count,
             trip_distance, fare_amount, total_amount, payment_type, year, month, type
  ) GROUP BY ALL
)
SELECT taxi_trips.year, taxi_trips.month, taxi_trips.type, count(*) AS rows,
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE total_amount < 0) AS negative_amount,
  count(*) FILTER (WHERE total_amount IS NULL) AS missing_amount,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE {_TRIP_MONTH_DIFFERS}) AS out_of_partition,
  any_value(d.repeats)::BIGINT AS repeats
FROM taxi_trips JOIN d ON taxi_trips.year = d.year AND taxi_trips.month = d.month
  AND taxi_trips.type IS NOT DISTINCT FROM d.type
GROUP BY taxi_trips.year, taxi_trips.month, taxi_trips.type
"""

TRIP_PARTITION_MISMATCH = f"""
SELECT year, month, type, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows
FROM taxi_trips WHERE {_TRIP_MONTH_DIFFERS} GROUP BY ALL
"""

TRIP_DEDUP = "SELECT DISTINCT * FROM taxi_trips"

TRIP_ALL_ROWS = "SELECT * FROM taxi_trips"

TRIP_PAYMENT_MIX = """
SELECT year, month, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM taxi_trips GROUP BY year, month, payment_type
"""

TRIP_HOURLY_PROFILE = """
SELECT type, isodow(pickup_datetime)::INTEGER AS weekday,
       hour(pickup_datetime)::INTEGER AS hour, count(*) AS trips,
       avg(CASE WHEN dropoff_datetime >= pickup_datetime
                THEN epoch_us(dropoff_datetime - pickup_datetime) / 60e6 END) AS avg_minutes,
       avg(total_amount) AS avg_amount
FROM taxi_trips GROUP BY ALL
"""

INGEST_AUDIT = """
WITH d AS (
  SELECT *, CASE WHEN landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 1 ELSE 2 END AS run
  FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
), per_file AS (
  SELECT file_path,
    count(*) FILTER (WHERE
      CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END) AS recs,
    count(*) FILTER (WHERE NOT regexp_matches(body, '^\\s*$') AND NOT
      (CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' ELSE false END)) AS bad
  FROM order_lines GROUP BY file_path
)
SELECT run::INTEGER AS run, count(*) AS files, coalesce(sum(recs), 0)::BIGINT AS records,
       coalesce(sum(bad), 0)::BIGINT AS bad_lines,
       arg_max(d.file_path, (modified_at, d.file_path)) AS newest_file,
       max(modified_at) AS newest_modified_at
FROM d LEFT JOIN per_file USING (file_path) GROUP BY run
"""

INGEST_TRANSFORM = _LINES + """,
t AS (
  SELECT orderid, customer_id, ts,
    CASE WHEN regexp_matches(order_value, '^-?[0-9]+(\\.[0-9]+)?$')
         THEN TRY_CAST(order_value AS DECIMAL(12, 2)) END AS order_value,
    upper(regexp_replace(priority, '^[ \\t]+|[ \\t]+$', '', 'g')) AS priority,
    landed_at, file_path, line_no
  FROM valid
)
SELECT orderid, customer_id, ts, order_value, priority FROM t
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY (ts IS NOT NULL) DESC, ts DESC,
                           landed_at DESC, file_path DESC, line_no DESC) = 1
"""

BASE_ONLY = _BASE_INCOMING + "SELECT * FROM base"

RESTART_DAILY_SUMMARY = _BASE_INCOMING + """,
cur AS (
  SELECT * FROM incoming
  UNION ALL
  SELECT * FROM base WHERE orderid NOT IN (SELECT orderid FROM incoming)
), v AS (
  SELECT *,
    CASE WHEN regexp_matches(order_value, '^-?[0-9]+(\\.[0-9]+)?$')
         THEN order_value::DECIMAL(38, 10) END AS val,
    CASE WHEN regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(substr(ts, 1, 10), '%Y-%m-%d')::DATE END AS day,
    upper(regexp_replace(priority, '^[ \\t]+|[ \\t]+$', '', 'g')) AS npriority
  FROM cur
)
SELECT day, npriority AS priority, count(*) AS orders, sum(val)::DOUBLE AS order_value_sum
FROM v GROUP BY ALL
"""

_BY_ORDERING = _LINES + f""",
arr AS (
  SELECT orderid, customer_id, ts, order_value, priority, NULL::VARCHAR AS channel,
         NULL::BOOLEAN AS gift, NULL::STRUCT(qty BIGINT, sku VARCHAR)[] AS items,
         NULL::VARCHAR AS note, 0 AS src, NULL::TIMESTAMPTZ AS landed_at,
         NULL::VARCHAR AS file_path, NULL::INTEGER AS line_no
  FROM order_snapshot
  UNION ALL
  SELECT {_ORDER_COLS}, 1, landed_at, file_path, line_no FROM valid
), cur AS (
  SELECT * FROM arr
  QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY (ts IS NOT NULL) DESC, ts DESC,
            src DESC, landed_at DESC, file_path DESC, line_no DESC) = 1
)
"""

STREAMING_TABLE = _BY_ORDERING + f"SELECT {_ORDER_COLS} FROM cur"

STREAMING_PRIORITY_COUNTS = _BY_ORDERING + """
SELECT upper(regexp_replace(priority, '^[ \\t]+|[ \\t]+$', '', 'g')) AS priority,
       count(*) AS orders
FROM cur GROUP BY 1
"""

SCHEMA_DRIFT = _LINES + """
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day, k AS field,
  CASE json_type(j, '$."' || k || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
    WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
  count(*) AS records
FROM objs, unnest(json_keys(j)) AS t(k)
GROUP BY ALL
"""

_TRIP_COLS = ("vendorid, pickup_datetime, dropoff_datetime, ratecode, passenger_count, trip_distance, fare_amount, "
              "total_amount, payment_type, year, month, type")

TRIP_SEARCHES = f"""
SELECT 'time' AS search, {_TRIP_COLS} FROM taxi_trips
WHERE pickup_datetime >= TIMESTAMP '2024-02-10' AND pickup_datetime < TIMESTAMP '2024-02-11'
UNION ALL SELECT 'distance', {_TRIP_COLS} FROM taxi_trips WHERE trip_distance >= 20 AND NOT isnan(trip_distance)
"""
