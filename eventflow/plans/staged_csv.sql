-- Staged CSV files as typed event rows, bound by header name (DuckDB).
WITH clean AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM csv_lines
),
headers AS (
    SELECT file_name,
           any_value(list_transform(
               regexp_extract_all(',' || regexp_replace(line, '^' || chr(65279), ''),
                                  ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
               lambda x: CASE WHEN x = '' THEN NULL
                         WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"')
                         ELSE x END)) AS header
    FROM clean WHERE line_no = 1 GROUP BY file_name
),
fields AS (
    SELECT c.file_name, c.line_no, h.header,
           regexp_extract_all(',' || c.line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS f
    FROM clean c LEFT JOIN headers h USING (file_name)
    WHERE c.line_no > 1 AND c.line <> ''
),
raw AS (
    SELECT file_name, line_no,
           f[coalesce(list_position(header, 'event_id'), 0)] AS event_id,
           f[coalesce(list_position(header, 'name'), 0)] AS name,
           f[coalesce(list_position(header, 'event_name'), 0)] AS event_name,
           f[coalesce(list_position(header, 'category'), 0)] AS category,
           f[coalesce(list_position(header, 'item_id'), 0)] AS item_id,
           f[coalesce(list_position(header, 'item_quantity'), 0)] AS item_quantity,
           f[coalesce(list_position(header, 'event_time'), 0)] AS event_time
    FROM fields
)
SELECT file_name, line_no,
       CASE WHEN event_id = '' THEN NULL WHEN event_id LIKE '"%"' AND length(event_id) >= 2 THEN replace(event_id[2:-2], '""', '"') ELSE event_id END AS event_id,
       CASE WHEN name = '' THEN NULL WHEN name LIKE '"%"' AND length(name) >= 2 THEN replace(name[2:-2], '""', '"') ELSE name END AS name,
       CASE WHEN event_name = '' THEN NULL WHEN event_name LIKE '"%"' AND length(event_name) >= 2 THEN replace(event_name[2:-2], '""', '"') ELSE event_name END AS event_name,
       CASE WHEN category = '' THEN NULL WHEN category LIKE '"%"' AND length(category) >= 2 THEN replace(category[2:-2], '""', '"') ELSE category END AS category,
       CASE WHEN item_id = '' THEN NULL WHEN item_id LIKE '"%"' AND length(item_id) >= 2 THEN replace(item_id[2:-2], '""', '"') ELSE item_id END AS item_id,
       CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS item_quantity,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?')
            THEN TRY_CAST(t AS TIMESTAMP) END AS event_time
FROM (
    SELECT *,
           CASE WHEN item_quantity = '' THEN NULL WHEN item_quantity LIKE '"%"' AND length(item_quantity) >= 2 THEN replace(item_quantity[2:-2], '""', '"') ELSE item_quantity END AS q,
           CASE WHEN event_time = '' THEN NULL WHEN event_time LIKE '"%"' AND length(event_time) >= 2 THEN replace(event_time[2:-2], '""', '"') ELSE event_time END AS t
    FROM raw
)
