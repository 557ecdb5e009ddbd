WITH lines AS (
    SELECT payload_id, snapshot_id, CAST(i AS INTEGER) AS line_no, string_split(payload, chr(10))[i + 1] AS line
    FROM feed_payloads, range(len(string_split(payload, chr(10)))) r(i)
    WHERE venue = 'B3' AND payload IS NOT NULL
),
marked AS (
    SELECT *,
           CASE WHEN regexp_matches(line, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN 'day'
                WHEN contains(line, '/') OR regexp_full_match(trim(line), '[0-9]+(\.[0-9]+)?') THEN 'odd' END AS marker,
           contains(line, ' vs ') AS is_name
    FROM lines
),
prev AS (
    SELECT *,
           last_value(marker IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY line_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_marker,
           count(marker) OVER (PARTITION BY payload_id ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
    FROM marked
),
blocks AS (
    SELECT *,
           CASE WHEN seen > 0 THEN CAST(sum(CASE WHEN marker = 'day' AND prev_marker = 'odd' THEN 1 ELSE 0 END)
                OVER (PARTITION BY payload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) END AS block,
           CASE WHEN is_name THEN CAST(sum(CASE WHEN is_name THEN 1 ELSE 0 END)
                OVER (PARTITION BY payload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) END AS name_no
    FROM prev
)
SELECT payload_id, line_no, line, marker, block FROM blocks
