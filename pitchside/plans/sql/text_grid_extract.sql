WITH lines AS (
    SELECT payload_id, snapshot_id, CAST(i AS INTEGER) AS line_no, string_split(payload, chr(10))[i + 1] AS line
    FROM feed_payloads, range(len(string_split(payload, chr(10)))) r(i)
    WHERE venue = 'B3' AND payload IS NOT NULL
),
marked AS (
    SELECT *,
           CASE WHEN regexp_matches(line, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN 'day'
                WHEN contains(line, '/') AND regexp_full_match(trim(replace(line, '/', '')), '[0-9]+(\.[0-9]+)?') THEN 'odd' END AS marker,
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
),
names AS (
    SELECT payload_id, snapshot_id, block, line AS event_name, name_no,
           row_number() OVER (PARTITION BY payload_id, block ORDER BY line_no) - 1 AS k
    FROM blocks WHERE is_name AND block IS NOT NULL
),
odds AS (
    SELECT payload_id, block, line,
           row_number() OVER (PARTITION BY payload_id, block ORDER BY line_no) - 1 AS j
    FROM blocks WHERE marker = 'odd' AND block IS NOT NULL
),
counts AS (
    SELECT payload_id, block, count(*) FILTER (WHERE is_name) AS n_names, count(*) FILTER (WHERE marker = 'odd') AS n_odds
    FROM blocks WHERE block IS NOT NULL GROUP BY payload_id, block
)
SELECT n.snapshot_id, n.block, n.name_no AS position, n.event_name, h.line AS home_back, a.line AS away_back
FROM names n
JOIN counts c ON c.payload_id = n.payload_id AND c.block = n.block AND c.n_odds = 2 * c.n_names
JOIN odds h ON h.payload_id = n.payload_id AND h.block = n.block AND h.j = n.k
JOIN odds a ON a.payload_id = n.payload_id AND a.block = n.block AND a.j = c.n_names + n.k
