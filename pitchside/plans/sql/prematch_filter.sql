WITH doc AS (
    SELECT snapshot_id,
           json_transform(payload, '{"events":[{"name":"VARCHAR","in-running-flag":"BOOLEAN"}]}') AS d
    FROM feed_payloads
    WHERE venue = 'MK' AND kind = 'page' AND payload IS NOT NULL AND json_valid(payload)
),
ev AS (
    SELECT snapshot_id, i AS position, d.events[i + 1] AS e
    FROM doc, range(len(d.events)) r(i)
)
SELECT snapshot_id, CAST(position AS INTEGER) AS position, e.name AS event_name
FROM ev
WHERE e."in-running-flag" = false AND contains(e.name, 'vs')
