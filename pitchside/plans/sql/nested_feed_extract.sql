WITH doc AS (
    SELECT snapshot_id,
           json_transform(payload, '{"events":[{"name":"VARCHAR","in-running-flag":"BOOLEAN","markets":[{"runners":[{"prices":[{"side":"VARCHAR","odds":"DOUBLE"}]}]}]}]}') AS d
    FROM feed_payloads
    WHERE venue = 'MK' AND kind = 'page' AND payload IS NOT NULL AND json_valid(payload)
),
ev AS (
    SELECT snapshot_id, i AS position, d.events[i + 1] AS e
    FROM doc, range(len(d.events)) r(i)
),
kept AS (
    SELECT snapshot_id, position, e.name AS event_name,
           e.markets[1].runners[1].prices AS hp, e.markets[1].runners[2].prices AS ap
    FROM ev
    WHERE e."in-running-flag" = false AND contains(e.name, 'vs')
)
SELECT snapshot_id, CAST(position AS INTEGER) AS position, event_name,
       coalesce(list_max(list_transform(list_filter(hp, lambda p: p.side = 'back'), lambda p: p.odds)), 1.01) AS home_back,
       coalesce(list_max(list_transform(list_filter(ap, lambda p: p.side = 'back'), lambda p: p.odds)), 1.01) AS away_back,
       coalesce(list_min(list_transform(list_filter(hp, lambda p: coalesce(p.side = 'back', false) = false), lambda p: p.odds)), 1000.0) AS home_lay,
       coalesce(list_min(list_transform(list_filter(ap, lambda p: coalesce(p.side = 'back', false) = false), lambda p: p.odds)), 1000.0) AS away_lay
FROM kept
