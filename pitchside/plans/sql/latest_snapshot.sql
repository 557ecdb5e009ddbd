WITH current_snap AS (
    SELECT venue, arg_max(snapshot_id, (captured_at, snapshot_id)) AS snapshot_id FROM odds_quotes GROUP BY venue
)
SELECT q.quote_id, q.venue, q.snapshot_id
FROM odds_quotes q JOIN current_snap c ON c.venue = q.venue AND c.snapshot_id = q.snapshot_id
WHERE q.event_name IS NOT NULL
