WITH polls AS (
    SELECT venue, snapshot_id, taken_at, row_number() OVER w AS poll, lead(taken_at) OVER w AS next_at
    FROM (SELECT venue, snapshot_id, max(captured_at) AS taken_at FROM odds_quotes GROUP BY venue, snapshot_id)
    WINDOW w AS (PARTITION BY venue ORDER BY taken_at, snapshot_id)
),
named AS (
    SELECT *, regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 1) AS home, regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 2) AS away
    FROM odds_quotes WHERE regexp_matches(event_name, '(?i) vs? ')
),
keyed AS (
    SELECT *, regexp_extract(home, '([^ ./\-]+)[ ./\-]*$', 1) AS h, regexp_extract(away, '([^ ./\-]+)[ ./\-]*$', 1) AS a FROM named
),
listed AS (
    SELECT venue, snapshot_id,
           upper(substr(h, 1, 1)) || lower(substr(h, 2)) || CASE WHEN contains(event_name, '/') THEN ' v(+) ' ELSE ' v ' END
               || upper(substr(a, 1, 1)) || lower(substr(a, 2)) AS match_key,
           position, quote_id, trim(home_back) AS home_back, trim(away_back) AS away_back, trim(home_lay) AS home_lay, trim(away_lay) AS away_lay
    FROM keyed
),
one AS (
    SELECT l.*, p.poll, p.taken_at, p.next_at FROM listed l JOIN polls p USING (venue, snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY l.venue, l.snapshot_id, l.match_key ORDER BY l.position, l.quote_id) = 1
),
marked AS (
    SELECT *, poll - row_number() OVER (PARTITION BY venue, match_key, home_back, away_back, home_lay, away_lay ORDER BY poll) AS island FROM one
)
SELECT venue, match_key, arg_min(snapshot_id, poll) AS first_snapshot, min(taken_at) AS valid_from, struct_extract(max({'p': poll, 'n': next_at}), 'n') AS valid_to,
       count(*) AS snapshots, home_back, away_back, home_lay, away_lay
FROM marked GROUP BY venue, match_key, home_back, away_back, home_lay, away_lay, island
