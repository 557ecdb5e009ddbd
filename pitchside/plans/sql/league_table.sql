WITH h AS (
    SELECT file_path, string_split(line, ',') AS header FROM result_lines WHERE line_no = 1
),
d AS (
    SELECT r.line_id, r.file_path, r.line_no, string_split(r.line, ',') AS f, h.header,
           regexp_extract(r.file_path, 'landing/results/([^/]+)/([^/]+)/', 1) AS league,
           regexp_extract(r.file_path, 'landing/results/([^/]+)/([^/]+)/', 2) AS season
    FROM result_lines r JOIN h USING (file_path)
    WHERE r.line_no > 1
),
v AS (
    SELECT d.*, l.division_code,
           f[list_position(header, 'Div')] AS div,
           f[list_position(header, 'Date')] AS date_text,
           trim(f[list_position(header, 'HomeTeam')]) AS home_raw,
           trim(f[list_position(header, 'AwayTeam')]) AS away_raw,
           CASE WHEN regexp_full_match(trim(f[list_position(header, 'FTHG')]), '[0-9]+')
                THEN CAST(trim(f[list_position(header, 'FTHG')]) AS INTEGER) END AS home_goals,
           CASE WHEN regexp_full_match(trim(f[list_position(header, 'FTAG')]), '[0-9]+')
                THEN CAST(trim(f[list_position(header, 'FTAG')]) AS INTEGER) END AS away_goals
    FROM d LEFT JOIN leagues l USING (league)
),
dated AS (
    SELECT v.*,
           coalesce(
               CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN try_cast(substr(date_text, 7, 4) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) AS DATE) END,
               CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                    THEN try_cast('20' || substr(date_text, 7, 2) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) AS DATE) END
           ) AS match_date
    FROM v
),
checked AS (
    SELECT dated.*,
           CASE WHEN len(f) <> len(header) THEN 'field_count'
                WHEN len(list_filter(f, lambda x: trim(x) = '')) > 0 THEN 'empty_field'
                WHEN division_code IS NULL OR div <> division_code THEN 'division'
                WHEN match_date IS NULL THEN 'date'
                WHEN home_goals IS NULL OR away_goals IS NULL THEN 'goals'
           END AS reason
    FROM dated
),
accepted AS (
    SELECT c.line_id, c.league, c.season, c.match_date,
           coalesce(ah.team, c.home_raw) AS home_team, coalesce(aa.team, c.away_raw) AS away_team,
           c.home_goals, c.away_goals
    FROM checked c
    LEFT JOIN team_aliases ah ON ah.league = c.league AND ah.alias = c.home_raw
    LEFT JOIN team_aliases aa ON aa.league = c.league AND aa.alias = c.away_raw
    WHERE c.reason IS NULL
),
first_line AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league, match_date, home_team, away_team ORDER BY line_id) AS rn
        FROM accepted
    ) WHERE rn = 1
),
stored AS (
    SELECT m.league, m.match_date,
           coalesce(ah.team, trim(m.home_team)) AS home_team, coalesce(aa.team, trim(m.away_team)) AS away_team
    FROM match_history m
    LEFT JOIN team_aliases ah ON ah.league = m.league AND ah.alias = trim(m.home_team)
    LEFT JOIN team_aliases aa ON aa.league = m.league AND aa.alias = trim(m.away_team)
),
ingested AS (
    SELECT league, season, match_date, home_team, away_team, home_goals, away_goals,
           CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS result
    FROM first_line f
    WHERE NOT EXISTS (
        SELECT 1 FROM stored s
        WHERE s.league = f.league AND s.match_date = f.match_date AND s.home_team = f.home_team AND s.away_team = f.away_team
    )
),
named AS (
    SELECT m.match_id, m.ingested_at, m.league, m.season, m.match_date,
           coalesce(ah.team, m.home_team) AS home_team, coalesce(aa.team, m.away_team) AS away_team,
           CAST(trim(m.home_goals) AS INTEGER) AS home_goals, CAST(trim(m.away_goals) AS INTEGER) AS away_goals
    FROM match_history m
    LEFT JOIN team_aliases ah ON ah.league = m.league AND ah.alias = m.home_team
    LEFT JOIN team_aliases aa ON aa.league = m.league AND aa.alias = m.away_team
    WHERE regexp_full_match(trim(m.home_goals), '[0-9]+') AND regexp_full_match(trim(m.away_goals), '[0-9]+')
),
matches AS (
    SELECT league, season, home_team, away_team, home_goals, away_goals FROM (
        SELECT *, row_number() OVER (PARTITION BY league, match_date, home_team, away_team ORDER BY ingested_at, match_id) AS rn
        FROM named
    ) WHERE rn = 1
    UNION ALL
    SELECT league, season, home_team, away_team, home_goals, away_goals FROM ingested
),
team_rows AS (
    SELECT league, season, home_team AS team, home_goals AS gf, away_goals AS ga FROM matches
    UNION ALL
    SELECT league, season, away_team, away_goals, home_goals FROM matches
),
totals AS (
    SELECT league, season, team, count(*) AS played, count(*) FILTER (gf > ga) AS won, count(*) FILTER (gf = ga) AS drawn,
           count(*) FILTER (gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against,
           sum(gf) - sum(ga) AS goal_difference, 3 * count(*) FILTER (gf > ga) + count(*) FILTER (gf = ga) AS points
    FROM team_rows GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY league, season ORDER BY points DESC, goal_difference DESC, goals_for DESC) AS rank
FROM totals
