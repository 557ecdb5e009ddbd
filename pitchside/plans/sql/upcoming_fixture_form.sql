WITH typed AS (
    SELECT match_id, league, season, match_date, kickoff, home_team, away_team, ingested_at,
           home_shots, away_shots, home_on_target, away_on_target, home_corners, away_corners,
           CASE WHEN regexp_full_match(trim(home_goals), '[0-9]+') THEN CAST(trim(home_goals) AS INTEGER) END AS home_goals,
           CASE WHEN regexp_full_match(trim(away_goals), '[0-9]+') THEN CAST(trim(away_goals) AS INTEGER) END AS away_goals
    FROM match_history
),
clean AS (
    SELECT * EXCLUDE (rn),
           CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS result
    FROM (
        SELECT *, row_number() OVER (PARTITION BY league, match_date, home_team, away_team
                                     ORDER BY ingested_at, match_id) AS rn
        FROM typed WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
    ) WHERE rn = 1
),
parsed AS (
    SELECT league,
           coalesce(
               CASE WHEN regexp_full_match(fixture_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN CAST(try_strptime(fixture_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
               CASE WHEN regexp_full_match(fixture_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                    THEN CAST(try_strptime(fixture_date, '%d.%m.%Y') AS DATE) END) AS match_date,
           kickoff, trim(home_team) AS home_raw, trim(away_team) AS away_raw
    FROM fixture_lists
    WHERE home_team IS NOT NULL AND kickoff IS NOT NULL
),
fixtures AS (
    SELECT DISTINCT p.league, p.match_date, p.kickoff,
           coalesce(ah.team, p.home_raw) AS home_team, coalesce(aa.team, p.away_raw) AS away_team
    FROM parsed p
    LEFT JOIN team_aliases ah ON ah.league = p.league AND ah.alias = p.home_raw
    LEFT JOIN team_aliases aa ON aa.league = p.league AND aa.alias = p.away_raw
    WHERE p.match_date >= DATE '2019-07-17' AND p.match_date < DATE '2019-07-17' + INTERVAL 15 DAY
),
fixtures_s AS (
    SELECT *, lpad(CAST((CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END) % 100 AS VARCHAR), 2, '0')
              || lpad(CAST((CASE WHEN month(match_date) >= 7 THEN year(match_date) + 1 ELSE year(match_date) END) % 100 AS VARCHAR), 2, '0') AS season
    FROM fixtures
),
timeline AS (
SELECT match_id, league, season, match_date, kickoff, home_team, away_team, home_goals, away_goals, result, 1 AS played FROM clean
UNION ALL
SELECT NULL, league, season, match_date, kickoff, home_team, away_team, 0, 0, 'D', 0 FROM fixtures_s
),
long AS (
    SELECT match_id, league, match_date, kickoff, home_team, away_team, played, 'H' AS venue, home_team AS team,
           home_goals AS gf, away_goals AS ga FROM timeline
    UNION ALL
    SELECT match_id, league, match_date, kickoff, home_team, away_team, played, 'A', away_team,
           away_goals, home_goals FROM timeline
),
pts AS (
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS p,
              CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS o
    FROM long
),
w AS (
    SELECT *,
        concat_ws('', lag(o, 1) OVER t, lag(o, 2) OVER t, lag(o, 3) OVER t, lag(o, 4) OVER t, lag(o, 5) OVER t) AS form,
        coalesce(lag(p, 1) OVER t + lag(p, 2) OVER t + lag(p, 3) OVER t + lag(p, 4) OVER t + lag(p, 5) OVER t, 0) AS points5
    FROM pts
    WINDOW t AS (PARTITION BY league, team
                 ORDER BY 1 - played, match_date, match_id NULLS FIRST, kickoff NULLS FIRST, home_team, away_team)
)
SELECT h.league, h.match_date, h.kickoff, h.home_team, h.away_team, h.form AS home_form, a.form AS away_form,
       CAST(h.points5 AS INTEGER) AS home_points5, CAST(a.points5 AS INTEGER) AS away_points5
FROM w h JOIN w a
  ON h.played = 0 AND a.played = 0 AND h.venue = 'H' AND a.venue = 'A'
 AND h.league = a.league AND h.match_date = a.match_date AND h.kickoff = a.kickoff
 AND h.home_team = a.home_team AND h.away_team = a.away_team
