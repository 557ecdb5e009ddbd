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
long AS (
    SELECT match_id, league, season, match_date, 'H' AS venue, home_team AS team, away_team AS opponent,
           home_goals AS gf, away_goals AS ga, home_corners AS corners, home_shots AS shots, home_on_target AS on_target
    FROM clean
    UNION ALL
    SELECT match_id, league, season, match_date, 'A', away_team, home_team, away_goals, home_goals,
           away_corners, away_shots, away_on_target
    FROM clean
),
pts AS (
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS p,
              CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS o,
              CASE WHEN gf > 0 THEN 1 ELSE 0 END AS sc
    FROM long
),
x AS (
    SELECT *, row_number() OVER t AS idx FROM pts
    WINDOW t AS (PARTITION BY league, team ORDER BY match_date, match_id)
)
SELECT match_id, venue,
    CAST(coalesce(idx - 1 - max(CASE WHEN o = 'W' THEN idx END) OVER (t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), idx - 1) AS INTEGER) AS since_win,
    lag(o, 1) OVER t AS last_result,
    CAST(sum(p) OVER (t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS INTEGER) AS points3,
    CAST(sum(p) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS INTEGER) AS points5,
    avg(gf) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS goals_avg5,
    avg(ga) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS conceded_avg5,
    avg(gf) OVER (v ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS venue_goals_avg5,
    avg(corners) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS corners_avg5,
    avg(shots) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS shots_avg5,
    avg(on_target) OVER (t ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS on_target_avg5
FROM x
WINDOW t AS (PARTITION BY league, team ORDER BY match_date, match_id),
       v AS (PARTITION BY league, team, venue ORDER BY match_date, match_id)
