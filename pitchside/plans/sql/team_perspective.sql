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
)
SELECT match_id, venue, league, season, match_date, team, opponent, gf AS goals_for, ga AS goals_against,
       CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS outcome
FROM long
