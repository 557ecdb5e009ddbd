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
)
SELECT match_id, CAST(home_goals > 0 AND away_goals > 0 AS INTEGER) AS btts, CAST(home_goals > 0 AS INTEGER) AS home_scored,
       CAST(away_goals > 0 AS INTEGER) AS away_scored, CAST(home_goals + away_goals >= 3 AS INTEGER) AS over25
FROM clean
