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
names AS (
    SELECT DISTINCT league, team FROM (
        SELECT league, home_team AS team FROM clean UNION ALL SELECT league, away_team FROM clean
        UNION ALL SELECT league, home_team FROM fixtures UNION ALL SELECT league, away_team FROM fixtures
    ) WHERE team IS NOT NULL
),
ids AS (SELECT league, team, CAST(row_number() OVER (PARTITION BY league ORDER BY team) - 1 AS INTEGER) AS team_id FROM names)
SELECT league, team, team_id FROM ids
