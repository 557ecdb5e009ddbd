WITH parsed AS (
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
)
SELECT l.league, CAST(coalesce(c.n, 0) AS BIGINT) AS fixtures, CASE WHEN coalesce(c.n, 0) > 0 THEN 'active' ELSE 'skipped' END AS status
FROM leagues l LEFT JOIN (SELECT league, count(*) AS n FROM fixtures GROUP BY league) c ON c.league = l.league
