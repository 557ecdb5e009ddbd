WITH used AS (
    SELECT league, unnest([home_team, away_team]) AS name, 1 AS uses FROM match_history
    UNION ALL
    SELECT league, unnest([home_team, away_team]), 0 FROM fixture_lists
    UNION ALL
    SELECT league, alias, 0 FROM team_aliases
),
names AS (
    SELECT u.league, u.name, CAST(sum(u.uses) AS BIGINT) AS uses,
           (SELECT min(a.team) FROM team_aliases a WHERE a.league = u.league AND a.alias = u.name) AS team,
           lower(strip_accents(regexp_replace(u.name, '\s', '', 'g'))) AS plain
    FROM used u WHERE u.name IS NOT NULL GROUP BY u.league, u.name
),
teams AS (
    SELECT league, plain, coalesce(min(team), arg_min(name, (-uses, name))) AS suggested_team FROM names GROUP BY league, plain
)
SELECT n.league, n.name, t.suggested_team, n.uses
FROM names n JOIN teams t ON t.league = n.league AND t.plain = n.plain
WHERE n.team IS NULL AND n.name <> t.suggested_team
