SELECT m.match_id, coalesce(ah.team, m.home_team) AS home_team, coalesce(aa.team, m.away_team) AS away_team
FROM match_history m
LEFT JOIN team_aliases ah ON ah.league = m.league AND ah.alias = m.home_team
LEFT JOIN team_aliases aa ON aa.league = m.league AND aa.alias = m.away_team
