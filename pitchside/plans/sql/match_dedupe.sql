SELECT match_id, league, season, match_date, home_team, away_team FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season, match_date, home_team, away_team
                                 ORDER BY ingested_at, match_id) AS rn
    FROM match_history
) WHERE rn = 1
