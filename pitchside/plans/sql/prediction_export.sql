WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league, match_date, kickoff, home_team, away_team, market
                                 ORDER BY written_at DESC, write_id DESC) AS rn
    FROM prediction_writes
)
SELECT market,
       CAST(row_number() OVER (PARTITION BY market ORDER BY match_date, kickoff, league, home_team, away_team) AS INTEGER) AS rank,
       match_date, kickoff, home_team, away_team, label, league
FROM ranked WHERE rn = 1
