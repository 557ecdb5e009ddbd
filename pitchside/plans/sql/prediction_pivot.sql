WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league, match_date, kickoff, home_team, away_team, market
                                 ORDER BY written_at DESC, write_id DESC) AS rn
    FROM prediction_writes
),
latest AS (SELECT * FROM ranked WHERE rn = 1),
keys AS (SELECT DISTINCT league, match_date, kickoff, home_team, away_team FROM prediction_writes)
SELECT k.league, k.match_date, k.kickoff, k.home_team, k.away_team,
       w.label AS wdw, d.label AS dc, o.label AS ou25, w.h_prob, w.d_prob, w.a_prob
FROM keys k
LEFT JOIN latest w ON w.market = 'wdw' AND w.league = k.league AND w.match_date = k.match_date AND w.kickoff = k.kickoff
                   AND w.home_team = k.home_team AND w.away_team = k.away_team
LEFT JOIN latest d ON d.market = 'dc' AND d.league = k.league AND d.match_date = k.match_date AND d.kickoff = k.kickoff
                   AND d.home_team = k.home_team AND d.away_team = k.away_team
LEFT JOIN latest o ON o.market = 'ou25' AND o.league = k.league AND o.match_date = k.match_date AND o.kickoff = k.kickoff
                   AND o.home_team = k.home_team AND o.away_team = k.away_team
