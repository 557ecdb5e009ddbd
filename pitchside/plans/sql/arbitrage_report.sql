WITH listed AS (SELECT q.* FROM odds_quotes q WHERE q.venue IN (SELECT venue FROM commission_rates)),
current_snap AS (
    SELECT venue, arg_max(snapshot_id, (captured_at, snapshot_id)) AS snapshot_id FROM listed GROUP BY venue
),
cur AS (
    SELECT q.*, CASE WHEN regexp_matches(event_name, '(?i) vs? ') THEN
        upper(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 1), '([^ ./\-]+)[ ./\-]*$', 1), 1, 1))
        || lower(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 1), '([^ ./\-]+)[ ./\-]*$', 1), 2))
        || CASE WHEN contains(event_name, '/') THEN ' v(+) ' ELSE ' v ' END
        || upper(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 2), '([^ ./\-]+)[ ./\-]*$', 1), 1, 1))
        || lower(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 2), '([^ ./\-]+)[ ./\-]*$', 1), 2))
    END AS match_key, coalesce(CASE WHEN regexp_full_match(trim(home_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(home_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(home_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(home_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(home_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) END) AS home_net, coalesce(CASE WHEN regexp_full_match(trim(away_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(away_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(away_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(away_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(away_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) END) AS away_net,
           coalesce(CASE WHEN regexp_full_match(trim(home_lay), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(home_lay) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(home_lay) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(home_lay), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(home_lay), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(home_lay), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(home_lay), '/', 2) AS DOUBLE) END) AS home_lay_net, coalesce(CASE WHEN regexp_full_match(trim(away_lay), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(away_lay) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(away_lay) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(away_lay), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(away_lay), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(away_lay), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(away_lay), '/', 2) AS DOUBLE) END) AS away_lay_net,
           trim(home_back) AS home_odds, trim(away_back) AS away_odds, trim(home_lay) AS home_lay_odds, trim(away_lay) AS away_lay_odds
    FROM listed q JOIN current_snap c ON c.venue = q.venue AND c.snapshot_id = q.snapshot_id
    WHERE q.event_name IS NOT NULL
),
book AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT cur.*, r.kind, r.back_win, r.back_lose, r.lay_win, r.lay_lose,
               row_number() OVER (PARTITION BY cur.venue, match_key ORDER BY position, quote_id) AS rn
        FROM cur JOIN commission_rates r ON r.venue = cur.venue
        WHERE match_key IS NOT NULL AND home_net IS NOT NULL AND away_net IS NOT NULL
    ) WHERE rn = 1
),
bb0 AS (
    SELECT h.match_key, h.venue AS home_venue, a.venue AS away_venue, h.home_odds, a.away_odds,
           h.home_net AS p_h, h.back_win AS w_h, h.back_lose AS l_h, a.away_net AS p_a, a.back_win AS w_a, a.back_lose AS l_a,
           (sign(((a.away_net * a.back_win + a.back_lose) / (h.home_net * h.back_win + h.back_lose)) * 100000.0) * floor(abs(((a.away_net * a.back_win + a.back_lose) / (h.home_net * h.back_win + h.back_lose)) * 100000.0) + 0.5) / 100000.0) AS ratio
    FROM book h JOIN book a ON a.match_key = h.match_key
),
bb AS (
    SELECT match_key, home_venue, away_venue, home_odds, away_odds, ratio,
           (sign(((p_h * w_h * ratio - l_a) * 100.0 / (ratio + 1.0)) * 10.0) * floor(abs(((p_h * w_h * ratio - l_a) * 100.0 / (ratio + 1.0)) * 10.0) + 0.5) / 10.0) AS profit
    FROM bb0
),
sides AS (
    SELECT match_key, 'home' AS side, venue, kind, back_win, back_lose, lay_win, lay_lose,
           home_odds AS back_odds, home_net AS p_b, home_lay_odds AS lay_odds, home_lay_net AS p_l FROM book
    UNION ALL
    SELECT match_key, 'away', venue, kind, back_win, back_lose, lay_win, lay_lose,
           away_odds, away_net, away_lay_odds, away_lay_net FROM book
),
bl0 AS (
    SELECT b.match_key, b.side, b.venue AS back_venue, l.venue AS lay_venue, b.back_odds, l.lay_odds,
           (l.lay_win + l.p_l * l.lay_lose) / (b.back_lose + b.p_b * b.back_win) AS r,
           l.lay_win AS lw, b.back_lose AS bl_, l.p_l
    FROM sides b JOIN sides l ON l.match_key = b.match_key AND l.side = b.side
    WHERE l.kind = 'exchange' AND l.p_l IS NOT NULL
),
bl AS (
    SELECT match_key, side,
           CASE WHEN side = 'home' THEN regexp_extract(match_key, '^(.*?) v(\(\+\))? ', 1)
                ELSE regexp_extract(match_key, '^.*? v(\(\+\))? (.*)$', 2) END AS player,
           back_venue, lay_venue, back_odds, lay_odds, (sign((r) * 100000.0) * floor(abs((r) * 100000.0) + 0.5) / 100000.0) AS ratio,
           (sign(((lw - r * bl_) / (r + p_l) * 100.0) * 10.0) * floor(abs(((lw - r * bl_) / (r + p_l) * 100.0) * 10.0) + 0.5) / 10.0) AS profit
    FROM bl0
),
opps AS (
    SELECT DISTINCT * FROM (
        SELECT 'back_back' AS kind, match_key, CAST(NULL AS VARCHAR) AS side, home_venue AS first_venue, away_venue AS second_venue,
               home_odds AS first_odds, away_odds AS second_odds, ratio, profit FROM bb
        UNION ALL
        SELECT 'back_lay', match_key, side, back_venue, lay_venue, back_odds, lay_odds, ratio, profit FROM bl
    ) WHERE profit > 0
)
SELECT kind, match_key, side, first_venue, second_venue, first_odds, second_odds, ratio, profit FROM opps
