WITH nested AS (
    WITH doc AS (
        SELECT snapshot_id,
               json_transform(payload, '{"events":[{"name":"VARCHAR","in-running-flag":"BOOLEAN","markets":[{"runners":[{"prices":[{"side":"VARCHAR","odds":"DOUBLE"}]}]}]}]}') AS d
        FROM feed_payloads
        WHERE venue = 'MK' AND kind = 'page' AND payload IS NOT NULL AND json_valid(payload)
    ),
    ev AS (
        SELECT snapshot_id, i AS position, d.events[i + 1] AS e
        FROM doc, range(len(d.events)) r(i)
    ),
    kept AS (
        SELECT snapshot_id, position, e.name AS event_name,
               e.markets[1].runners[1].prices AS hp, e.markets[1].runners[2].prices AS ap
        FROM ev
        WHERE e."in-running-flag" = false AND contains(e.name, 'vs')
    )
    SELECT snapshot_id, CAST(position AS INTEGER) AS position, event_name,
           coalesce(list_max(list_transform(list_filter(hp, lambda p: p.side = 'back'), lambda p: p.odds)), 1.01) AS home_back,
           coalesce(list_max(list_transform(list_filter(ap, lambda p: p.side = 'back'), lambda p: p.odds)), 1.01) AS away_back,
           coalesce(list_min(list_transform(list_filter(hp, lambda p: coalesce(p.side = 'back', false) = false), lambda p: p.odds)), 1000.0) AS home_lay,
           coalesce(list_min(list_transform(list_filter(ap, lambda p: coalesce(p.side = 'back', false) = false), lambda p: p.odds)), 1000.0) AS away_lay
    FROM kept
),
ladder AS (
    WITH ev_doc AS (
        SELECT snapshot_id, captured_at,
               json_transform(payload, '{"result":[{"event":{"id":"VARCHAR","name":"VARCHAR","openDate":"VARCHAR"}}]}') AS d
        FROM feed_payloads WHERE venue = 'BX' AND kind = 'events' AND payload IS NOT NULL AND json_valid(payload)
    ),
    ev AS (
        SELECT snapshot_id, captured_at, i AS pos, d.result[i + 1].event AS e
        FROM ev_doc, range(len(d.result)) r(i)
    ),
    ev_kept AS (
        SELECT snapshot_id, pos, e.id AS event_id, e.name AS event_name FROM (
            SELECT *, row_number() OVER (PARTITION BY snapshot_id, e.name ORDER BY pos DESC) AS rn
            FROM ev
            WHERE contains(e.name, ' v ') AND try_cast(e.openDate AS TIMESTAMPTZ) > captured_at
        ) WHERE rn = 1
    ),
    mk_doc AS (
        SELECT snapshot_id,
               json_transform(payload, '{"result":[{"marketId":"VARCHAR","marketName":"VARCHAR","event":{"id":"VARCHAR"}}]}') AS d
        FROM feed_payloads WHERE venue = 'BX' AND kind = 'markets' AND payload IS NOT NULL AND json_valid(payload)
    ),
    mk AS (
        SELECT snapshot_id, i AS mpos, d.result[i + 1] AS m
        FROM mk_doc, range(len(d.result)) r(i)
    ),
    mk_kept AS (
        SELECT * FROM (
            SELECT mk.snapshot_id, m.marketId AS market_id, k.event_id, k.event_name, k.pos AS position,
                   row_number() OVER (PARTITION BY mk.snapshot_id, k.event_id ORDER BY mpos DESC) AS rn
            FROM mk JOIN ev_kept k ON k.snapshot_id = mk.snapshot_id AND k.event_id = m.event.id
            WHERE m.marketName = 'Match Odds'
        ) WHERE rn = 1
    ),
    bk_doc AS (
        SELECT snapshot_id,
               json_transform(payload, '{"result":[{"marketId":"VARCHAR","runners":[{"ex":{"availableToBack":[{"price":"DOUBLE"}],"availableToLay":[{"price":"DOUBLE"}]}}]}]}') AS d
        FROM feed_payloads WHERE venue = 'BX' AND kind = 'books' AND payload IS NOT NULL AND json_valid(payload)
    ),
    bk AS (
        SELECT * FROM (
            SELECT snapshot_id, d.result[i + 1].marketId AS market_id, d.result[i + 1].runners AS runners,
                   row_number() OVER (PARTITION BY snapshot_id, d.result[i + 1].marketId ORDER BY i) AS rn
            FROM bk_doc, range(len(d.result)) r(i)
        ) WHERE rn = 1
    )
    SELECT m.snapshot_id, CAST(m.position AS INTEGER) AS position, m.event_name,
           coalesce(b.runners[1].ex.availableToBack[1].price, 1.01) AS home_back,
           coalesce(b.runners[2].ex.availableToBack[1].price, 1.01) AS away_back,
           coalesce(b.runners[1].ex.availableToLay[1].price, 1000.0) AS home_lay,
           coalesce(b.runners[2].ex.availableToLay[1].price, 1000.0) AS away_lay
    FROM mk_kept m JOIN bk b ON b.snapshot_id = m.snapshot_id AND b.market_id = m.market_id
),
coupon AS (
    WITH pages AS (
        SELECT snapshot_id,
               regexp_extract_all(payload, '(?s)<b[^>]*class="cell-text__line"[^>]*>(.*?)</b>', 1) AS names,
               list_transform(regexp_extract_all(payload, '(?s)<span[^>]*class="js-oc-price js-not-in-slip"[^>]*>(.*?)</span>', 1),
                              lambda p: regexp_replace(p, '[ \n]', '', 'g')) AS prices
        FROM feed_payloads
        WHERE venue = 'SY' AND payload IS NOT NULL
    )
    SELECT snapshot_id, CAST(i AS INTEGER) AS position, names[i + 1] AS event_name,
           prices[2 * i + 1] AS home_back, prices[2 * i + 2] AS away_back
    FROM pages, range(len(names)) r(i)
    WHERE len(prices) = 2 * len(names)
),
grid AS (
    WITH lines AS (
        SELECT payload_id, snapshot_id, CAST(i AS INTEGER) AS line_no, string_split(payload, chr(10))[i + 1] AS line
        FROM feed_payloads, range(len(string_split(payload, chr(10)))) r(i)
        WHERE venue = 'B3' AND payload IS NOT NULL
    ),
    marked AS (
        SELECT *,
               CASE WHEN regexp_matches(line, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN 'day'
                    WHEN contains(line, '/') AND regexp_full_match(trim(replace(line, '/', '')), '[0-9]+(\.[0-9]+)?') THEN 'odd' END AS marker,
               contains(line, ' vs ') AS is_name
        FROM lines
    ),
    prev AS (
        SELECT *,
               last_value(marker IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY line_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_marker,
               count(marker) OVER (PARTITION BY payload_id ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
        FROM marked
    ),
    blocks AS (
        SELECT *,
               CASE WHEN seen > 0 THEN CAST(sum(CASE WHEN marker = 'day' AND prev_marker = 'odd' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY payload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) END AS block,
               CASE WHEN is_name THEN CAST(sum(CASE WHEN is_name THEN 1 ELSE 0 END)
                    OVER (PARTITION BY payload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) END AS name_no
        FROM prev
    ),
    names AS (
        SELECT payload_id, snapshot_id, block, line AS event_name, name_no,
               row_number() OVER (PARTITION BY payload_id, block ORDER BY line_no) - 1 AS k
        FROM blocks WHERE is_name AND block IS NOT NULL
    ),
    odds AS (
        SELECT payload_id, block, line,
               row_number() OVER (PARTITION BY payload_id, block ORDER BY line_no) - 1 AS j
        FROM blocks WHERE marker = 'odd' AND block IS NOT NULL
    ),
    counts AS (
        SELECT payload_id, block, count(*) FILTER (WHERE is_name) AS n_names, count(*) FILTER (WHERE marker = 'odd') AS n_odds
        FROM blocks WHERE block IS NOT NULL GROUP BY payload_id, block
    )
    SELECT n.snapshot_id, n.block, n.name_no AS position, n.event_name, h.line AS home_back, a.line AS away_back
    FROM names n
    JOIN counts c ON c.payload_id = n.payload_id AND c.block = n.block AND c.n_odds = 2 * c.n_names
    JOIN odds h ON h.payload_id = n.payload_id AND h.block = n.block AND h.j = n.k
    JOIN odds a ON a.payload_id = n.payload_id AND a.block = n.block AND a.j = c.n_names + n.k
),
grid_counts AS (
    WITH lines AS (
        SELECT payload_id, snapshot_id, CAST(i AS INTEGER) AS line_no, string_split(payload, chr(10))[i + 1] AS line
        FROM feed_payloads, range(len(string_split(payload, chr(10)))) r(i)
        WHERE venue = 'B3' AND payload IS NOT NULL
    ),
    marked AS (
        SELECT *,
               CASE WHEN regexp_matches(line, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN 'day'
                    WHEN contains(line, '/') AND regexp_full_match(trim(replace(line, '/', '')), '[0-9]+(\.[0-9]+)?') THEN 'odd' END AS marker,
               contains(line, ' vs ') AS is_name
        FROM lines
    ),
    prev AS (
        SELECT *,
               last_value(marker IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY line_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_marker,
               count(marker) OVER (PARTITION BY payload_id ORDER BY line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
        FROM marked
    ),
    blocks AS (
        SELECT *,
               CASE WHEN seen > 0 THEN CAST(sum(CASE WHEN marker = 'day' AND prev_marker = 'odd' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY payload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) END AS block,
               CASE WHEN is_name THEN CAST(sum(CASE WHEN is_name THEN 1 ELSE 0 END)
                    OVER (PARTITION BY payload_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) END AS name_no
        FROM prev
    )
    SELECT payload_id, block, count(*) FILTER (WHERE is_name) AS names, count(*) FILTER (WHERE marker = 'odd') AS odds
    FROM blocks GROUP BY payload_id, block
),
usable_grids AS (
    SELECT payload_id,
           bool_or(block IS NOT NULL AND odds = 2 * names) OR (bool_or(block IS NOT NULL) AND sum(names) = 0) AS usable
    FROM grid_counts GROUP BY payload_id
),
polls AS (
    SELECT p.venue, p.snapshot_id, max(p.captured_at) AS captured_at, max(p.received_at) AS received_at
    FROM feed_payloads p LEFT JOIN usable_grids g ON g.payload_id = p.payload_id
    GROUP BY p.venue, p.snapshot_id
    HAVING bool_and(p.payload IS NOT NULL) AND CASE p.venue
        WHEN 'MK' THEN bool_and(CASE WHEN json_valid(p.payload) THEN coalesce(json_type(p.payload, '$.events') = 'ARRAY', false) ELSE false END)
        WHEN 'BX' THEN count(DISTINCT p.kind) = 3
            AND bool_and(CASE WHEN json_valid(p.payload) THEN coalesce(json_type(p.payload, '$.result') = 'ARRAY', false) ELSE false END)
        WHEN 'SY' THEN bool_and(
            len(regexp_extract_all(p.payload, '(?s)<span[^>]*class="js-oc-price js-not-in-slip"[^>]*>(.*?)</span>', 1))
            = 2 * len(regexp_extract_all(p.payload, '(?s)<b[^>]*class="cell-text__line"[^>]*>(.*?)</b>', 1)))
        WHEN 'B3' THEN bool_and(g.usable) END
),
events AS (
    SELECT 'MK' AS venue, snapshot_id, position, event_name, CAST(home_back AS VARCHAR) AS home_back,
           CAST(away_back AS VARCHAR) AS away_back, CAST(home_lay AS VARCHAR) AS home_lay, CAST(away_lay AS VARCHAR) AS away_lay
    FROM nested
    UNION ALL
    SELECT 'BX', snapshot_id, position, event_name, CAST(home_back AS VARCHAR), CAST(away_back AS VARCHAR),
           CAST(home_lay AS VARCHAR), CAST(away_lay AS VARCHAR)
    FROM ladder
    UNION ALL
    SELECT 'SY', snapshot_id, position, event_name, home_back, away_back, NULL, NULL FROM coupon
    UNION ALL
    SELECT 'B3', snapshot_id, position, event_name, home_back, away_back, NULL, NULL FROM grid
),
odds_quotes AS (
    SELECT row_number() OVER () AS quote_id, p.*, coalesce(e.position, 0) AS position, e.event_name, e.home_back,
           e.away_back, e.home_lay, e.away_lay
    FROM polls p LEFT JOIN events e ON e.venue = p.venue AND e.snapshot_id = p.snapshot_id
)
SELECT kind, match_key, side, first_venue, second_venue, ratio, profit
FROM (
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
)
