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
long AS (
    SELECT match_id, league, season, match_date, 'H' AS venue, home_team AS team, away_team AS opponent,
           home_goals AS gf, away_goals AS ga, home_corners AS corners, home_shots AS shots, home_on_target AS on_target
    FROM clean
    UNION ALL
    SELECT match_id, league, season, match_date, 'A', away_team, home_team, away_goals, home_goals,
           away_corners, away_shots, away_on_target
    FROM clean
),
pts AS (
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS p,
              CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS o,
              CASE WHEN gf > 0 THEN 1 ELSE 0 END AS sc
    FROM long
),
w AS (
    SELECT *,
        lag(o, 1) OVER t AS o1, lag(o, 2) OVER t AS o2, lag(o, 3) OVER t AS o3, lag(o, 4) OVER t AS o4, lag(o, 5) OVER t AS o5,
        lag(p, 1) OVER t AS p1, lag(p, 2) OVER t AS p2, lag(p, 3) OVER t AS p3, lag(p, 4) OVER t AS p4, lag(p, 5) OVER t AS p5,
        lag(p, 1) OVER v AS lm_1, lag(p, 2) OVER v AS lm_2, lag(p, 3) OVER v AS lm_3, lag(p, 4) OVER v AS lm_4, lag(p, 5) OVER v AS lm_5,
        lag(gf, 1) OVER v AS ag_1, lag(gf, 2) OVER v AS ag_2, lag(gf, 3) OVER v AS ag_3, lag(gf, 4) OVER v AS ag_4, lag(gf, 5) OVER v AS ag_5,
        lag(sc, 1) OVER v AS sc_1, lag(sc, 2) OVER v AS sc_2, lag(sc, 3) OVER v AS sc_3, lag(sc, 4) OVER v AS sc_4, lag(sc, 5) OVER v AS sc_5,
        row_number() OVER v - 1 AS venue_before
    FROM pts
    WINDOW t AS (PARTITION BY league, team ORDER BY match_date, match_id),
           v AS (PARTITION BY league, team, venue ORDER BY match_date, match_id)
),
f AS (
    SELECT *, concat_ws('', o1, o2, o3, o4, o5) AS form,
        coalesce(p1, 0) AS t1, coalesce(p1 + p2, 0) AS t2, coalesce(p1 + p2 + p3, 0) AS t3,
        coalesce(p1 + p2 + p3 + p4, 0) AS t4, coalesce(p1 + p2 + p3 + p4 + p5, 0) AS t5
    FROM w
),
s AS (
    SELECT *,
        sum(t1) OVER sv AS season_point,
        sum(coalesce(lm_1, 0)) OVER sv AS season_cum
    FROM f
    WINDOW sv AS (PARTITION BY league, team, venue, season ORDER BY match_date, match_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
    SELECT h.match_id, h.league, h.season, h.match_date, h.team AS home_team, a.team AS away_team,
           h.form AS home_form, a.form AS away_form, h.o1 AS home_prev, a.o1 AS away_prev,
           h.t1 AS ht1, h.t2 AS ht2, h.t3 AS ht3, h.t4 AS ht4, h.t5 AS ht5,
           a.t1 AS at1, a.t2 AS at2, a.t3 AS at3, a.t4 AS at4, a.t5 AS at5,
           h.season_point AS hpoint, a.season_point AS apoint, h.season_cum AS hcum, a.season_cum AS acum,
           h.venue_before AS hvb, a.venue_before AS avb,
           h.lm_1 AS hlm_1, a.lm_1 AS alm_1, h.ag_1 AS hag_1, a.ag_1 AS aag_1, h.sc_1 AS hsc_1, a.sc_1 AS asc_1,
           h.lm_2 AS hlm_2, a.lm_2 AS alm_2, h.ag_2 AS hag_2, a.ag_2 AS aag_2, h.sc_2 AS hsc_2, a.sc_2 AS asc_2,
           h.lm_3 AS hlm_3, a.lm_3 AS alm_3, h.ag_3 AS hag_3, a.ag_3 AS aag_3, h.sc_3 AS hsc_3, a.sc_3 AS asc_3,
           h.lm_4 AS hlm_4, a.lm_4 AS alm_4, h.ag_4 AS hag_4, a.ag_4 AS aag_4, h.sc_4 AS hsc_4, a.sc_4 AS asc_4,
           h.lm_5 AS hlm_5, a.lm_5 AS alm_5, h.ag_5 AS hag_5, a.ag_5 AS aag_5, h.sc_5 AS hsc_5, a.sc_5 AS asc_5
    FROM s h JOIN s a ON h.match_id = a.match_id AND h.venue = 'H' AND a.venue = 'A'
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
ids AS (SELECT league, team, CAST(row_number() OVER (PARTITION BY league ORDER BY team) - 1 AS INTEGER) AS team_id FROM names),
enc AS (
    SELECT m.match_id, h.team_id AS home_id, a.team_id AS away_id,
        CASE m.home_prev WHEN 'L' THEN 0 WHEN 'D' THEN 1 WHEN 'W' THEN 3 END AS home_last,
        CASE m.away_prev WHEN 'L' THEN 0 WHEN 'D' THEN 1 WHEN 'W' THEN 3 END AS away_last,
        CAST((CASE WHEN regexp_full_match(m.home_form, '[DLW]{1,5}') THEN
    -1 + (CASE WHEN length(m.home_form) > 0 THEN (CASE substr(m.home_form, 1, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 121 + 1 ELSE 0 END) + (CASE WHEN length(m.home_form) > 1 THEN (CASE substr(m.home_form, 2, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 40 + 1 ELSE 0 END) + (CASE WHEN length(m.home_form) > 2 THEN (CASE substr(m.home_form, 3, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 13 + 1 ELSE 0 END) + (CASE WHEN length(m.home_form) > 3 THEN (CASE substr(m.home_form, 4, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 4 + 1 ELSE 0 END) + (CASE WHEN length(m.home_form) > 4 THEN (CASE substr(m.home_form, 5, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 1 + 1 ELSE 0 END) END) AS INTEGER) AS home_code,
        CAST((CASE WHEN regexp_full_match(m.away_form, '[DLW]{1,5}') THEN
    -1 + (CASE WHEN length(m.away_form) > 0 THEN (CASE substr(m.away_form, 1, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 121 + 1 ELSE 0 END) + (CASE WHEN length(m.away_form) > 1 THEN (CASE substr(m.away_form, 2, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 40 + 1 ELSE 0 END) + (CASE WHEN length(m.away_form) > 2 THEN (CASE substr(m.away_form, 3, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 13 + 1 ELSE 0 END) + (CASE WHEN length(m.away_form) > 3 THEN (CASE substr(m.away_form, 4, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 4 + 1 ELSE 0 END) + (CASE WHEN length(m.away_form) > 4 THEN (CASE substr(m.away_form, 5, 1) WHEN 'D' THEN 0 WHEN 'L' THEN 1 ELSE 2 END) * 1 + 1 ELSE 0 END) END) AS INTEGER) AS away_code
    FROM m LEFT JOIN ids h ON h.league = m.league AND h.team = m.home_team
           LEFT JOIN ids a ON a.league = m.league AND a.team = m.away_team
)
SELECT * FROM enc WHERE home_id IS NOT NULL AND away_id IS NOT NULL AND home_last IS NOT NULL AND away_last IS NOT NULL
    AND home_code IS NOT NULL AND away_code IS NOT NULL
