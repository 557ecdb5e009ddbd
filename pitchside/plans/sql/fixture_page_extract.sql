WITH el AS (
    SELECT page_id, league, season_start,
           list_transform(regexp_extract_all(html, '(?s)<div class="event__time">(.*?)</div>', 1),
                          lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '&amp;', '&')) AS times,
           list_transform(regexp_extract_all(html, '(?s)<div class="event__participant event__participant--home">(.*?)</div>', 1),
                          lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '&amp;', '&')) AS homes,
           list_transform(regexp_extract_all(html, '(?s)<div class="event__participant event__participant--away">(.*?)</div>', 1),
                          lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '&amp;', '&')) AS aways
    FROM fixture_pages
),
ev AS (
    SELECT page_id, league, season_start, CAST(i AS INTEGER) AS event_no,
           times[i + 1] AS t, homes[i + 1] AS h, aways[i + 1] AS a
    FROM el, range(len(times)) r(i)
    WHERE len(times) = len(homes) AND len(homes) = len(aways)
),
parsed AS (
    SELECT *,
           regexp_full_match(t, '[0-9]{2}\.[0-9]{2}\. [0-9]{2}:[0-9]{2}') AS ok
    FROM ev
),
aliases AS (SELECT DISTINCT league, alias, team FROM team_aliases)
SELECT p.page_id, p.event_no, p.league,
       CASE WHEN ok THEN try_cast(
           lpad(CAST(CASE WHEN CAST(substr(t, 4, 2) AS INTEGER) >= 7 THEN season_start ELSE season_start + 1 END AS VARCHAR), 4, '0')
           || '-' || substr(t, 4, 2) || '-' || substr(t, 1, 2) AS DATE) END AS match_date,
       CASE WHEN ok THEN substr(t, 8, 5) END AS kickoff,
       coalesce(ah.team, p.h) AS home_team, coalesce(aa.team, p.a) AS away_team
FROM parsed p
LEFT JOIN aliases ah ON ah.league = p.league AND ah.alias = p.h
LEFT JOIN aliases aa ON aa.league = p.league AND aa.alias = p.a
