WITH h AS (
    SELECT file_path, string_split(line, ',') AS header FROM result_lines WHERE line_no = 1
),
d AS (
    SELECT r.line_id, r.file_path, r.line_no, string_split(r.line, ',') AS f, h.header,
           regexp_extract(r.file_path, 'landing/results/([^/]+)/([^/]+)/', 1) AS league,
           regexp_extract(r.file_path, 'landing/results/([^/]+)/([^/]+)/', 2) AS season
    FROM result_lines r JOIN h USING (file_path)
    WHERE r.line_no > 1
),
v AS (
    SELECT d.*, l.division_code,
           f[list_position(header, 'Div')] AS div,
           f[list_position(header, 'Date')] AS date_text,
           trim(f[list_position(header, 'HomeTeam')]) AS home_raw,
           trim(f[list_position(header, 'AwayTeam')]) AS away_raw,
           CASE WHEN regexp_full_match(trim(f[list_position(header, 'FTHG')]), '[0-9]+')
                THEN CAST(trim(f[list_position(header, 'FTHG')]) AS INTEGER) END AS home_goals,
           CASE WHEN regexp_full_match(trim(f[list_position(header, 'FTAG')]), '[0-9]+')
                THEN CAST(trim(f[list_position(header, 'FTAG')]) AS INTEGER) END AS away_goals
    FROM d LEFT JOIN leagues l USING (league)
),
dated AS (
    SELECT v.*,
           coalesce(
               CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN try_cast(substr(date_text, 7, 4) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) AS DATE) END,
               CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                    THEN try_cast('20' || substr(date_text, 7, 2) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) AS DATE) END
           ) AS match_date
    FROM v
),
checked AS (
    SELECT dated.*,
           CASE WHEN len(f) <> len(header) THEN 'field_count'
                WHEN len(list_filter(f, lambda x: trim(x) = '')) > 0 THEN 'empty_field'
                WHEN division_code IS NULL OR div <> division_code THEN 'division'
                WHEN match_date IS NULL THEN 'date'
                WHEN home_goals IS NULL OR away_goals IS NULL THEN 'goals'
           END AS reason
    FROM dated
)
SELECT line_id, file_path, line_no, reason FROM checked WHERE reason IS NOT NULL
