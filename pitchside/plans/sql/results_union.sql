WITH h AS (
    SELECT file_path, string_split(line, ',') AS header FROM result_lines WHERE line_no = 1
),
d AS (
    SELECT r.line_id, r.file_path, string_split(r.line, ',') AS f, h.header
    FROM result_lines r JOIN h USING (file_path)
    WHERE r.line_no > 1
)
SELECT line_id,
       regexp_extract(file_path, 'landing/results/([^/]+)/([^/]+)/', 1) AS league,
       regexp_extract(file_path, 'landing/results/([^/]+)/([^/]+)/', 2) AS season,
       f[list_position(header, 'Div')] AS div,
       f[list_position(header, 'Date')] AS date_text,
       f[list_position(header, 'HomeTeam')] AS home_raw,
       f[list_position(header, 'AwayTeam')] AS away_raw,
       f[list_position(header, 'FTHG')] AS fthg,
       f[list_position(header, 'FTAG')] AS ftag,
       f[list_position(header, 'FTR')] AS ftr,
       f[list_position(header, 'HS')] AS hs,
       f[list_position(header, 'AS')] AS as_shots,
       f[list_position(header, 'B365H')] AS b365h,
       f[list_position(header, 'BbAv>2.5')] AS over25,
       f[list_position(header, 'BbAv<2.5')] AS under25
FROM d
WHERE len(f) = len(header)
