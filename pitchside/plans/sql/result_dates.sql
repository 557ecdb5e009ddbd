WITH h AS (
    SELECT file_path, string_split(line, ',') AS header FROM result_lines WHERE line_no = 1
),
d AS (
    SELECT r.line_id, string_split(r.line, ',')[list_position(h.header, 'Date')] AS date_text
    FROM result_lines r JOIN h USING (file_path)
    WHERE r.line_no > 1
)
SELECT line_id, date_text,
       coalesce(
           CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_cast(substr(date_text, 7, 4) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) AS DATE) END,
           CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                THEN try_cast('20' || substr(date_text, 7, 2) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) AS DATE) END
       ) AS match_date
FROM d
WHERE date_text IS NOT NULL
