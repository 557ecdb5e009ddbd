WITH y AS (
    SELECT league, division_code, country,
           CASE WHEN CAST(substr(first_season, 1, 2) AS INTEGER) >= 50 THEN 1900 ELSE 2000 END + CAST(substr(first_season, 1, 2) AS INTEGER) AS first_year
    FROM leagues
), s AS (
    SELECT league, division_code, country, unnest(range(first_year, 2019 + 1)) AS y FROM y
)
SELECT league, lpad(CAST(y % 100 AS VARCHAR), 2, '0') || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS season,
       division_code, country,
       'landing/results/' || league || '/' || lpad(CAST(y % 100 AS VARCHAR), 2, '0') || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') || '/' AS source_path
FROM s
