SELECT quote_id, venue,
       CASE WHEN NOT regexp_matches(event_name, '(?i) vs? ') THEN 'name'
            WHEN coalesce(CASE WHEN regexp_full_match(trim(home_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(home_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(home_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(home_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(home_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) END) IS NULL THEN 'home_back'
            WHEN coalesce(CASE WHEN regexp_full_match(trim(away_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(away_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(away_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(away_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(away_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) END) IS NULL THEN 'away_back' END AS reason
FROM odds_quotes
WHERE event_name IS NOT NULL
  AND (NOT regexp_matches(event_name, '(?i) vs? ') OR coalesce(CASE WHEN regexp_full_match(trim(home_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(home_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(home_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(home_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(home_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) END) IS NULL OR coalesce(CASE WHEN regexp_full_match(trim(away_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(away_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(away_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(away_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(away_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) END) IS NULL)
