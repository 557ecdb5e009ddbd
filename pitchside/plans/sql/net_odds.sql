SELECT quote_id, coalesce(CASE WHEN regexp_full_match(trim(home_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(home_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(home_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(home_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(home_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(home_back), '/', 2) AS DOUBLE) END) AS home_net, coalesce(CASE WHEN regexp_full_match(trim(away_back), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(away_back) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(away_back) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(away_back), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(away_back), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(away_back), '/', 2) AS DOUBLE) END) AS away_net,
       coalesce(CASE WHEN regexp_full_match(trim(home_lay), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(home_lay) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(home_lay) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(home_lay), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(home_lay), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(home_lay), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(home_lay), '/', 2) AS DOUBLE) END) AS home_lay_net, coalesce(CASE WHEN regexp_full_match(trim(away_lay), '[0-9]+(\.[0-9]+)?|\.[0-9]+') AND TRY_CAST(trim(away_lay) AS DOUBLE) >= 1.01 THEN TRY_CAST(trim(away_lay) AS DOUBLE) - 1.0 END, CASE WHEN regexp_full_match(trim(away_lay), '[0-9]+/[0-9]+') AND TRY_CAST(split_part(trim(away_lay), '/', 2) AS DOUBLE) > 0 THEN TRY_CAST(split_part(trim(away_lay), '/', 1) AS DOUBLE) / TRY_CAST(split_part(trim(away_lay), '/', 2) AS DOUBLE) END) AS away_lay_net
FROM odds_quotes WHERE event_name IS NOT NULL
