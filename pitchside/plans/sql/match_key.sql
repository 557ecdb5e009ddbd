SELECT quote_id, CASE WHEN regexp_matches(event_name, '(?i) vs? ') THEN
        upper(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 1), '([^ ./\-]+)[ ./\-]*$', 1), 1, 1))
        || lower(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 1), '([^ ./\-]+)[ ./\-]*$', 1), 2))
        || CASE WHEN contains(event_name, '/') THEN ' v(+) ' ELSE ' v ' END
        || upper(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 2), '([^ ./\-]+)[ ./\-]*$', 1), 1, 1))
        || lower(substr(regexp_extract(regexp_extract(event_name, '(?i)^(.*?) vs? (.*)$', 2), '([^ ./\-]+)[ ./\-]*$', 1), 2))
    END AS match_key FROM odds_quotes WHERE event_name IS NOT NULL
