SELECT line_id, match_date FROM (
    SELECT line_id, coalesce(
        CASE WHEN regexp_full_match(fixture_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN CAST(try_strptime(fixture_date, '%Y-%m-%d %H:%M:%S') AS DATE) END,
        CASE WHEN regexp_full_match(fixture_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
             THEN CAST(try_strptime(fixture_date, '%d.%m.%Y') AS DATE) END) AS match_date
    FROM fixture_lists
) WHERE match_date >= DATE '2019-07-17' AND match_date < DATE '2019-07-17' + INTERVAL 15 DAY
