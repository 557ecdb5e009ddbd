SELECT match_date, lower(dayname(match_date + INTERVAL 1 DAY)) AS next_weekday
FROM (SELECT DISTINCT match_date FROM match_history)
