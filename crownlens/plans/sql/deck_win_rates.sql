SELECT deck_key, CAST(count(*) AS BIGINT) AS times_played, CAST(sum(won) AS BIGINT) AS wins,
       CAST(100.0 * sum(won) / count(*) AS DOUBLE) AS win_rate
FROM (SELECT array_to_string(list_sort(cards), ',') AS deck_key, won FROM sides)
GROUP BY deck_key
HAVING count(*) >= 5
