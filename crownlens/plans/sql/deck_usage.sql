SELECT deck_key, CAST(count(*) AS BIGINT) AS usage_count,
       CAST(100.0 * count(*) / (2 * (SELECT count(*) FROM clean_battles)) AS DOUBLE) AS usage_pct
FROM (SELECT array_to_string(list_sort(cards), ',') AS deck_key FROM sides)
GROUP BY deck_key
