SELECT CAST(p1_crowns AS BIGINT) AS crowns, CAST(count(*) AS BIGINT) AS matches
FROM clean_battles GROUP BY p1_crowns
