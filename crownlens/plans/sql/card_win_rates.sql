SELECT card_id, CAST(count(*) AS BIGINT) AS times_played, CAST(sum(won) AS BIGINT) AS wins,
       CAST(100.0 * sum(won) / count(*) AS DOUBLE) AS win_rate
FROM (SELECT unnest(cards) AS card_id, won FROM sides)
GROUP BY card_id
