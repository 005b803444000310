rates AS (
    SELECT card_id, count(*) AS times_played, 100.0 * sum(won) / count(*) AS win_rate
    FROM (SELECT unnest(cards) AS card_id, won FROM sides) GROUP BY card_id
),
ok AS (SELECT win_rate, row_number() OVER (ORDER BY win_rate) - 1 AS pos, count(*) OVER () AS n FROM rates WHERE times_played >= 50)
SELECT CAST(count(*) AS BIGINT) AS cards,
       CAST(avg(win_rate) AS DOUBLE) AS mean_win_rate,
       CAST(min(win_rate) AS DOUBLE) AS min_win_rate,
       CAST(max(win_rate) AS DOUBLE) AS max_win_rate,
       CAST(max(CASE WHEN pos = n // 2 THEN win_rate END) AS DOUBLE) AS median_win_rate
FROM ok
