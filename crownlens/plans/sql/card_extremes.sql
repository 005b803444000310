rates AS (
    SELECT card_id, CAST(count(*) AS BIGINT) AS times_played, CAST(sum(won) AS BIGINT) AS wins,
           CAST(100.0 * sum(won) / count(*) AS DOUBLE) AS win_rate
    FROM (SELECT unnest(cards) AS card_id, won FROM sides) GROUP BY card_id
),
ok AS (SELECT * FROM rates WHERE times_played >= 50),
best AS (SELECT 'best' AS list, CAST(row_number() OVER (ORDER BY win_rate DESC, card_id) AS INTEGER) AS rank, * FROM ok),
worst AS (SELECT 'worst' AS list, CAST(row_number() OVER (ORDER BY win_rate ASC, card_id) AS INTEGER) AS rank, * FROM ok)
SELECT list, rank, card_id, times_played, wins, win_rate FROM best WHERE rank <= 15
UNION ALL
SELECT list, rank, card_id, times_played, wins, win_rate FROM worst WHERE rank <= 15
