held AS (
    SELECT c AS card_id, count(DISTINCT battle) AS battles
    FROM (SELECT row_number() OVER () AS battle, unnest(player_cards) AS c FROM clean_battles)
    GROUP BY c
),
rated AS (
    SELECT h.card_id, m.name AS card_name,
           round(100.0 * h.battles / (SELECT count(*) FROM clean_battles), 2) AS usage_rate
    FROM held h JOIN cards m ON m.card_id = h.card_id
)
SELECT CAST(row_number() OVER (ORDER BY usage_rate DESC, card_id) AS INTEGER) AS rank,
       card_id, card_name, CAST(usage_rate AS DOUBLE) AS usage_rate
FROM rated
