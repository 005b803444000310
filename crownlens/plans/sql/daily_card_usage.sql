top_cards AS (
    SELECT c AS card_id FROM (SELECT unnest(player_cards || opponent_cards) AS c FROM clean_battles)
    GROUP BY c ORDER BY count(*) DESC, c LIMIT 5
),
per_day AS (SELECT CAST(match_ts AS DATE) AS match_date, count(*) AS battles FROM clean_battles GROUP BY 1),
slots AS (SELECT CAST(match_ts AS DATE) AS match_date, unnest(player_cards || opponent_cards) AS card_id FROM clean_battles)
SELECT s.match_date, s.card_id, CAST(count(*) AS BIGINT) AS card_count,
       CAST(100.0 * count(*) / (16 * max(d.battles)) AS DOUBLE) AS usage_pct
FROM slots s JOIN top_cards t ON t.card_id = s.card_id JOIN per_day d ON d.match_date = s.match_date
GROUP BY s.match_date, s.card_id
