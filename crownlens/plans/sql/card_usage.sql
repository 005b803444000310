counts AS (
    SELECT c AS card_id, count(*) AS usage_count
    FROM (SELECT unnest(player_cards || opponent_cards) AS c FROM clean_battles) GROUP BY c
)
SELECT k.card_id,
       CASE WHEN m.card_id IS NULL THEN CAST(k.card_id AS VARCHAR) ELSE m.name END AS card_name,
       CASE WHEN m.card_id IS NULL THEN 'unknown' ELSE m.card_type END AS card_type,
       CAST(k.usage_count AS BIGINT) AS usage_count,
       CAST(100.0 * k.usage_count / (16 * (SELECT count(*) FROM clean_battles)) AS DOUBLE) AS usage_pct
FROM counts k LEFT JOIN cards m ON m.card_id = k.card_id
