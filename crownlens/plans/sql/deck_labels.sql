decks AS (SELECT DISTINCT list_sort(cards) AS card_ids FROM sides),
slots AS (SELECT card_ids, unnest(card_ids) AS card_id FROM decks)
SELECT array_to_string(s.card_ids, ',') AS deck_key,
       string_agg(coalesce(c.name, CAST(s.card_id AS VARCHAR)), ' | ' ORDER BY s.card_id) AS deck_name
FROM slots s LEFT JOIN cards c ON c.card_id = s.card_id
GROUP BY s.card_ids
