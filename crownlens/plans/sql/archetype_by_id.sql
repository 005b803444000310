decks AS (SELECT DISTINCT list_sort(cards) AS card_ids FROM sides),
slots AS (SELECT card_ids, unnest(card_ids) AS card_id FROM decks),
costs AS (
    SELECT s.card_ids, avg(c.elixir) AS e
    FROM slots s LEFT JOIN cards c ON c.card_id = s.card_id
    GROUP BY s.card_ids
)
SELECT array_to_string(card_ids, ',') AS deck_key,
    CASE
        WHEN e <= 3.0 AND list_contains(card_ids, 26000021) THEN 'Cycle'
        WHEN list_has_any(card_ids, [26000009, 26000003, 26000029, 26000067, 26000085]) THEN 'Beatdown'
        WHEN list_has_any(card_ids, [27000008, 27000002]) THEN 'Siege'
        WHEN list_contains(card_ids, 28000004) AND list_has_any(card_ids, [26000026, 26000041]) THEN 'Bait'
        WHEN len(list_intersect(card_ids, [26000027, 26000016, 26000055, 26000058])) >= 2 THEN 'Bridge Spam'
        WHEN list_contains(card_ids, 28000010) THEN 'Graveyard'
        WHEN list_contains(card_ids, 26000032) AND e <= 3.5 THEN 'Miner Control'
        WHEN list_contains(card_ids, 26000006) THEN 'Loon'
        WHEN list_contains(card_ids, 26000033) THEN 'Sparky'
        WHEN e > 4.0 THEN 'Control'
        ELSE 'Unknown'
    END AS archetype
FROM costs
