decks AS (SELECT DISTINCT list_sort(cards) AS card_ids FROM sides),
slots AS (SELECT card_ids, unnest(card_ids) AS card_id FROM decks),
named AS (
    SELECT s.card_ids,
           coalesce(round_even(avg(c.elixir), 2), 0.0) AS e,
           coalesce(list(lower(c.name)) FILTER (WHERE c.name IS NOT NULL), []) AS names
    FROM slots s LEFT JOIN cards c ON c.card_id = s.card_id
    GROUP BY s.card_ids
),
labels AS (
    SELECT card_ids,
        CASE
            WHEN e <= 3.3 AND (len(list_filter(names, lambda n: contains(n, 'hog rider'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'miner'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'wall breakers'))) > 0) THEN 'Cycle'
            WHEN e >= 4.3 AND (len(list_filter(names, lambda n: contains(n, 'golem'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'giant'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'lava hound'))) > 0) THEN 'Beatdown'
            WHEN (len(list_filter(names, lambda n: contains(n, 'x-bow'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'mortar'))) > 0) THEN 'Siege'
            WHEN (len(list_filter(names, lambda n: contains(n, 'goblin barrel'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'princess'))) > 0) THEN 'Bait'
            WHEN (len(list_filter(names, lambda n: contains(n, 'royal giant'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'pekka'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'bandit'))) > 0 OR len(list_filter(names, lambda n: contains(n, 'battle ram'))) > 0) THEN 'Bridge Spam'
            WHEN (len(list_filter(names, lambda n: contains(n, 'graveyard'))) > 0) THEN 'Graveyard'
            WHEN (len(list_filter(names, lambda n: contains(n, 'balloon'))) > 0) THEN 'Loon'
            WHEN (len(list_filter(names, lambda n: contains(n, 'sparky'))) > 0) THEN 'Sparky'
            WHEN (len(list_filter(names, lambda n: contains(n, 'miner'))) > 0) AND e <= 3.8 THEN 'Miner Control'
            WHEN e <= 3.6 THEN 'Control'
            ELSE 'Unknown'
        END AS archetype
    FROM named
)
SELECT array_to_string(card_ids, ',') AS deck_key, archetype FROM labels
