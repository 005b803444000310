combos AS (
    -- the 18 two-card combinations, in column order
    SELECT * FROM (VALUES
        (1, 'hog_ice_spirit', 26000021, 26000030),
        (2, 'hog_ice_golem', 26000021, 26000038),
        (3, 'golem_night_witch', 26000009, 26000048),
        (4, 'golem_lightning', 26000009, 28000007),
        (5, 'lava_balloon', 26000029, 26000006),
        (6, 'lava_night_witch', 26000029, 26000048),
        (7, 'graveyard_poison', 28000010, 28000009),
        (8, 'graveyard_freeze', 28000010, 28000005),
        (9, 'goblin_barrel_princess', 28000004, 26000026),
        (10, 'giant_graveyard', 26000003, 28000010),
        (11, 'balloon_freeze', 26000006, 28000005),
        (12, 'xbow_ice_spirit', 27000008, 26000030),
        (13, 'miner_wall_breakers', 26000032, 26000058),
        (14, 'miner_poison', 26000032, 28000009),
        (15, 'mega_knight_balloon', 26000055, 26000006),
        (16, 'sparky_rage', 26000033, 28000002),
        (17, 'electro_giant_lightning', 26000085, 28000007),
        (18, 'dark_prince_prince', 26000027, 26000016)
    ) AS t(pos, synergy, card_a, card_b)
),
held AS (
    SELECT c.synergy, count(b.player_cards) AS decks
    FROM combos c
    LEFT JOIN clean_battles b ON list_contains(b.player_cards, c.card_a) AND list_contains(b.player_cards, c.card_b)
    GROUP BY c.synergy
)
SELECT synergy, CAST(decks AS BIGINT) AS decks,
       CAST(100.0 * decks / (SELECT count(*) FROM clean_battles) AS DOUBLE) AS pct
FROM held
