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
),
grid AS (
    SELECT p.archetype AS p_arch, o.archetype AS o_arch, b.target_win
    FROM clean_battles b
    JOIN labels p ON p.card_ids = list_sort(b.player_cards)
    JOIN labels o ON o.card_ids = list_sort(b.opponent_cards)
    WHERE p.archetype <> 'Unknown' AND o.archetype <> 'Unknown'
),
cells AS (SELECT p_arch, o_arch, count(*) AS matches, sum(target_win) AS wins FROM grid GROUP BY p_arch, o_arch),
names AS (
    SELECT * FROM (VALUES ('Cycle', 1), ('Beatdown', 2), ('Siege', 3), ('Bait', 4), ('Bridge Spam', 5), ('Graveyard', 6), ('Miner Control', 7), ('Loon', 8), ('Sparky', 9), ('Control', 10)) AS t(label, pos)
),
payoff AS (
    SELECT a.label AS p_arch, b.label AS o_arch, a.pos AS p_pos,
           coalesce(c.matches, 0) AS matches,
           round(100.0 * c.wins / c.matches, 2) AS win_rate
    FROM names a CROSS JOIN names b
    LEFT JOIN cells c ON c.p_arch = a.label AND c.o_arch = b.label
),
reasons AS (
    -- (winner, loser) pairs that have a specific reason on file
    SELECT * FROM (VALUES ('Cycle', 'Beatdown'), ('Cycle', 'Siege'), ('Beatdown', 'Siege'), ('Beatdown', 'Bait'), ('Siege', 'Bait'), ('Siege', 'Graveyard'), ('Bait', 'Cycle'), ('Bait', 'Control'), ('Bridge Spam', 'Siege'), ('Bridge Spam', 'Graveyard'), ('Graveyard', 'Control'), ('Graveyard', 'Cycle'), ('Miner Control', 'Siege'), ('Loon', 'Cycle'), ('Loon', 'Bait'), ('Sparky', 'Beatdown'), ('Control', 'Bridge Spam'), ('Control', 'Loon')) AS t(winner, loser)
),
known AS (SELECT p.p_arch, p.o_arch, p.win_rate, n.pos AS o_pos FROM payoff p JOIN names n ON n.label = p.o_arch WHERE p.win_rate IS NOT NULL),
best AS (SELECT *, row_number() OVER (PARTITION BY p_arch ORDER BY win_rate DESC, o_pos) AS position FROM known),
worst AS (SELECT *, row_number() OVER (PARTITION BY p_arch ORDER BY win_rate ASC, o_pos) AS position FROM known)
SELECT CAST(NULL AS VARCHAR) AS segment, p_arch AS archetype, 'best' AS list, CAST(position AS INTEGER) AS rank, o_arch AS opponent,
       CAST(win_rate AS DOUBLE) AS win_rate, CAST(win_rate - 50 AS DOUBLE) AS points,
       EXISTS (SELECT 1 FROM reasons r WHERE r.winner = p_arch AND r.loser = o_arch) AS specific_reason
FROM best WHERE position <= 3
UNION ALL
SELECT CAST(NULL AS VARCHAR), p_arch, 'worst', CAST(position AS INTEGER), o_arch,
       CAST(win_rate AS DOUBLE), CAST(win_rate - 50 AS DOUBLE),
       EXISTS (SELECT 1 FROM reasons r WHERE r.winner = o_arch AND r.loser = p_arch)
FROM worst WHERE position <= 3
