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
profiles AS (
    SELECT s.card_ids,
           coalesce(round_even(avg(c.elixir), 2), 0.0) AS avg_elixir,
           count(*) FILTER (WHERE c.card_type = 'troop') AS troop_count,
           count(*) FILTER (WHERE c.card_type = 'spell') AS spell_count,
           count(*) FILTER (WHERE c.card_type = 'building') AS building_count,
           list_sort(list(c.elixir) FILTER (WHERE c.elixir IS NOT NULL)) AS costs
    FROM slots s LEFT JOIN cards c ON c.card_id = s.card_id
    GROUP BY s.card_ids
),
games AS (
    SELECT list_sort(player_cards) AS card_ids, count(*) AS matches_played, sum(target_win) AS wins
    FROM clean_battles GROUP BY 1
),
stats AS (
    SELECT array_to_string(g.card_ids, ',') AS deck_key, g.card_ids,
           CAST(g.matches_played AS BIGINT) AS matches_played, CAST(g.wins AS BIGINT) AS wins,
           CAST(round(100.0 * g.wins / g.matches_played, 2) AS DOUBLE) AS win_rate,
           CAST(100.0 * g.wins / g.matches_played AS DOUBLE) AS win_rate_raw,
           l.archetype, CAST(p.avg_elixir AS DOUBLE) AS avg_elixir,
           CAST(CASE WHEN len(p.costs) >= 4 THEN list_sum(p.costs[1:4]) ELSE 0 END AS INTEGER) AS cycle_cost,
           CAST(p.troop_count AS INTEGER) AS troop_count, CAST(p.spell_count AS INTEGER) AS spell_count,
           CAST(p.building_count AS INTEGER) AS building_count
    FROM games g JOIN labels l ON l.card_ids = g.card_ids JOIN profiles p ON p.card_ids = g.card_ids
),
ordered AS (SELECT *, row_number() OVER (ORDER BY matches_played DESC, win_rate_raw DESC, deck_key) AS position FROM stats)
SELECT CAST(position AS INTEGER) AS rank, deck_key, card_ids, matches_played, wins, matches_played - wins AS losses,
       win_rate, win_rate_raw,
       CASE WHEN matches_played >= 1000 THEN 'High' WHEN matches_played >= 200 THEN 'Medium' ELSE 'Low' END AS confidence,
       archetype, avg_elixir, cycle_cost, troop_count, spell_count, building_count
FROM ordered WHERE position <= 1500
