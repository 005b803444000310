players AS (SELECT row_number() OVER () AS battle, player_cards FROM clean_battles),
slots AS (SELECT battle, unnest(player_cards) AS card_id FROM players),
profiles AS (
    SELECT s.battle,
           avg(c.elixir) AS avg_elixir,
           count(*) FILTER (WHERE c.elixir <= 2) AS cycle_cards,
           count(*) FILTER (WHERE c.card_type = 'troop') AS troops,
           count(*) FILTER (WHERE c.card_type = 'spell') AS spells,
           count(*) FILTER (WHERE c.card_type = 'building') AS buildings
    FROM slots s LEFT JOIN cards c ON c.card_id = s.card_id
    GROUP BY s.battle
)
SELECT CAST(avg(avg_elixir) AS DOUBLE) AS mean_avg_elixir,
       CAST(quantile_cont(avg_elixir, 0.5) AS DOUBLE) AS median_avg_elixir,
       CAST(avg(troops) AS DOUBLE) AS mean_troops,
       CAST(avg(spells) AS DOUBLE) AS mean_spells,
       CAST(avg(buildings) AS DOUBLE) AS mean_buildings,
       CAST(avg(cycle_cards) AS DOUBLE) AS mean_cycle_cards
FROM profiles
