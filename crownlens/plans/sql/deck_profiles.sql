decks AS (SELECT DISTINCT list_sort(cards) AS card_ids FROM sides),
slots AS (SELECT card_ids, unnest(card_ids) AS card_id FROM decks),
profiles AS (
    SELECT s.card_ids,
           avg(c.elixir) AS avg_elixir,
           count(*) FILTER (WHERE c.elixir <= 3) AS low_cost_cards,
           count(*) FILTER (WHERE c.elixir = 4) AS medium_cost_cards,
           count(*) FILTER (WHERE c.elixir >= 5) AS high_cost_cards,
           count(*) FILTER (WHERE c.elixir <= 2) AS cycle_cards,
           count(*) FILTER (WHERE c.card_type = 'troop') AS troop_count,
           count(*) FILTER (WHERE c.card_type = 'spell') AS spell_count,
           count(*) FILTER (WHERE c.card_type = 'building') AS building_count,
           list_sort(list(c.elixir) FILTER (WHERE c.elixir IS NOT NULL)) AS costs
    FROM slots s LEFT JOIN cards c ON c.card_id = s.card_id
    GROUP BY s.card_ids
)
SELECT array_to_string(card_ids, ',') AS deck_key,
       CAST(avg_elixir AS DOUBLE) AS avg_elixir,
       CAST(low_cost_cards AS INTEGER) AS low_cost_cards,
       CAST(medium_cost_cards AS INTEGER) AS medium_cost_cards,
       CAST(high_cost_cards AS INTEGER) AS high_cost_cards,
       CAST(cycle_cards AS INTEGER) AS cycle_cards,
       CAST(cycle_cards / 8.0 AS DOUBLE) AS cycle_ratio,
       CAST(troop_count AS INTEGER) AS troop_count,
       CAST(spell_count AS INTEGER) AS spell_count,
       CAST(building_count AS INTEGER) AS building_count,
       CAST(CASE WHEN len(costs) >= 4 THEN list_sum(costs[1:4]) ELSE 0 END AS INTEGER) AS cycle_cost
FROM profiles
