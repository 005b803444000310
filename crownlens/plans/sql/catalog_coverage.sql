vocabulary AS (SELECT DISTINCT unnest(player_cards || opponent_cards) AS card_id FROM clean_battles)
SELECT v.card_id, c.name AS card_name, CAST(c.elixir AS INTEGER) AS elixir_cost, c.card_type,
       CASE WHEN (SELECT count(*) FROM cards) = 0 THEN 'metadata_not_available_in_source'
            WHEN c.card_id IS NULL THEN 'missing_for_card_id'
            ELSE 'fetched_from_api' END AS metadata_status
FROM vocabulary v LEFT JOIN cards c ON c.card_id = v.card_id
