SELECT DISTINCT c AS card_id, 'card_' || c AS player_feature_column, 'opp_card_' || c AS opponent_feature_column
FROM (SELECT unnest(player_cards || opponent_cards) AS c FROM clean_battles)
