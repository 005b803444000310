SELECT
    (SELECT CAST(count(DISTINCT c) AS BIGINT) FROM (SELECT unnest(player_cards || opponent_cards) AS c FROM clean_battles)) AS unique_cards,
    (SELECT CAST(count(DISTINCT t) AS BIGINT) FROM (SELECT p1_tag AS t FROM clean_battles UNION ALL SELECT p2_tag FROM clean_battles)) AS unique_players
