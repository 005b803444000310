SELECT deck_a, deck_b, CAST(count(*) AS BIGINT) AS total_matches,
       CAST(sum(won) AS BIGINT) AS player_wins, CAST(count(*) - sum(won) AS BIGINT) AS opponent_wins,
       CAST(round(100.0 * sum(won) / count(*), 2) AS DOUBLE) AS player_win_rate
FROM (SELECT array_to_string(list_sort(cards), ',') AS deck_a, array_to_string(list_sort(opposing), ',') AS deck_b, won FROM sides)
GROUP BY deck_a, deck_b
