SELECT CAST(count(*) AS BIGINT) AS total_matches,
       CAST(count_if(target_win = 1) AS BIGINT) AS player1_wins,
       CAST(count_if(target_win = 0) AS BIGINT) AS player2_wins,
       CAST(100.0 * count_if(target_win = 1) / nullif(count(*), 0) AS DOUBLE) AS player1_win_rate,
       CAST(avg((p1_trophies + p2_trophies) / 2.0) AS DOUBLE) AS avg_trophies
FROM clean_battles
