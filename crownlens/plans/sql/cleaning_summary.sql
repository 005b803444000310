SELECT CAST(count(*) AS BIGINT) AS rows_after_cleaning,
       CAST(avg(target_win) AS DOUBLE) AS player1_win_rate,
       CAST(avg(trophy_diff) AS DOUBLE) AS avg_trophy_diff
FROM clean_battles
