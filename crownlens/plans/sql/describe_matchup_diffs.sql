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
),
sized AS (SELECT *, cycle_cards / 8.0 AS cycle_ratio FROM profiles),
diffs AS (
    SELECT CAST(p.avg_elixir AS DOUBLE) - CAST(o.avg_elixir AS DOUBLE) AS elixir_difference,
           CAST(p.cycle_cards AS DOUBLE) - CAST(o.cycle_cards AS DOUBLE) AS cycle_difference,
           CAST(p.cycle_ratio AS DOUBLE) - CAST(o.cycle_ratio AS DOUBLE) AS cycle_ratio_diff,
           CAST(p.low_cost_cards AS DOUBLE) - CAST(o.low_cost_cards AS DOUBLE) AS low_cost_diff,
           CAST(p.medium_cost_cards AS DOUBLE) - CAST(o.medium_cost_cards AS DOUBLE) AS medium_cost_diff,
           CAST(p.high_cost_cards AS DOUBLE) - CAST(o.high_cost_cards AS DOUBLE) AS high_cost_diff,
           CAST(p.troop_count AS DOUBLE) - CAST(o.troop_count AS DOUBLE) AS troop_count_diff,
           CAST(p.spell_count AS DOUBLE) - CAST(o.spell_count AS DOUBLE) AS spell_count_diff,
           CAST(p.building_count AS DOUBLE) - CAST(o.building_count AS DOUBLE) AS building_count_diff
    FROM clean_battles b
    JOIN sized p ON p.card_ids = list_sort(b.player_cards)
    JOIN sized o ON o.card_ids = list_sort(b.opponent_cards)
),
long AS (
    SELECT 'elixir_difference' AS feature, elixir_difference AS v FROM diffs
    UNION ALL SELECT 'cycle_difference' AS feature, cycle_difference AS v FROM diffs
    UNION ALL SELECT 'cycle_ratio_diff' AS feature, cycle_ratio_diff AS v FROM diffs
    UNION ALL SELECT 'low_cost_diff' AS feature, low_cost_diff AS v FROM diffs
    UNION ALL SELECT 'medium_cost_diff' AS feature, medium_cost_diff AS v FROM diffs
    UNION ALL SELECT 'high_cost_diff' AS feature, high_cost_diff AS v FROM diffs
    UNION ALL SELECT 'troop_count_diff' AS feature, troop_count_diff AS v FROM diffs
    UNION ALL SELECT 'spell_count_diff' AS feature, spell_count_diff AS v FROM diffs
    UNION ALL SELECT 'building_count_diff' AS feature, building_count_diff AS v FROM diffs
),
ordered AS (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS position,
           count(v) OVER (PARTITION BY feature) AS n
    FROM long WHERE v IS NOT NULL
),
quartiles AS (
    SELECT feature,
           max(CASE WHEN position = ceil(0.25 * n) THEN v END) AS q25,
           max(CASE WHEN position = ceil(0.50 * n) THEN v END) AS q50,
           max(CASE WHEN position = ceil(0.75 * n) THEN v END) AS q75
    FROM ordered GROUP BY feature
)
SELECT l.feature, CAST(count(l.v) AS BIGINT) AS count, CAST(count(*) - count(l.v) AS BIGINT) AS null_count,
       CAST(avg(l.v) AS DOUBLE) AS mean, CAST(stddev_samp(l.v) AS DOUBLE) AS std, CAST(min(l.v) AS DOUBLE) AS min,
       CAST(any_value(q.q25) AS DOUBLE) AS q25, CAST(any_value(q.q50) AS DOUBLE) AS q50, CAST(any_value(q.q75) AS DOUBLE) AS q75,
       CAST(max(l.v) AS DOUBLE) AS max
FROM long l LEFT JOIN quartiles q ON q.feature = l.feature
GROUP BY l.feature
