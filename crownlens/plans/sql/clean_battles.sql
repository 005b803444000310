-- The clean battle table (without its hashed id) from the raw all-string log.
-- Text fields are stripped of spaces and tabs; null-like words become NULL.
stripped AS (
    SELECT
        trim(battle_time, ' ' || chr(9)) AS bt,
        trim(p1_tag, ' ' || chr(9)) AS t1,
        trim(p2_tag, ' ' || chr(9)) AS t2,
        game_mode, p1_trophies, p1_crowns, p2_trophies, p2_crowns,
        p1_card_1, p1_card_2, p1_card_3, p1_card_4, p1_card_5, p1_card_6, p1_card_7, p1_card_8,
        p2_card_1, p2_card_2, p2_card_3, p2_card_4, p2_card_5, p2_card_6, p2_card_7, p2_card_8
    FROM battle_log
),
typed AS (
    SELECT
        CASE WHEN lower(bt) IN ('', 'null', 'none', 'nan', 'na') THEN NULL
             WHEN regexp_full_match(bt, '[0-9]{8}T[0-9]{4}[0-5][0-9][.][0-9]{3}Z')
             THEN CAST(try_strptime(bt, '%Y%m%dT%H%M%S.%gZ') AS TIMESTAMP) END AS match_ts,
        CASE WHEN lower(t1) IN ('', 'null', 'none', 'nan', 'na') THEN NULL ELSE t1 END AS p1_tag,
        CASE WHEN lower(t2) IN ('', 'null', 'none', 'nan', 'na') THEN NULL ELSE t2 END AS p2_tag,
        game_mode, p1_trophies, p1_crowns, p2_trophies, p2_crowns,
        p1_card_1, p1_card_2, p1_card_3, p1_card_4, p1_card_5, p1_card_6, p1_card_7, p1_card_8,
        p2_card_1, p2_card_2, p2_card_3, p2_card_4, p2_card_5, p2_card_6, p2_card_7, p2_card_8
    FROM stripped
),
ints AS (
    SELECT match_ts, p1_tag, p2_tag,
        CASE WHEN regexp_full_match(game_mode, '[+-]?[0-9]+') THEN TRY_CAST(game_mode AS BIGINT) END AS gamemode,
        CASE WHEN regexp_full_match(p1_trophies, '[+-]?[0-9]+') THEN TRY_CAST(p1_trophies AS BIGINT) END AS p1_trophies,
        CASE WHEN regexp_full_match(p1_crowns, '[+-]?[0-9]+') THEN TRY_CAST(p1_crowns AS BIGINT) END AS p1_crowns,
        CASE WHEN regexp_full_match(p2_trophies, '[+-]?[0-9]+') THEN TRY_CAST(p2_trophies AS BIGINT) END AS p2_trophies,
        CASE WHEN regexp_full_match(p2_crowns, '[+-]?[0-9]+') THEN TRY_CAST(p2_crowns AS BIGINT) END AS p2_crowns,
        list_transform([p1_card_1, p1_card_2, p1_card_3, p1_card_4, p1_card_5, p1_card_6, p1_card_7, p1_card_8],
            lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS player_cards,
        list_transform([p2_card_1, p2_card_2, p2_card_3, p2_card_4, p2_card_5, p2_card_6, p2_card_7, p2_card_8],
            lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS opponent_cards
    FROM typed
),
valid AS (
    SELECT * FROM ints
    WHERE match_ts IS NOT NULL AND gamemode IS NOT NULL AND p1_tag IS NOT NULL AND p2_tag IS NOT NULL
      AND p1_trophies IS NOT NULL AND p2_trophies IS NOT NULL AND p1_crowns IS NOT NULL AND p2_crowns IS NOT NULL
      AND list_count(player_cards) = 8 AND list_count(opponent_cards) = 8
      AND p1_crowns BETWEEN 0 AND 3 AND p2_crowns BETWEEN 0 AND 3 AND p1_crowns <> p2_crowns
      AND p1_trophies >= 0 AND p2_trophies >= 0 AND p1_tag <> p2_tag
      AND len(list_distinct(player_cards)) = 8 AND len(list_distinct(opponent_cards)) = 8
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_ts, p1_tag, p2_tag, gamemode
        ORDER BY p1_trophies, p1_crowns,
                 player_cards[1], player_cards[2], player_cards[3], player_cards[4],
                 player_cards[5], player_cards[6], player_cards[7], player_cards[8],
                 p2_trophies, p2_crowns,
                 opponent_cards[1], opponent_cards[2], opponent_cards[3], opponent_cards[4],
                 opponent_cards[5], opponent_cards[6], opponent_cards[7], opponent_cards[8]) AS rn
    FROM valid
),
clean_battles AS (
    SELECT match_ts, gamemode, p1_tag, p2_tag, p1_trophies, p2_trophies, p1_crowns, p2_crowns,
           player_cards, opponent_cards,
           CAST(CASE WHEN p1_crowns > p2_crowns THEN 1 ELSE 0 END AS TINYINT) AS target_win,
           p1_crowns - p2_crowns AS crown_diff,
           p1_trophies - p2_trophies AS trophy_diff
    FROM ranked WHERE rn = 1
),
sides AS (
    SELECT player_cards AS cards, opponent_cards AS opposing, CAST(target_win AS INTEGER) AS won FROM clean_battles
    UNION ALL
    SELECT opponent_cards, player_cards, 1 - CAST(target_win AS INTEGER) FROM clean_battles
),
cards AS (
    SELECT CAST(trim(id, ' ' || chr(9)) AS BIGINT) AS card_id, name, elixir,
           lower(trim(type, ' ' || chr(9))) AS card_type
    FROM card_catalog
    WHERE regexp_full_match(trim(id, ' ' || chr(9)), '[+-]?[0-9]+')
)
