SELECT DISTINCT array_to_string(list_sort(cards), ',') AS deck_key, list_sort(cards) AS card_ids FROM sides
