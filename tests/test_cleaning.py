"""Cleaning rules on hand-built odd rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from crownlens.operators import cleaning as C
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from tests.rows import DECK_A, DECK_B, raw_row


def clean(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE)
    return {(r["p1_tag"], r["p2_tag"], r["match_ts"]): r for r in C.clean_battles(raw).collect()}


def test_padding_and_null_like_text(spark):
    out = clean(spark, [
        raw_row(time=" \t20240305T101112.000Z\t", t1="\t#AAAAAAAAA "),
        raw_row(t1=" NaN "),
        raw_row(t2="none"),
        raw_row(t1=""),
    ])
    assert list(out) == [("#AAAAAAAAA", "#BBBBBBBBB", dt.datetime(2024, 3, 5, 10, 11, 12))]


def test_bad_values_are_dropped(spark):
    rows = [
        raw_row(time="junk"),
        raw_row(time="20241305T101112.000Z"),
        raw_row(time="2024-03-05 10:11:12"),
        raw_row(tr1="7k"),
        raw_row(tr1="-1"),
        raw_row(mode="7.0"),
        raw_row(c1="4"),
        raw_row(c1="1", c2="1"),
        raw_row(t2="#AAAAAAAAA"),
        raw_row(deck1=DECK_A[:7] + [DECK_A[0]]),
        raw_row(deck2=DECK_B[:7] + [None]),
    ]
    assert clean(spark, rows) == {}


def test_repeats_keep_the_smallest_remaining_fields(spark):
    rows = [
        raw_row(tr1="5200"),
        raw_row(tr1="5000"),
        raw_row(tr1="5000"),
        # the same battle seen from the other seat is a distinct battle
        raw_row(t1="#BBBBBBBBB", t2="#AAAAAAAAA", deck1=DECK_B, deck2=DECK_A, c1="1", c2="3"),
    ]
    out = clean(spark, rows)
    assert len(out) == 2
    first = out[("#AAAAAAAAA", "#BBBBBBBBB", dt.datetime(2024, 3, 5, 10, 11, 12))]
    assert first["p1_trophies"] == 5000
    assert first["target_win"] == 1 and first["crown_diff"] == 2 and first["trophy_diff"] == -100
    assert first["player_cards"] == [int(c) for c in DECK_A]
    swapped = out[("#BBBBBBBBB", "#AAAAAAAAA", dt.datetime(2024, 3, 5, 10, 11, 12))]
    assert swapped["target_win"] == 0


def test_match_id_is_deterministic_and_unique(spark):
    rows = [raw_row(time=f"2024030{d}T101112.000Z") for d in range(4, 10)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE)
    a = sorted(r["match_id"] for r in C.clean_battles(raw).collect())
    b = sorted(r["match_id"] for r in C.clean_battles(raw.repartition(3)).collect())
    assert a == b and len(set(a)) == 6
    assert C.check_battle_keys(C.clean_battles(raw)).first()["passed"]


def test_slot_order_of_a_deck_does_not_change_deck_results(spark):
    from crownlens.operators import analytics as A

    rows = [raw_row(time=f"2024030{d}T101112.000Z") for d in range(4, 8)]
    shuffled = [raw_row(time=f"2024030{d}T101112.000Z", deck1=list(reversed(DECK_A))) for d in range(4, 8)]
    one = A.deck_win_rates(C.clean_battles(spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE)), 1).collect()
    two = A.deck_win_rates(C.clean_battles(spark.createDataFrame(shuffled, RAW_SCHEMA_WITH_SOURCE)), 1).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))


def test_no_field_is_parsed_by_an_interpreted_function(spark):
    typed = C.coerce_types(spark.createDataFrame([raw_row()], RAW_SCHEMA_WITH_SOURCE))
    assert typed.first().player_cards == [int(c) for c in DECK_A]
    assert "lambda" not in typed._jdf.queryExecution().optimizedPlan().toString()
