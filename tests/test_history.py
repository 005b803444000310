"""The history of headline figures equals figures computed anew for every file and those before it."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from crownlens.operators import analytics as A
from crownlens.operators import cleaning as C
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from crownlens.streaming.history import HeadlineHistory, update_history
from tests.rows import DECK_A, DECK_B, raw_row


def figures(raw, name):
    battles = C.clean_battles(raw.filter(F.col("source_file") <= name))
    overview, counts = A.match_overview(battles).first(), A.distinct_counts(battles).first()
    return (name, overview["total_matches"], overview["player1_win_rate"], overview["avg_trophies"], counts["unique_cards"], counts["unique_players"])


def test_late_repeated_and_replaced_battles(spark):
    """The third file replaces a battle, and with it the only deck that held one card; the second has no valid row."""
    odd = ["26000099", *DECK_A[1:]]
    rows = [
        raw_row(source="a"), raw_row(time="20240305T111112.000Z", tr1="5300", deck1=odd, source="a"),
        raw_row(time="junk", source="b"),
        raw_row(time="20240305T111112.000Z", tr1="5200", c1="0", source="c"), raw_row(source="c"), raw_row(t1="#CCCCCCCCC", deck2=DECK_B[::-1], source="c"),
        raw_row(time="20240306T111112.000Z", source="d"), raw_row(time="20240305T111112.000Z", tr1="5300", deck1=odd, source="d"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE)
    history = HeadlineHistory(spark, tempfile.mkdtemp(prefix="history-"))
    assert update_history(raw, history, max_files=2).count() == 2
    # A stop before the line of figures leaves changes that are never read.
    C.dedupe_battles(C.validated_rows(raw)).write.parquet(f"{history.root}/battles/change=stopped")
    got = update_history(raw, history).orderBy("source_file").collect()
    assert [tuple(r)[:-1] for r in got] == [figures(raw, name) for name in "abcd"]
    assert [r["new_players"] for r in got] == [2, 0, 1, 0] and [r["unique_cards"] for r in got] == [17, 17, 16, 16]
    lines = history.lines()
    assert update_history(raw, history).count() == 4 and history.lines() == lines


def test_last_line_equals_the_whole_log(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/battle_log.parquet")
    got = update_history(raw, HeadlineHistory(spark, tempfile.mkdtemp(prefix="history-"))).orderBy("source_file").collect()
    assert tuple(got[-1])[:-1] == figures(raw, got[-1]["source_file"]) and tuple(got[3])[:-1] == figures(raw, got[3]["source_file"])
    assert sum(r["new_players"] for r in got) == got[-1]["unique_players"]
