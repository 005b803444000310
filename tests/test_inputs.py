"""Column checks, log files on disk and the history of outside rankings."""

from __future__ import annotations

import csv
import datetime as dt
import tempfile

import pytest
from crownlens.sources.ranking_history import add_pages, ranking_moves
from crownlens.sources.requirements import Requirements, check_columns


def test_column_check_counts_and_misses(spark):
    table = spark.createDataFrame([(1, "a", None), (1, None, None), (None, "", "x")], "id int, name string, ID2 string")
    report = check_columns("t", table, Requirements(("id", "name", "id2"), ("name",), "id"))
    assert report == [("t", "id", True, 1, 1, False), ("t", "name", True, 1, None, False), ("t", "id2", False, None, None, False)]


def page(number, day, hour, *names):
    cards = "".join(f'<div class="card"><span class="name">{n}</span><span class="usage">{u}%</span></div>' for n, u in names)
    return (number, dt.datetime(2024, 3, day, hour), f"<html>{cards}</html>")


def test_ranking_history_does_not_depend_on_the_order_of_pages(spark):
    pages = [
        page(1, 4, 9, ("Stale", 50)), page(2, 4, 10, ("Golem", 40), ("Miner", 30), ("Golem", 20)), page(3, 4, 11),
        page(4, 6, 9, ("Miner", 45), ("Golem", 35), ("Witch", 5)), page(5, 7, 9, ("Witch", 60)),
    ]
    schema = "page_id bigint, fetched_at timestamp_ntz, html string"
    once, steps = tempfile.mkdtemp(prefix="once-"), tempfile.mkdtemp(prefix="steps-")
    want = sorted(map(tuple, ranking_moves(add_pages(spark.createDataFrame(pages, schema), once)).collect()), key=str)
    for part in (pages[3:], pages[:2], pages[1:4]):
        stored = add_pages(spark.createDataFrame(part, schema), steps)
    assert sorted(map(tuple, ranking_moves(stored).collect()), key=str) == want
    day = lambda d: dt.date(2024, 3, d)
    assert want == sorted([
        (day(4), "Golem", 40.0, 1, None, None), (day(4), "Miner", 30.0, 2, None, None),
        (day(6), "Miner", 45.0, 1, 2, 1), (day(6), "Golem", 35.0, 2, 1, -1), (day(6), "Witch", 5.0, 3, None, None),
        (day(7), "Witch", 60.0, 1, 3, 2),
    ], key=str)
