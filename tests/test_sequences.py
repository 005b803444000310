"""Players' sittings, streaks and rating moves against a plain walk through each player's battles."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from crownlens.operators import cleaning as C
from crownlens.operators.sequences import rating_flow, session_streaks
from crownlens.plans.tables import Tables
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from tests.rows import raw_row


def histories(battles):
    """Each player's battles in order, as (time, opponent, mode, own rating, other rating, won)."""
    once = {}
    for b in sorted(battles.collect(), key=lambda b: b["p1_tag"].encode(), reverse=True):
        once[b["match_ts"], b["gamemode"], frozenset((b["p1_tag"], b["p2_tag"]))] = b
    seen = defaultdict(list)
    for b in once.values():
        won = b["target_win"] == 1
        seen[b["p1_tag"]].append((b["match_ts"], b["p2_tag"], b["gamemode"], b["p1_trophies"], b["p2_trophies"], won))
        seen[b["p2_tag"]].append((b["match_ts"], b["p1_tag"], b["gamemode"], b["p2_trophies"], b["p1_trophies"], not won))
    return {tag: sorted(rows) for tag, rows in seen.items()}


def streaks(seen, gap):
    out = set()
    for tag, rows in seen.items():
        sittings = []
        for i, row in enumerate(rows):
            if not i or row[0] - rows[i - 1][0] > timedelta(minutes=gap):
                sittings.append([])
            if not sittings[-1] or sittings[-1][-1][-1][5] != row[5]:
                sittings[-1].append([])
            sittings[-1][-1].append(row)
        for s, runs in enumerate(sittings, 1):
            wins = sum(len(r) for r in runs if r[0][5])
            games = sum(map(len, runs))
            for k, r in enumerate(runs, 1):
                out.add((tag, s, k, r[0][5], len(r), r[0][0], r[-1][0], len(runs), round(1 + 2 * wins * (games - wins) / games, 9)))
    return out


@pytest.mark.parametrize("gap", [30, 600])
def test_streaks_equal_a_walk_through_each_history(spark, small_dir, gap):
    battles = Tables(spark, small_dir).battles
    got = [tuple(r)[:-1] + (round(r["expected_runs"], 9),) for r in session_streaks(battles, gap).collect()]
    assert len(got) == len(set(got)) and set(got) == streaks(histories(battles), gap)


def test_rating_moves_equal_a_walk_through_each_history(spark, small_dir):
    battles = Tables(spark, small_dir).battles
    want = defaultdict(lambda: [0] * 5)
    seen = histories(battles)
    for rows in seen.values():
        for now, later in zip(rows, rows[1:]):
            change = later[3] - now[3]
            sums = want[now[3] // 1000 * 1000, now[4] // 1000 * 1000]
            for i, x in enumerate((1, now[5], max(change, 0), max(-change, 0), change)):
                sums[i] += x
    got = rating_flow(battles).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == dict(want)
    assert sum(r["net_change"] for r in got) == sum(rows[-1][3] - rows[0][3] for rows in seen.values())


def test_a_battle_logged_from_both_seats_counts_once(spark):
    rows = [raw_row(), raw_row(t1="#BBBBBBBBB", tr1="5100", c1="1", t2="#AAAAAAAAA", tr2="5000", c2="3"), raw_row(time="20240305T103112.000Z", c1="1", c2="2")]
    battles = C.clean_battles(spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE))
    got = sorted((r["player_tag"], r["sitting"], r["run"], r["won"], r["length"], r["expected_runs"]) for r in session_streaks(battles).collect())
    assert got == [("#AAAAAAAAA", 1, 1, True, 1, 2.0), ("#AAAAAAAAA", 1, 2, False, 1, 2.0), ("#BBBBBBBBB", 1, 1, False, 1, 2.0), ("#BBBBBBBBB", 1, 2, True, 1, 2.0)]
    assert session_streaks(battles.limit(0)).count() == 0 and rating_flow(battles.limit(0)).count() == 0


def test_busy_players_are_followed_hour_by_hour_with_the_same_result(spark, small_dir):
    battles = Tables(spark, small_dir).battles
    games = sorted(len(rows) for rows in histories(battles).values())
    for job in (session_streaks, rating_flow):
        want = sorted(map(str, job(battles).collect()))
        for limit in (0, games[-2]):
            assert sorted(map(str, job(battles, task_battles=limit).collect())) == want


def test_battles_meet_by_player_in_one_exchange(spark, small_dir):
    battles = Tables(spark, small_dir).battles
    for table, exchanges in ((session_streaks(battles), 1), (rating_flow(battles), 2)):  # rating bands meet in a second, small one
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == exchanges
