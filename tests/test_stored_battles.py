"""Stored battles are read alike from Parquet and CSV; battle ids are unique whatever the hash gives."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from crownlens.operators import cleaning as C
from crownlens.plans.tables import Tables
from crownlens.sources.battles import RAW_SCHEMA_WITH_SOURCE
from crownlens.sources.stored_battles import read_stored_battles, write_battles_csv
from tests.rows import raw_row


def test_csv_and_parquet_copies_give_the_same_rows(spark):
    # Tags made up for the test, with all that CSV treats in a special way.
    tags = ['#a,"b"', "#\\", '#\\"', "#one\ntwo", "#one\r\ntwo\r", "#é😀 ", '"', ",", "#x\\n", " #y "]
    rows = [raw_row(time=f"20240305T1011{i:02d}.120Z", t1=tag) for i, tag in enumerate(tags)]
    battles = C.clean_battles(spark.createDataFrame(rows, RAW_SCHEMA_WITH_SOURCE))
    root = write_battles_csv(battles.repartition(3), tempfile.mkdtemp(prefix="stored-"))
    from_csv = read_stored_battles(spark, root)
    want = sorted(battles.collect())
    assert len(want) == len(tags) and sorted(from_csv.collect()) == want and from_csv.dtypes == battles.dtypes
    assert sorted(read_stored_battles(spark, root, ["match_id"], ["p1_tag"], limit=4).columns) == ["p1_tag"]
    assert read_stored_battles(spark, root, limit=4).count() == 4 and read_stored_battles(spark, root, limit=99).count() == len(tags)
    battles.drop("p2_tag", "crown_diff").withColumn("more", F.lit(1)).write.parquet(f"{root}/battles.parquet")
    with pytest.raises(ValueError, match="p2_tag, crown_diff"):
        read_stored_battles(spark, root)
    assert read_stored_battles(spark, root, ["match_id", "player_cards"]).columns == ["match_id", "player_cards"]
    with pytest.raises(FileNotFoundError):
        read_stored_battles(spark, f"{root}/nothing")


def test_ids_stay_unique_with_a_very_short_hash(spark, small_dir):
    short = lambda *key: F.pmod(F.xxhash64(*key), F.lit(4000))
    battles = Tables(spark, small_dir).battles.orderBy("match_id").limit(1500).withColumn("match_id", short(*C.BATTLE_KEY))
    assert not C.check_battle_keys(battles).first()["passed"]
    got = C.unique_ids(battles, short)
    assert C.check_battle_keys(got).first()["passed"] and got.count() == 1500
    again = C.unique_ids(battles.repartition(5), short)
    assert got.exceptAll(again).count() == 0
    assert got.drop("match_id").exceptAll(battles.drop("match_id")).count() == 0
