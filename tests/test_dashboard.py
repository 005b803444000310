"""The dashboard refresh and advice from past battles."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from crownlens.plans.advice import advise_from_history
from crownlens.plans.dashboard import published_tables, refresh_dashboard_tables


def test_refresh_publishes_tables_of_the_same_battles_and_replaces_them(spark, small_dir):
    root = tempfile.mkdtemp(prefix="dashboard-")
    first = refresh_dashboard_tables(spark, small_dir, root).collect()
    run, before = published_tables(spark, root)
    assert run == 1 and len(first) == len(before) == 18
    total = spark.read.parquet(before["match_overview"]).first()["total_matches"]
    for name in ("crown_distribution", "archetype_stats"):
        assert spark.read.parquet(before[name]).agg(F.sum("matches")).first()[0] == total
    assert sorted(refresh_dashboard_tables(spark, small_dir, root).collect()) == sorted(first)
    run, after = published_tables(spark, root)
    assert run == 2 and not set(after.values()) & set(before.values())
