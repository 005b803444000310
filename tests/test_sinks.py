"""Intermediate tables: only what this run stored can be discarded."""

from __future__ import annotations

import os

import pytest

from crownlens.sources.sinks import discard, stored


def test_only_stored_tables_are_deleted(spark, tmp_path):
    table = stored(spark.range(3), "numbers")
    file = table.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(file)
    discard(table)
    assert not os.path.exists(os.path.dirname(file))
    spark.range(3).write.parquet(f"{tmp_path}/other")
    with pytest.raises(KeyError):
        discard(spark.read.parquet(f"{tmp_path}/other"))
    assert os.path.exists(f"{tmp_path}/other")
