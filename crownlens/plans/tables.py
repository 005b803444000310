"""Access to a folder of input tables, one Parquet file or folder per table."""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crownlens.operators import cleaning as C
from crownlens.session import work_dir
from crownlens.sources.battles import spread_splits
from crownlens.sources.catalog import CardLookup, read_card_catalog
from crownlens.sources.sinks import write_csv, write_json_report, write_manifest, write_parquet


PREVIEW_ROWS = 1000

_CLEAN: dict[str, str] = {}


def table_version(spark: SparkSession, path: str) -> str:
    """A name for a table's present files: it changes when one is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count("*").alias("n"), F.sum(mark).alias("total")).first()
    return hashlib.sha1(f"{path}|{row.n}|{row.total}".encode()).hexdigest()[:16]


def publish_clean_battles(battles: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean table, its preview and its report under ``out_dir``.

    If two battles share a ``match_id``, the table is written again with unique
    ids. The manifest, which names the table, comes last and only if every
    ``match_id`` is present and unique; without it the table is not published.
    Returns the written table.
    """
    spark, table = battles.sparkSession, f"{out_dir}/battles"

    def write(rows: DataFrame) -> DataFrame:
        write_parquet(rows.withColumn("match_date", F.to_date("match_ts")), table, partition_by=["match_date"])
        return spark.read.parquet(table).select(*C.CLEAN_COLUMNS)

    written = write(battles)
    if not C.check_battle_keys(written).first()["passed"]:
        table = f"{out_dir}/battles-with-unique-ids"
        written = C.assert_unique_key(write(C.unique_ids(written)))
    write_csv(written, f"{out_dir}/preview", limit=PREVIEW_ROWS)
    write_json_report(C.cleaning_summary(written), f"{out_dir}/cleaning_summary")
    write_manifest(spark, f"{out_dir}/manifest", {"table": table})
    return written


def clean_battle_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """The published clean battle table for the present state of a raw log.

    The first job that needs it cleans the log and publishes the table under
    the shared work folder. Later jobs, also of other sessions, read that
    table. A log that gains, loses or changes a file is cleaned again.
    """
    version = table_version(spark, raw_path)
    root = f"{work_dir(spark)}/clean-battles/{version}"
    if root not in _CLEAN:
        try:
            found = [r.value for r in spark.read.text(f"{root}/*/manifest").sort("value").limit(1).collect()]
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            found = []
        if not found:
            out = f"{root}/{uuid.uuid4().hex}"
            publish_clean_battles(C.clean_battles(spread_splits(spark.read.parquet(raw_path))), out)
            found = [r.value for r in spark.read.text(f"{out}/manifest").collect()]
        _CLEAN[root] = json.loads(found[0])["table"]
    return spark.read.parquet(_CLEAN[root]).select(*C.CLEAN_COLUMNS)


class Tables:
    """Lazily opened inputs of one data folder and the derived clean tables.

    ``battles`` is the clean battle table derived from the raw logs, ``cards``
    the typed catalog and ``lookup`` its embedded form.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def version(self) -> str:
        """Names the present state of the battle log."""
        return table_version(self.spark, self.path("battle_log"))

    @cached_property
    def battles(self) -> DataFrame:
        return clean_battle_table(self.spark, self.path("battle_log"))

    @cached_property
    def cards(self) -> DataFrame:
        return read_card_catalog(self.raw("card_catalog"))

    @cached_property
    def lookup(self) -> CardLookup:
        return CardLookup.from_catalog(self.cards)

    @cached_property
    def requests(self) -> DataFrame:
        return self.raw("deck_requests")
