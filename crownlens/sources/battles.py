"""Raw battle logs: the all-string schema and readers for CSV files or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD_SLOTS = 8

# Field order of a raw log line: time, mode, then per side tag, trophies,
# crowns and the eight card slots.
RAW_FIELDS = (
    ["battle_time", "game_mode", "p1_tag", "p1_trophies", "p1_crowns"]
    + [f"p1_card_{i}" for i in range(1, CARD_SLOTS + 1)]
    + ["p2_tag", "p2_trophies", "p2_crowns"]
    + [f"p2_card_{i}" for i in range(1, CARD_SLOTS + 1)]
)

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

RAW_SCHEMA_WITH_SOURCE = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType(), False)]
)


def read_battle_csv(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read all headerless log files below ``path`` as all-string rows.

    Quoted fields may hold commas, doubled quotes and line breaks. Each row
    carries its log's name in ``source_file``: that of the file or, where a log
    is a folder of parts named like a file (``battles_2024-03-05.csv/part-0``),
    that of the folder. Such files can't be split, so large logs should come
    in parts.
    """
    lines = (
        spark.read.schema(RAW_SCHEMA)
        .options(header="false", quote='"', escape='"', multiLine="true", lineSep=line_end, recursiveFileLookup="true")
        .csv(path)
    )
    log = F.regexp_extract("_metadata.file_path", r"([^/]+\.csv[^/]*)(/[^/]+)?$", 1)
    return lines.withColumn("source_file", F.when(log != "", log).otherwise(F.col("_metadata.file_name")))


def spread_splits(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A large log is read in many splits and is returned untouched. A log held
    in a few unsplittable files (one Parquet row group each) would otherwise
    be parsed by a few tasks; a round-robin exchange lets every core parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def require_rows(df: DataFrame, what: str = "battle log") -> DataFrame:
    """Fail when the input has no row at all (an empty or missing feed)."""
    if df.isEmpty():
        raise ValueError(f"no {what} rows found")
    return df
