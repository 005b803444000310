"""Writers for published tables and reports.

Every writer refuses to replace an existing path unless the caller asks for
another save mode, so a job never removes data it did not write.
"""

from __future__ import annotations

import json
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crownlens.session import new_work_subdir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where the tables lie that ``stored`` wrote in this run.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None, mode: str = "errorifexists") -> str:
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, limit: int | None = None, mode: str = "errorifexists") -> str:
    """CSV with a header; array and struct columns are left out, as CSV cannot hold them."""
    flat = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    out = df.select(*flat)
    if limit is not None:
        out = out.limit(limit)
    out.coalesce(1).write.mode(mode).option("header", "true").csv(path)
    return path


def write_json_report(df: DataFrame, path: str) -> str:
    """A small report (a handful of rows) written as JSON lines in one file."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def write_manifest(spark, path: str, manifest: dict) -> str:
    """A JSON document written through Spark, so it lands on any shared file system."""
    text = json.dumps(manifest, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path


def read_manifest(spark, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads("".join(r["value"] for r in rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame under the shared work folder and return it reread.

    Later steps read the files, so expensive columns are computed once and a
    lost executor costs a reread. The shuffle files behind the table go once it
    is written.
    """
    spark = df.sparkSession
    path = new_work_subdir(spark, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.select("*").write.parquet(path)  # a query follows the setting under which it is built
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned in this run, once nothing is left to be computed from them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
