"""Outside card rankings over time.

Every run appends the rankings of pages that the history doesn't hold yet; which
page speaks for a date is decided on reading. So pages may come in any order,
over any number of runs, and repeated pages change nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crownlens.operators.cleaning import strip_blanks
from crownlens.sources.rankings import extract_page_rankings

HISTORY_SCHEMA = "page_id bigint, fetched_at timestamp_ntz, card_name string, rank int, usage_rate double"


def _kept(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/pages")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], HISTORY_SCHEMA)


def add_pages(pages: DataFrame, root: str) -> DataFrame:
    """Append the rankings of new page snapshots to the history at ``root`` and return all of it.

    Pages without an id or a time are left out.
    """
    spark = pages.sparkSession
    dated = pages.select("page_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "html").dropna(subset=["page_id", "fetched_at"])
    new = dated.join(_kept(spark, root).select("page_id", "fetched_at").distinct(), ["page_id", "fetched_at"], "left_anti").distinct()
    # Pages with the same id fetched at different times are different snapshots, so each is parsed under a number of its own.
    numbered = new.withColumn("snapshot", F.xxhash64("page_id", "fetched_at", "html"))
    ranked = extract_page_rankings(numbered.select(F.col("snapshot").alias("page_id"), "html")).withColumnRenamed("page_id", "snapshot")
    rows = ranked.join(numbered.select("snapshot", "page_id", "fetched_at"), "snapshot")
    rows = rows.select(F.col("page_id").cast("bigint"), "fetched_at", strip_blanks(F.col("card_name")).alias("card_name"), "rank", "usage_rate")
    rows.filter("card_name != ''").write.mode("append").parquet(f"{root}/pages")
    return _kept(spark, root)


def ranking_moves(history: DataFrame) -> DataFrame:
    """Each date's ranking, by its latest page, with every card's move since the date before.

    A card listed twice keeps its better rank. ``rank_change`` is positive for
    a card that climbed, and NULL if the date before doesn't list it.
    """
    dated = history.withColumn("date_scraped", F.to_date("fetched_at"))
    page = F.struct("fetched_at", "page_id")
    latest = dated.groupBy("date_scraped").agg(F.max(page).alias("latest"))
    # One row for each date, so the window over all of them stays small.
    latest = latest.withColumn("previous_date", F.lag("date_scraped").over(Window.orderBy("date_scraped")))
    table = (
        dated.join(latest, "date_scraped")
        .filter(page == F.col("latest"))
        .groupBy("date_scraped", "previous_date", "card_name")
        .agg(F.min(F.struct("rank", "usage_rate")).alias("best"))
        .select("date_scraped", "previous_date", "card_name", "best.*")
    )
    before = table.select(F.col("date_scraped").alias("previous_date"), "card_name", F.col("rank").alias("previous_rank"))
    return table.join(before, ["previous_date", "card_name"], "left").select(
        "date_scraped", "card_name", "usage_rate", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("rank_change")
    )
