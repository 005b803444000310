"""URL filtering by given rules, and by rules mined from what those decide.

URLs that a given rule covers are labelled. Frequent pattern growth finds
combinations of URL tokens that come with a label; those with enough support
and confidence become association rules and judge the URLs that no given rule
covers. Each mined rule is listed in an inverted index under its rarest token,
so a URL meets only rules of which it has that token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crownlens.sources.sinks import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host, path and query string; all empty for a null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def given_verdict(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    A rule is a verdict and a host with the beginning of a path. It fits the
    host and its subdomains.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        on_host = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + start)), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """Distinct host labels, path segments and argument names, each marked by its kind; digits count as one ``#``."""

    def marked(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), F.regexp_replace(x, r"\d+", "#")))

    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", F.split(path, "/")), marked("arg:", names))))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``antecedent, verdict, confidence, support, rarest`` from ``tokens, verdict`` rows."""
    baskets = stored(labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items")), "baskets")
    rules = "antecedent array<string>, verdict string, confidence double, support double, rarest string"
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame([], rules)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    # Of an itemset's tokens, the least frequent one is the rule's entry in the index.
    single = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    found = model.associationRules.filter(F.startswith(F.col("consequent")[0], F.lit("verdict:"))).select(
        F.array_sort("antecedent").alias("antecedent"), F.substring(F.col("consequent")[0], len("verdict:") + 1, 1000).alias("verdict"), "confidence", "support"
    )
    entry = found.select("*", F.explode("antecedent").alias("token")).join(single, "token")
    return entry.groupBy("antecedent", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], min_support: float = 0.001, min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """A verdict for every page: by the longest given rule, else by the surest mined one.

    Returns ``page_id, host, path, rule, verdict, mined``. ``rule`` is the given
    rule or null; ``mined`` the token combination that decided, or null. Of the
    mined rules that fit, the one with the highest confidence decides, then the
    one with more support, then the larger one. A URL that nothing fits, such as
    a null one, gets ``default``. Other columns are ignored.
    """
    host, path, query = url_parts(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"))
    read = stored(
        read.select("page_id", "host", "path", given_verdict(F.col("host"), F.col("path"), rules).alias("given"), url_tokens(F.col("host"), F.col("path"), F.col("query")).alias("tokens")),
        "urls",
    )
    learned = stored(mined_rules(read.filter("given is not null").select("tokens", "given.verdict"), min_support, min_confidence), "url-rules")
    baskets = read.filter("given is null").select("tokens").distinct()
    met = baskets.select("tokens", F.explode("tokens").alias("rarest")).join(learned, "rarest").filter(F.size(F.array_except("antecedent", "tokens")) == 0)
    surest = F.max_by(F.struct("verdict", F.col("antecedent").alias("mined")), F.struct("confidence", "support", F.size("antecedent"), "verdict", "antecedent"))
    judged = met.groupBy("tokens").agg(surest.alias("found"))
    return (
        read.join(judged, "tokens", "left")
        .withColumn("found", F.when(F.col("given").isNull(), F.col("found")))
        .select("page_id", "host", "path", "given.rule", F.coalesce("given.verdict", "found.verdict", F.lit(default)).alias("verdict"), "found.mined")
    )
