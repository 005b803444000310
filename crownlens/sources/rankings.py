"""Outside card-usage rankings: HTML page snapshots and a ranking feed.

Page extraction parses each stored snapshot with the standard library's
``html.parser`` inside ``mapInPandas``: pages are independent, so the work is
spread over tasks and no page leaves its executor.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crownlens.operators.cleaning import strip_blanks

NUMBER = re.compile(r"[-+]?\d+(?:\.\d+)?")


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list[_Node | str] = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def all_text(self) -> str:
        return "".join(c if isinstance(c, str) else c.all_text() for c in self.children)

    def walk(self):
        yield self
        for c in self.children:
            if not isinstance(c, str):
                yield from c.walk()


class _TreeBuilder(HTMLParser):
    VOID = {"img", "br", "hr", "meta", "link", "input", "source", "area", "base", "col", "embed", "wbr"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in self.VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _card_elements(root: _Node) -> list[_Node]:
    nodes = list(root.walk())
    selectors = [
        lambda n: n.tag == "div" and "ui__mediumCard" in n.classes(),
        lambda n: n.tag == "div" and "card" in n.classes(),
        lambda n: n.tag == "a" and "ui__mediumCard" in n.classes(),
        lambda n: n.tag == "a" and "/cards/" in n.attrs.get("href", ""),
    ]
    for sel in selectors:
        found = [n for n in nodes if sel(n)]
        if found:
            return found
    return []


def _first(el: _Node, pred) -> _Node | None:
    for n in el.walk():
        if n is not el and pred(n):
            return n
    return None


def _card_name(el: _Node) -> str | None:
    for pred in (
        lambda n: "ui__mediumCard__name" in n.classes(),
        lambda n: "card__name" in n.classes(),
        lambda n: "name" in (n.attrs.get("class") or ""),
    ):
        hit = _first(el, pred)
        if hit is not None:
            text = hit.all_text().strip()
            if text:
                return text
    img = _first(el, lambda n: n.tag == "img" and n.attrs.get("alt"))
    if img is not None:
        alt = img.attrs["alt"].strip()
        return alt or None
    return None


def _usage(el: _Node) -> float | None:
    hit = _first(el, lambda n: "ui__mediumCard__count" in n.classes())
    if hit is None:
        hit = _first(el, lambda n: any(w in (n.attrs.get("class") or "") for w in ("usage", "percent", "count")))
    if hit is None:
        return None
    m = NUMBER.search(hit.all_text())
    return float(m.group(0)) if m else None


def parse_ranking_page(html: str) -> list[tuple[int, str, float | None]]:
    """(rank, card name, usage) for each named card element of one page."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    out = []
    for pos, el in enumerate(_card_elements(builder.root), start=1):
        name = _card_name(el)
        if name:
            out.append((pos, name, _usage(el)))
    return out


def extract_page_rankings(pages: DataFrame) -> DataFrame:
    """Card usage rankings from stored HTML snapshots, one row per named card element."""

    def parse(batches):
        for pdf in batches:
            rows = []
            for pid, html in zip(pdf["page_id"], pdf["html"]):
                for rank, name, usage in parse_ranking_page(html):
                    rows.append((int(pid), rank, name, usage))
            yield pd.DataFrame(rows, columns=["page_id", "rank", "card_name", "usage_rate"]).astype(
                {"page_id": "int64", "rank": "int32", "usage_rate": "float64"}
            )

    return pages.select("page_id", "html").mapInPandas(parse, "page_id bigint, rank int, card_name string, usage_rate double")


def clean_rankings(feed: DataFrame, fallback: DataFrame, as_of) -> DataFrame:
    """The card ranking table from the outside feed, else from battle-derived rankings.

    Keeps one row per trimmed name (lowest rank, NULL last, then lowest entry),
    reads the usage text as a number (NULL when it is not one), and stamps the
    true source and the ``as_of`` date.
    """
    named = feed.filter(F.col("card_name").isNotNull()).withColumn("card_name", strip_blanks(F.col("card_name")))
    key = F.struct(F.coalesce(F.col("rank"), F.lit(2**31 - 1)).alias("r"), F.col("rank").isNull().alias("n"), F.col("entry_id"))
    best = named.groupBy("card_name").agg(F.min_by(F.struct("rank", "usage_rate"), key).alias("b"))
    usage = F.col("b.usage_rate")
    from_feed = best.select(
        "card_name",
        F.when(usage.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"), usage.try_cast("double")).alias("usage_rate"),
        F.col("b.rank").cast("int").alias("rank"),
        F.lit(as_of).cast("date").alias("date_scraped"),
        F.lit("feed").alias("source"),
    )
    computed = fallback.select(
        "card_name",
        F.col("usage_rate").cast("double"),
        F.col("rank").cast("int"),
        F.lit(as_of).cast("date").alias("date_scraped"),
        F.lit("computed").alias("source"),
    )
    if from_feed.isEmpty():
        return computed
    return from_feed
