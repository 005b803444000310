"""URL rules against plain Python, and rules mined from their verdicts."""

import random
import re

from crownlens.llm.urls import judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for v, r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, None)


def test_given_rules_and_odd_urls(spark):
    urls = [None, "", "nothing", "http://", "http://X.COM", "http://x.com/", "https://example.com/en/a?x=1", "https://m.WWW.example.com/en/", "http://notexample.com/en/", "http://a.net/es/1#/fr/", "http://a.net?/es/", "http://É.net/fr/", "ftp://com/://", "http://a.org/\n/x?y#z"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, urls[5], "x"), (5, urls[5], "x")], "page_id long, url string, rule string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        host, path, rule, verdict = plain(urls[5 if r.page_id is None else r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict is None or r.verdict == verdict
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_judge_what_no_given_rule_covers(spark):
    rng = random.Random(3)
    urls = [f"http://{rng.choice('abc')}.net/{rng.choice(['es', 'fr'])}/{rng.choice(['casino', 'bet'])}/{i}" for i in range(100)]
    urls += [f"http://{rng.choice('abc')}.shop.com/{rng.choice(['news', 'help'])}/{i}" for i in range(300)]
    urls += ["http://a.org/casino/7", "http://a.org/news/8", "http://q.org/other"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert (got[400].rule, got[400].verdict) == (None, "block") and "path:casino" in got[400].mined
    assert (got[401].verdict, got[402].verdict) == ("allow", "allow") and "path:news" in got[401].mined
