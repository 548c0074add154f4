import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tollgate.llm.url_filter import RULES, judge_urls, log_ratios, page_verdicts
from tollgate.sources.tables import read_table


def parts(url):
    """Host, path, rule and the rule's verdict, by plain string search."""
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for rule, verdict in RULES:
        name, _, prefix = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + prefix) and (best is None or len(rule) > len(best[0])):
            best = (rule, verdict)
    return host, path, *(best or (None, None))


def test_rules_of_every_page(spark, sf001):
    table = read_table(spark, sf001, "pages")
    pages = {r["page_id"]: r["url"] for r in table.collect()}
    examples = table.select("url", (F.length("url") % 2 == 0).alias("accepted"))
    rows = page_verdicts(spark, sf001, examples).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(pages)
    for r in rows:
        host, path, rule, verdict = parts(pages[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_models_judge_hosts_they_were_not_taught(spark):
    """Made-up addresses of two kinds, whose words are drawn from different syllables; no word or host is in both halves."""
    draw = random.Random(3)
    kinds = {True: ["ka", "lo", "mi", "ren", "tu", "sol", "ve"], False: ["xx", "zaq", "bux", "wiz", "qo", "jek", "yip"]}
    used, urls = set(), []
    while len(urls) < 3000:
        good = len(urls) % 4 > 0
        words = ["".join(draw.choices(kinds[good] + ["an", "er"], k=7)) for _ in range(3)]
        if not used & set(words):
            used |= set(words)
            urls.append((len(urls), f"http://{words[0]}.com/{words[1]}/{words[2]}", good))
    table = spark.createDataFrame(urls, "page_id long, url string, accepted boolean")
    taught, asked = table.where("page_id < 1500"), table.where("page_id >= 1500")
    rows = judge_urls(asked.drop("accepted"), taught.select("url", "accepted")).collect()
    wrong = sum((r["verdict"] == "allow") != urls[r["page_id"]][2] for r in rows)
    assert len(rows) == 1500 and wrong <= 15


def plain_ratios(examples, order=4, trust=2.0, alphabet=100.0):
    """Mean log ratio of each URL by counting every context in plain Python."""
    counts = {kind: Counter() for kind in (True, False)}
    for url, accepted in examples:
        text = "\u0002" * order + url
        for i in range(order, len(text)):
            for n in range(order + 1):
                counts[accepted][text[i - n : i], text[i]] += 1
                counts[accepted][text[i - n : i]] += 1

    def chance(kind, context, char):
        shorter = chance(kind, context[1:], char) if context else 1 / alphabet
        return (counts[kind][context, char] + trust * shorter) / (counts[kind][context] + trust)

    def ratio(url):
        text = "\u0002" * order + url
        steps = [math.log(chance(True, text[i - order : i], text[i]) / chance(False, text[i - order : i], text[i])) for i in range(order, len(text))]
        return sum(steps) / len(steps)

    return ratio


def test_models_equal_plain_counts(spark):
    # Made-up addresses.
    urls = [("news.com/a", True), ("news.com/bb", True), ("win.biz/now", False), ("win.biz/a", False), ("winnews.com/", None), ("other.org/x", None)]
    rows = log_ratios(spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "id long, url string, accepted boolean")).collect()
    expected = plain_ratios([u for u in urls if u[1] is not None])
    assert len(rows) == len(urls)
    for r in rows:
        assert r["log_ratio"] == pytest.approx(expected(urls[r["id"]][0]))


def test_each_fold_is_scored_by_models_of_the_others(spark):
    # Made-up addresses.
    urls = [("news.com/a", True, 0), ("news.org/bb", True, 1), ("win.biz/now", False, 0), ("win.net/a", False, 1), ("winnews.com/", None, None)]
    rows = log_ratios(spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "id long, url string, accepted boolean, fold int"), 2).collect()
    assert len(rows) == len(urls)
    for r in rows:
        url, _, fold = urls[r["id"]]
        assert r["log_ratio"] == pytest.approx(plain_ratios([u[:2] for u in urls if u[1] is not None and (fold is None or u[2] != fold)])(url))


def test_odd_urls(spark):
    # Made-up addresses.
    urls = [None, "", "no scheme", "://", "http://", "HTTP://A.ORG/fr/x?y#z", "http://net", "http://NET/", "http://fakenet/", "http://x.net?a/b", "a://b://c.net/d", "http://org/fr/é\n/𝒳", "http://example.com/de", "x" * 5000 + "://é.net/" + "y" * 20_000]
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string").withColumn("host", F.lit("made up")).withColumn("rule", F.lit(1))
    examples = spark.createDataFrame([(None, True), ("no scheme", False), ("http://a/", None)], "url string, accepted boolean")
    for r in judge_urls(pages, examples).collect():
        host, path, rule, verdict = parts(urls[r["page_id"] % len(urls)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or "allow")
    assert judge_urls(pages.where(F.lit(False)), examples).count() == 0
    accepted_only = judge_urls(pages, pages.select("url", F.lit(True).alias("accepted"))).where("rule is null")
    assert {r["verdict"] for r in accepted_only.collect()} == {"allow"}
