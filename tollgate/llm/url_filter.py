"""URL filtering by rules and by two character language models, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.tables import SMALL_ROWS
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Characters of context in the longest model; every shorter context is a model too.
ORDER = 4
#: How many characters' worth of trust a shorter context has when a longer one is rarely seen.
BACKOFF = 2.0
#: Characters that a URL may hold, for a character never seen.
ALPHABET = 100.0
#: Parts of the examples' hosts. Each part is scored by models that learned from all others.
FOLDS = 5
START = "\u0002" * ORDER

#: Host and path prefix with its verdict. A host stands for its subdomains too.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query, fragment or end, with A to Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host and path prefix fit, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_windows(urls: DataFrame) -> DataFrame:
    """``urls`` with a row per character of ``url``: the character after its ``ORDER`` before it, as ``gram``."""
    chars = urls.where("length(url) > 0").withColumn("chars", F.split(F.concat(F.lit(START), F.lower("url")), ""))
    places = F.sequence(F.lit(1), F.size("chars") - ORDER)
    grams = F.transform(places, lambda at: F.array_join(F.slice("chars", at, ORDER + 1), ""))
    return chars.select(*urls.columns, F.explode(grams).alias("gram"))


def gram_ratios(counts: DataFrame, models: int = 1) -> DataFrame:
    """The log of how much likelier the accepting model finds each gram's last character, as ``ratio_<i>`` for each of so many pairs of models.

    ``counts`` has each gram once, with how often it is in ``accepted_<i>`` and in ``rejected_<i>`` URLs of pair i.  A character's
    probability after a context is its share there, blended with its probability after the
    context without its first character; rare contexts lean on the shorter one.  Every join and window has at most
    one row per character of the alphabet and key.
    """
    kinds = [f"{kind}_{i}" for i in range(models) for kind in ("accepted", "rejected")]
    levels = [counts]
    for _ in range(ORDER):
        levels.append(levels[-1].groupBy(F.substring("gram", 2, ORDER).alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds]))
    shorter = None
    for n, level in enumerate(reversed(levels)):
        among = Window.partitionBy(F.substring("gram", 1, n))
        level = level.select("*", *[F.sum(k).over(among).alias(f"among_{k}") for k in kinds])
        if shorter is None:
            level = level.select("*", *[F.lit(1 / ALPHABET).alias(f"before_{k}") for k in kinds])
        else:
            level = level.withColumn("end", F.substring("gram", 2, ORDER)).join(shorter.toDF("end", *[f"before_{k}" for k in kinds]), "end")
        blended = [((F.col(k) + F.lit(BACKOFF) * F.col(f"before_{k}")) / (F.col(f"among_{k}") + F.lit(BACKOFF))).alias(k) for k in kinds]
        shorter = level.select("gram", *blended)
    return shorter.select("gram", *[(F.log(f"accepted_{i}") - F.log(f"rejected_{i}")).alias(f"ratio_{i}") for i in range(models)])


def log_ratios(urls: DataFrame, folds: int = 0) -> DataFrame:
    """``id`` and mean ``log_ratio`` over the characters of every URL that has any.

    ``urls`` has ``id``, ``url`` and ``accepted``, which is null for URLs that the models don't learn from.  With ``folds``, it also
    has ``fold`` (from 0): such a URL is scored by models that learned from all other folds, and one whose fold is null by models that
    learned from all.  Counts are exact, in a table that grows with the URLs.
    """
    if not folds:
        urls = urls.withColumn("fold", F.lit(None).cast("int"))
    learned = []
    for i in range(folds + 1):  # the last pair of models leaves out no fold
        other = ~F.col("fold").eqNullSafe(i)
        learned += [F.count_if(F.col("accepted") & other).alias(f"accepted_{i}"), F.count_if(~F.col("accepted") & other).alias(f"rejected_{i}")]
    ratios = checkpointed(gram_ratios(checkpointed(url_windows(urls).groupBy("gram").agg(*learned)), folds + 1))
    few = ratios.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    windows = url_windows(urls).select("id", "fold", "gram")
    own = F.col(f"ratio_{folds}")
    for i in range(folds):
        own = F.when(F.col("fold") == i, F.col(f"ratio_{i}")).otherwise(own)
    return windows.join(F.broadcast(ratios) if few else ratios, "gram").groupBy("id").agg(F.avg(own).alias("log_ratio"))


def best_threshold(held_out: DataFrame) -> float:
    """The ``log_ratio`` that best parts accepted from rejected URLs, each scored by models that did not learn from it.

    Scores are counted in steps of 0.01, so the work left for the driver has a fixed size.  Nothing is below it without URLs of both
    kinds, or if no value parts them better than chance.
    """
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.col("log_ratio"))), 2)
    rows = held_out.groupBy(step.alias("score")).agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("score").collect()
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    threshold = float("-inf")
    if good and bad:
        below_good = below_bad = 0
        best = 0.0
        for r, after in zip(rows, [*rows[1:], rows[-1]]):
            below_good, below_bad = below_good + r["good"], below_bad + r["bad"]
            right = below_bad / bad - below_good / good
            if right > best:
                best, threshold = right, (r["score"] + after["score"]) / 2
    return threshold


def judge_urls(pages: DataFrame, examples: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Every page's ``host``, ``path``, ``rule``, ``verdict`` and ``log_ratio``.

    The longest fitting rule decides.  Without one, a URL is blocked if its mean log ratio is at or
    below the calibrated threshold.  The models read host and path, and learn from all ``examples`` (``url``, and ``accepted``: whether it was).
    All of them set the threshold too: for that, each is scored by models that learned from other hosts.  Null URLs and those without
    ``://`` have an empty host and path, and are allowed.  So is everything without a rule if the examples lack accepted or
    rejected ones.  URLs that occur as both teach both models.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("url", F.concat("host", "path"))
    host = url_host(F.col("url"))
    taught = examples.where((host != "") & F.col("accepted").isNotNull()).select(
        F.concat(host, url_path(F.col("url"))).alias("url"), "accepted", F.pmod(F.xxhash64(host), F.lit(FOLDS)).cast("int").alias("fold")
    ).distinct()
    asked = urls.select("url", F.lit(None).cast("boolean").alias("accepted"), F.lit(None).cast("int").alias("fold")).distinct()
    known = checkpointed(taught.unionByName(asked).withColumn("id", F.monotonically_increasing_id()))
    scores = log_ratios(known, FOLDS)
    scored = checkpointed(known.join(scores, "id", "left").select("url", "accepted", F.coalesce("log_ratio", F.lit(0.0)).alias("log_ratio")))
    threshold = best_threshold(scored.where("accepted is not null"))
    judged = urls.join(scored.where("accepted is null").select("url", "log_ratio"), "url").withColumn("fitting", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when((F.col("host") != "") & (F.col("log_ratio") <= F.lit(threshold)), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fitting.rule").alias("rule"), F.coalesce("fitting.verdict", own).alias("verdict"), "log_ratio")


def page_verdicts(spark: SparkSession, tables_dir: str, examples: DataFrame) -> DataFrame:
    """Every page's URL with the rule that fits it and whether it may be crawled."""
    return judge_urls(read_table(spark, tables_dir, "pages"), examples)
