"""URL filtering by rules and, where no rule fits, by gradient-boosted trees on lexical features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.samples import bounded_sample
from headway.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Decides the URLs of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: A URL whose host has one of these words between dots and hyphens is an example of a blocked one.
BLOCKED_WORDS = ("ads", "adult", "bets", "betting", "casino", "pills", "porn", "spam", "track", "tracker", "warez", "xxx")
SAMPLE_URLS = 20_000
#: Letters at the end of a host's words whose past verdicts are features; ``^`` marks a word's start.
ENDINGS = (4, 6, 8)
FEATURES = (
    "url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels", "longest_label",
    *(f"ending_{n}" for n in ENDINGS),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def _lexical(urls: DataFrame) -> DataFrame:
    """Features of the columns ``url``, ``host`` and ``path``, but for those of endings."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    letters = F.array_distinct(F.split(host, ""))
    share = lambda c: (F.length(host) - F.length(F.replace(host, c, F.lit("")))) / F.length(host)
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda s, c: s - share(c) * F.log2(share(c)))
    labels = F.split(host, r"\.")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    count = lambda text, what: F.regexp_count(text, F.lit(what))
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length(host),
            "depth": count(F.col("path"), "/[^/]"),
            "digit_ratio": F.coalesce(F.try_divide(count(url, "[0-9]"), F.length(url)), F.lit(0.0)),
            "entropy": F.when(host == "", 0.0).otherwise(entropy),
            "parameters": count(query, "[^&]+"),
            "hyphens": count(host, "-"),
            "labels": F.size(labels),
            "longest_label": F.array_max(F.transform(labels, F.length)),
        }
    )


def word_endings(host: str) -> set[tuple[int, str]]:
    """The last letters of each word between dots and hyphens, with the length asked for."""
    return {(n, f"^{word}"[-n:]) for word in re.split(r"[.-]", host) if word for n in ENDINGS}


def _with_endings(urls: DataFrame, seen: dict[tuple[int, str], tuple[int, int]], known: bool = False) -> DataFrame:
    """Add for each length the highest share of blocked hosts among those that share an ending.

    ``seen`` has the number of blocked and of all example hosts with an ending. If the rows are those
    examples themselves (``known``), each host is left out of its own figures.
    """
    shared = urls.sparkSession.sparkContext.broadcast(seen)

    @F.arrow_udf("array<double>")
    def shares(hosts: pa.Array, blocked: pa.Array) -> pa.Array:
        @cache
        def of(host: str, own: int | None) -> list[float]:
            best = dict.fromkeys(ENDINGS, 0.0)
            for n, ending in word_endings(host):
                bad, total = shared.value.get((n, ending), (0, 0))
                if bad:
                    bad, total = (bad, total) if own is None else (bad - own, total - 1)
                    best[n] = max(best[n], bad / (total + 1))
            return list(best.values())

        return pa.array(map(of, hosts.to_pylist(), blocked.to_pylist()), pa.list_(pa.float64()))

    found = urls.withColumn("endings", shares("host", F.col("blocked") if known else F.lit(None).cast("int")))
    return found.withColumns({f"ending_{n}": F.col("endings")[k] for k, n in enumerate(ENDINGS)})


class UrlModel:
    """Fitted trees and the verdicts on example hosts by ending; without trees all is allowed."""

    def __init__(self, trees: PipelineModel | None, seen: dict[tuple[int, str], tuple[int, int]]):
        self.trees, self.seen = trees, seen

    def blocks(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked``, the trees' verdict, and working columns to ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(False))
        return self.trees.transform(_with_endings(_lexical(urls), self.seen)).withColumn("blocked", F.col("prediction") == 1.0)


def fit_urls(examples: DataFrame, seed: int = 3) -> UrlModel:
    """Fit trees to labelled URLs: columns ``url`` and ``blocked`` (0 or 1), a bounded number of rows.

    Without examples of both kinds the model blocks nothing.
    """
    host, path = url_parts(F.col("url"))
    rows = _lexical(examples.dropna(subset=["url", "blocked"]).select("url", "blocked", host.alias("host"), path.alias("path")))
    hosts = {r.host: r.blocked for r in rows.groupBy("host").agg(F.max("blocked").alias("blocked")).collect()}
    if len(set(hosts.values())) < 2:
        return UrlModel(None, {})
    total = Counter(e for h in hosts for e in word_endings(h))
    bad = Counter(e for h, blocked in hosts.items() if blocked for e in word_endings(h))
    seen = {e: (n, total[e]) for e, n in bad.items()}
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=15, maxDepth=4, stepSize=0.3, seed=seed)
    known = ready.transform(_with_endings(rows, seen, known=True))
    return UrlModel(PipelineModel([ready, trees.fit(known.select("features", F.col("blocked").cast("double")))]), seen)


def example_urls(pages: DataFrame, key: str = "page_id", most: int = SAMPLE_URLS) -> DataFrame:
    """About ``most`` of the pages' URLs, labelled as blocked if their host has a blocked word.

    Blocked hosts are few, and they may share a habit of spelling such as hyphens. So three in four of
    the other URLs get a new site name: a blocked word, or that or their own name with a hyphen and
    random letters. Then hyphens are as common among allowed hosts as among blocked ones.
    """
    around = r"(?s)^(.*?://(?:[^/?#.]+\.)*?)([^/?#.]+)((?:\.[^/?#.]+){1,2}(?:[/?#].*)?)$"
    before, name, after = (F.regexp_extract("url", around, k) for k in (1, 2, 3))
    draw = lambda of, n: F.pmod(F.xxhash64(F.lit(of), "url"), F.lit(n)).cast("int")
    word = F.array(*map(F.lit, BLOCKED_WORDS))[draw("word", len(BLOCKED_WORDS))]
    other = F.translate(F.left(F.md5("url"), F.lit(6)), "0123456789", "ghijklmnop")
    renamed = F.array(name, F.concat_ws("-", name, other), word, F.concat_ws("-", word, other))[draw("form", 4)]

    def blocked(url: Column) -> Column:
        return F.arrays_overlap(F.split(url_parts(url)[0], r"[.-]"), F.array(*map(F.lit, BLOCKED_WORDS)))

    sample = bounded_sample(pages.select(key, "url").dropna(), key, most)
    url = F.when(blocked(F.col("url")) | (name == ""), F.col("url")).otherwise(F.concat(before, renamed, after))
    return sample.select(url.alias("url")).withColumn("blocked", blocked(F.col("url")).cast("int"))


def judge_urls(pages: DataFrame, model: UrlModel, url: str = "url", rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each row.

    Of the rules that fit a URL the longest wins; ``rule`` is its host and path, or null if none fits
    and the trees decide. A null URL has an empty host, which no rule fits. Input columns of these names
    are replaced; repeated rows get the same verdict.
    """
    given = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url))
    # Input columns travel in one of their own, so that no feature can take the name of another.
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in given)).alias("given"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = model.blocks(rows.withColumns({"rule": rule, "verdict": verdict}))
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select("given.*", "host", "path", "rule", verdict.alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = fit_urls(example_urls(pages))
    return judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict")
