"""Decide which URLs to crawl or keep: explicit rules first, then a model of how URLs look.

The model is a logistic regression on hashed character n-grams of host and path.  It is
trained on the driver from a small labelled table; scoring is a sum over a literal array of
weights, inside Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import let
from tidewater.llm.sampling import first_by_hash

#: Hash buckets of the n-grams, and so the number of weights.
BUCKETS = 4096
GRAM = 4
#: At most so many labelled URLs are used for training, chosen by the hash of the URL.
MOST_LABELLED = 3000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url)))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, r"^([^/]*)", 1), upper, lower), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def _grams(host: Column, path: Column) -> Column:
    """The distinct buckets that a URL's n-grams of host and of path fall into."""

    def of(text: Column, kind: str) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(text) - GRAM + 1, F.lit(1)))
        return F.transform(places, lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(text, i, F.lit(GRAM))), F.lit(BUCKETS)).cast("int"))

    wrapped = lambda text: F.concat(F.lit("^"), text, F.lit("$"))
    return F.array_distinct(F.concat(let(wrapped(host), lambda t: of(t, "h")), let(wrapped(path), lambda t: of(t, "p"))))


@dataclass(frozen=True)
class UrlModel:
    """Weights per bucket and a bias; positive sums speak for blocking."""

    weights: tuple[float, ...]
    bias: float

    def score(self, grams: Column) -> Column:
        """The probability that a URL should be blocked."""
        table = F.split(F.lit(" ".join(f"{w:.6g}" for w in self.weights)), " ").cast("array<double>")
        total = F.aggregate(grams, F.lit(self.bias), lambda sum_, g: sum_ + F.get(table, g))
        return 1 / (1 + F.exp(-total))


def train(labelled: DataFrame, steps: int = 300, decay: float = 1e-3) -> UrlModel:
    """Fit the model to a labelled table (url, blocked).

    Rows without a label are ignored, and of more than ``MOST_LABELLED`` distinct rows only the
    first by hash count.  Without any rows the model blocks nothing.
    """
    host, path = split_url(F.col("url"))
    known = labelled.where("blocked is not null").select("url", F.col("blocked").cast("int").alias("y"))
    known = known.withColumn("grams", _grams(host, path))
    rows = first_by_hash(known, F.sha2(F.coalesce("url", F.lit("")), 256), MOST_LABELLED, "url", "y")
    if not rows:
        return UrlModel((0.0,) * BUCKETS, -1.0)
    x, y = np.zeros((len(rows), BUCKETS), np.float32), np.array([r.y for r in rows], np.float32)
    for i, r in enumerate(rows):
        x[i, r.grams] = 1
    # Both labels weigh the same, however few URLs are blocked.
    share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(np.float32)
    weights, bias, speed = np.zeros(BUCKETS, np.float32), 0.0, 4.0 / x.sum(1).mean()
    for _ in range(steps):
        wrong = (1 / (1 + np.exp(-(x @ weights + bias))) - y) * share
        weights -= speed * (x.T @ wrong + decay * weights)
        bias -= speed * float(wrong.sum())
    return UrlModel(tuple(map(float, weights)), float(bias))


def filter_urls(
    pages: DataFrame, model: UrlModel, allow: tuple[str, ...] = (), block: tuple[str, ...] = (), threshold: float = 0.5
) -> DataFrame:
    """Judge the ``url`` of every row: struct columns ``row`` (the input) and ``found``.

    A rule is a host and a path prefix, like ``example.org/news/``.  It fits the host and its
    subdomains where the path starts with the prefix; the longest fitting rule decides (block,
    if an allow rule is as long).  Without one the model does.  ``found`` holds host, path,
    rule, score and verdict (allow or block).  Null or malformed URLs have an empty host and
    path, fit no rule and are judged by the model like others.
    """
    host, path = split_url(F.col("row.url"))
    parts = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    rules = sorted([(r, "block") for r in block] + [(r, "allow") for r in allow], key=lambda r: -len(r[0]))
    rule = verdict = F.lit(None).cast("string")
    for text, decision in reversed(rules):
        name, _, start = text.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + name) & F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    judged = parts.select(
        "row", "host", "path", rule.alias("rule"), verdict.alias("verdict"),
        model.score(_grams(F.col("host"), F.col("path"))).alias("score"),
    )
    guess = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return judged.select("row", F.struct("host", "path", "rule", "score", F.coalesce("verdict", guess).alias("verdict")).alias("found"))
