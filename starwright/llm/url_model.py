"""URL filtering by rules and, where no rule fits, by two character models.

Rules such as ``example.net/en/`` accept or reject hosts with all their
subdomains below a path.  The URLs they decide are the examples from which one
Markov model of accepted and one of rejected URLs are learned.  Both are of
variable order: the probability of a character after the longest context is
smoothed with the one after the next shorter context, down to an even spread
over ``ALPHABET`` characters:

    p_k(c | context) = (count(context, c) + MASS * p_{k-1}(c)) / (count(context) + MASS)

A URL's score is the difference of its log-likelihoods per character.  A fifth of
the examples is not learned from; the threshold lies between the mean scores of
its accepted and rejected URLs, in proportion to their spreads.

Equal URLs count with their number but are cut into characters once, and what
is joined are distinct (context, character) windows, so a URL or host that
fills a large part of the table adds next to nothing.  The windows that most URLs
share, such as those of ``http://``, are looked up in a table of ``COMMON`` rows that
every task has; any other window stands in a small part of the URLs.

Defined results: host and path of a NULL URL or one without ``://`` are
empty; without examples of one kind every URL scores about 0, and without any in
the fifth set aside the threshold is 0.  Other columns are not read; repeated
rows are all kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
ALPHABET = 256
MASS = 2.0
# Windows whose scores are sent to every task: the most frequent ones.
COMMON = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str]  # ("allow" or "block", host/path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL, both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (verdict, rule), or NULL."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def character_windows(urls: DataFrame, order: int) -> DataFrame:
    """One row per character of each ``url``: its last ``order`` characters and itself.

    The text starts after a line break, which also closes it.
    """
    text = F.concat(F.lit("\n"), F.col("url"), F.lit("\n"))
    place = F.col("place")
    context = F.substring(text, F.greatest(F.lit(1), place - order), F.least(F.lit(order), place - 1))
    return urls.withColumn("place", F.explode(F.sequence(F.lit(2), F.length(text)))).select(
        *urls.columns, context.alias("context"), F.substring(text, place, F.lit(1)).alias("next")
    )


def window_scores(windows: DataFrame) -> DataFrame:
    """Log-likelihood difference (``gain``) of every distinct (context, next) window, and its number of URLs.

    ``windows`` has context, next and the counts accepted and rejected.
    """
    kinds = ("accepted", "rejected")
    counts = [F.sum(k).alias(k) for k in kinds]
    counted = windows.groupBy("context", "next").agg(F.count("*").alias("urls"), *counts).checkpoint()
    # Every window with its contexts from the longest to the empty one.
    lengths = F.explode(F.sequence(F.lit(0), F.length("context")))
    suffixes = counted.withColumn("k", lengths).withColumn("suffix", F.right("context", F.col("k")))
    pairs = suffixes.groupBy("suffix", "next").agg(*[F.sum(k).alias(k) for k in kinds])
    after = Window.partitionBy("suffix")
    model = pairs.select(
        "suffix", "next", *[F.struct(F.col(k).alias("n"), F.sum(k).over(after).alias("of")).alias(k) for k in kinds]
    )
    levels = (
        suffixes.select("context", "next", "urls", "k", "suffix")
        .join(model, ["suffix", "next"])
        .groupBy("context", "next", "urls")
        .agg(F.array_sort(F.collect_list(F.struct("k", *kinds))).alias("levels"))
    )

    def likelihood(kind: str) -> Column:
        return F.aggregate(
            "levels",
            F.lit(1.0 / ALPHABET),
            lambda p, level: (level[kind]["n"] + MASS * p) / (level[kind]["of"] + MASS),
        )

    return levels.select("context", "next", "urls", (F.log(likelihood("accepted")) - F.log(likelihood("rejected"))).alias("gain"))


def set_aside(url: Column) -> Column:
    """Whether an example serves to find the threshold instead of the models."""
    return F.pmod(F.xxhash64(url), F.lit(5)) == 0


def url_scores(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """Score of every distinct ``url`` (with accepted and rejected counts), per character."""
    windows = character_windows(urls, order)
    learned = [F.when(set_aside(F.col("url")), 0).otherwise(F.col(k)).alias(k) for k in ("accepted", "rejected")]
    gains = window_scores(windows.select("context", "next", *learned)).checkpoint()
    window = ["context", "next"]
    common = gains.orderBy(F.col("urls").desc(), *window).limit(COMMON).select(*window, F.col("gain").alias("common"))
    looked_up = windows.join(F.broadcast(common), window, "left")
    rest = looked_up.where("common is null").drop("common").join(gains.drop("urls"), window)
    return (
        looked_up.where("common is not null").withColumnRenamed("common", "gain").unionByName(rest)
        .groupBy("url")
        .agg(F.avg("gain").alias("score"), F.first("accepted").alias("accepted"), F.first("rejected").alias("rejected"))
    )


def threshold(scores: DataFrame) -> DataFrame:
    """One row whose ``threshold`` separates the scores of the examples."""

    def spread(kind: str) -> tuple[Column, Column]:
        n, x = F.sum(kind), F.sum(F.col(kind) * F.col("score"))
        square = F.sum(F.col(kind) * F.col("score") * F.col("score"))
        mean = F.try_divide(x, n)
        return mean, F.sqrt(F.greatest(F.lit(0.0), F.try_divide(square, n) - mean * mean)) + F.lit(1e-6)

    (high, wide), (low, narrow) = spread("accepted"), spread("rejected")
    return scores.agg(F.coalesce((high * narrow + low * wide) / (wide + narrow), F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", order: int = ORDER) -> DataFrame:
    """Host, path, fitting rule (or NULL), verdict and score of every URL."""
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(key), F.coalesce(F.col(url), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    counts = [F.count_if(F.col("match.verdict") == v).alias(k) for v, k in (("allow", "accepted"), ("block", "rejected"))]
    scored = url_scores(rows.groupBy("url").agg(*counts), order).checkpoint()
    scored = scored.crossJoin(F.broadcast(threshold(scored.where(set_aside(F.col("url")))))).select("url", "score", "threshold")
    by_model = F.when(F.coalesce(F.col("score") >= F.col("threshold"), F.lit(True)), "allow").otherwise("block")
    return rows.join(scored, "url", "left").select(
        key, "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(F.col("match.verdict"), by_model).alias("verdict"), "score",
    )
