"""URL filtering by host rules and by association rules mined from labelled URLs.

Listed rules decide the hosts they name. The URLs they decide are the labelled
sample from which combinations of URL tokens that go with one verdict are
mined. Mined rules with enough support and confidence decide the rest, found
through an index from token to rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import import_on_workers, saved

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9


class HostRule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """Fits a URL with a token of every group. Where rules were mined, the tokens of a group never occurred apart."""

    groups: tuple[tuple[str, ...], ...]
    verdict: str
    confidence: float
    support: float


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case (A to Z only); empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered), none)


def tokens(host: Column, path: Column) -> Column:
    """What the mined rules are made of: the labels of the host and the parts of the path that aren't numbers."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x))
    parts = F.filter(F.split(path, "/"), lambda x: x.rlike("[^0-9]"))
    return F.array_distinct(F.concat(labels, F.transform(parts, lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))))


def grouped_tokens(labelled: DataFrame, min_support: float) -> DataFrame:
    """verdict and ``groups`` of each URL: its frequent tokens, those that always occur together as one array.

    One long path that many URLs share is a single group, not a combination
    for each selection of its parts.
    """
    urls = saved(labelled.select("tokens", "verdict").withColumn("url", F.monotonically_increasing_id()))
    each = urls.select("url", F.explode("tokens").alias("token"))
    # Tokens of the same URLs have equal counts and equal sums of the URLs' hashes.
    counts = each.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.xxhash64("url").cast("decimal(38,0)")).alias("where"))
    frequent = counts.filter(F.col("n") >= min_support * urls.count())  # as many as a URL's tokens over the support at most
    groups = frequent.groupBy("n", "where").agg(F.sort_array(F.collect_list("token")).alias("group"))
    first = groups.select(F.col("group")[0].alias("token"), "group")
    own = each.join(F.broadcast(first), "token").groupBy("url").agg(F.sort_array(F.collect_list("group")).alias("own"))
    return urls.join(own, "url", "left").select("verdict", F.coalesce("own", F.array().cast("array<array<string>>")).alias("groups"))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[TokenRule]:
    """Rules from ``labelled`` (tokens, verdict), without those that a more general rule of the same confidence covers.

    Combinations of groups are counted by their length. One grows only if its
    URLs differ in verdict and are fewer than those of each part of it: the
    rules of all others are covered by shorter ones. So a URL may be in any
    number of groups, and nested folders, for one, give no combinations.
    """
    items = F.transform("groups", lambda g: F.array_join(g, "\n")).alias("items")
    urls = saved(grouped_tokens(labelled, min_support).groupBy("verdict", items).agg(F.count("*").alias("n")))
    totals = {r.verdict: r.n for r in urls.groupBy("verdict").agg(F.sum("n").alias("n")).collect()}
    total, verdicts = sum(totals.values()), sorted(totals)
    rules: list[TokenRule] = []
    found = urls.withColumn("set", F.explode(F.transform("items", lambda x: F.array(x))))
    growing = None
    while verdicts:
        counted = with_counts(found, verdicts).filter(F.array_max("hits") >= min_support * total)
        counted = saved(counted.withColumn("best", F.array_repeat(F.lit(0.0), len(verdicts))) if growing is None else below_parts(counted, growing, len(verdicts)))
        for i, verdict in enumerate(verdicts):
            hits, confidence = F.col("hits")[i], F.col("confidence")[i]
            fit = (hits >= min_support * total) & (confidence >= min_confidence) & (confidence > F.col("best")[i])
            rules += [TokenRule(tuple(tuple(x.split("\n")) for x in r.set), verdict, r.c, r.h / total) for r in counted.filter(fit).select("set", confidence.alias("c"), hits.alias("h")).collect()]
        growing = counted.filter(F.array_max("hits") < F.col("n"))
        if growing.isEmpty():
            break
        longer = F.transform(F.filter("items", lambda x: x > F.element_at("set", -1)), lambda x: F.array_append("set", x))
        found = found.join(growing.select("set"), "set").withColumn("set", F.explode(longer))
    return rules


def with_counts(found: DataFrame, verdicts: Sequence[str]) -> DataFrame:
    """Each ``set`` with its URLs ``n``, and by verdict their number ``hits`` and share ``confidence``."""
    hits = F.array(*(F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)) for v in verdicts))
    counted = found.groupBy("set").agg(F.sum("n").alias("n"), hits.alias("hits"))
    return counted.withColumn("confidence", F.transform("hits", lambda h: h / F.col("n")))


def below_parts(counted: DataFrame, growing: DataFrame, verdicts: int) -> DataFrame:
    """The sets whose parts of one group less are all in ``growing`` and have more URLs, with the ``best`` confidence of any part."""
    parts = counted.withColumn("part", F.explode(F.transform("set", lambda x: F.array_except("set", F.array(x)))))
    known = growing.select(F.col("set").alias("part"), F.col("n").alias("part_n"), F.zip_with("best", "confidence", lambda a, b: F.greatest(a, b)).alias("part_best"))
    best = F.array(*(F.max(F.col("part_best")[i]) for i in range(verdicts)))
    whole = parts.join(known, "part").groupBy("set", "n", "hits", "confidence").agg(F.count("*").alias("parts"), F.min("part_n").alias("least"), best.alias("best"))
    return whole.filter((F.col("parts") == F.size("set")) & (F.col("least") > F.col("n"))).drop("parts", "least")


def mined_verdict(found: Column, rules: Sequence[TokenRule], otherwise: str = "allow") -> Column:
    """The verdict of the most confident rule that fits the tokens in ``found``."""
    index: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for i, rule in enumerate(rules):
        for k, group in enumerate(rule.groups):
            for token in group:
                index[token].append((i, k))

    def decide(own: list[str]) -> str:
        hits: dict[int, set[int]] = defaultdict(set)
        for token in own:
            for i, group in index.get(token, ()):
                hits[i].add(group)
        fired = [rules[i] for i, groups in hits.items() if len(groups) == len(rules[i].groups)]
        return max(fired, key=lambda r: (r.confidence, r.support, r.groups)).verdict if fired else otherwise

    @F.arrow_udf("string")
    def verdict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decide(own or []) for own in batch.to_pylist()], pa.string())

    return verdict(found)


def judged(pages: DataFrame, rules: Sequence[HostRule], min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, into: str = "url_verdict") -> DataFrame:
    """``pages`` with a struct column ``into`` for ``url``: host, path, the listed rule or null, and the verdict.

    Null URLs and those without ``://`` have an empty host and path, which no
    listed rule fits. URLs that no rule of either kind fits are allowed.
    """
    import_on_workers(pages.sparkSession)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    split = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path")))
    listed = listed_rule(F.col(into)["host"], F.col(into)["path"], rules)
    split = split.withColumn(into, F.struct(f"{into}.*", listed.alias("listed"), tokens(F.col(into)["host"], F.col(into)["path"]).alias("tokens")))
    labelled = split.select(F.col(into)["tokens"].alias("tokens"), F.col(into)["listed"]["verdict"].alias("verdict")).filter("verdict is not null")
    c = F.col(into)
    verdict = F.coalesce(c["listed"]["verdict"], mined_verdict(c["tokens"], mine(labelled, min_support, min_confidence)))
    return split.withColumn(into, F.struct(c["host"].alias("host"), c["path"].alias("path"), c["listed"]["rule"].alias("rule"), verdict.alias("verdict")))
