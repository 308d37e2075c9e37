"""Block or allow pages by their URL: explicit rules first, mined token patterns for the rest.

An explicit rule names a host and a path prefix; it fits the host and its subdomains, and the
longest fitting rule decides. Its decisions label the URLs it fits. FP-growth over the labelled URLs
then finds combinations of URL tokens that nearly always come with one decision, and these decide for
URLs without a rule; the surest pattern wins, and a URL without any pattern is allowed. Patterns are
looked up by their rarest token, so a URL is held only against patterns that share one with it.

A NULL URL, or one without "://", has an empty host and path. Repeated rows are judged row by row.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the labelled URLs that must hold a pattern, and share of those that must have its decision.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.95
_DECISION = "decision="


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(whole, pattern, 1), upper, lower), F.regexp_extract(whole, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: host labels, path words and query parameter names."""

    def marked(kind: str, words: Column) -> Column:
        return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(kind), w))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    words = F.split(F.lower(path), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", words), marked("query:", names)))


def mine_patterns(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[dict]:
    """Token combinations that foretell a decision, from columns ``tokens`` and ``decision``.

    Rows without a decision say nothing about one and count neither for nor against a pattern. The
    support bound limits the patterns' number: they hold only tokens that a fixed share of URLs has.
    """
    label = F.array(F.concat(F.lit(_DECISION), "decision"))
    baskets = labelled.filter(F.col("decision").isNotNull()).select(F.concat("tokens", label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    single = {r["items"][0]: r["freq"] for r in model.freqItemsets.filter(F.size("items") == 1).collect()}
    sure = model.associationRules.filter(F.startswith(F.col("consequent")[0], F.lit(_DECISION))).select("antecedent", "consequent", "confidence").collect()
    found = sorted((sorted(r.antecedent), r.consequent[0].removeprefix(_DECISION), r.confidence) for r in sure)
    # A longer pattern adds nothing to a shorter one that decides the same at least as surely.
    kept: list[tuple] = []
    for tokens, verdict, confidence in sorted(found, key=lambda f: len(f[0])):
        if not any(v == verdict and c >= confidence and set(t) <= set(tokens) for t, v, c in kept):
            kept.append((tokens, verdict, confidence))
    return [{"key": min(t, key=lambda x: (single.get(x, 0), x)), "tokens": t, "verdict": v, "confidence": c} for t, v, c in kept]


def pattern_verdict(tokens: Column, patterns: list[dict]) -> Column:
    """The decision of the surest pattern whose tokens all occur; NULL if there is none."""
    index: dict[str, list] = {}
    for p in patterns:
        index.setdefault(p["key"], []).append({k: p[k] for k in ("confidence", "verdict", "tokens")})
    kind = "map<string, array<struct<confidence double, verdict string, tokens array<string>>>>"
    table = F.from_json(F.lit(json.dumps(index)), kind)
    near = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(table, t)), lambda x: x.isNotNull()))
    whole = F.filter(near, lambda p: F.size(F.array_except(p["tokens"], tokens)) == 0)
    return F.array_max(F.transform(whole, lambda p: F.struct(p["confidence"], p["verdict"])))["verdict"]


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    patterns = mine_patterns(rows.select("tokens", F.col("found.verdict").alias("decision")))
    mined = pattern_verdict(F.col("tokens"), patterns)
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", mined, F.lit("allow")).alias("verdict"))
