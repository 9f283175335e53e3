"""Allow or block URLs by curated rules and, beyond them, by mined token combinations.

Pages that a curated rule decides are the labels.  FP-growth finds combinations
of URL tokens that occur with the label ``block``; rules with enough support
and confidence, from several sites, then judge the pages that no curated rule
covers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import saved
from plenaria.session import bounded_broadcast

LABEL = "verdict="


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z as a-z."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits, as a struct, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda each: len(each[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host and the path, marked by where they stand."""
    hosts = F.transform(F.split(host, r"\."), lambda part: F.concat(F.lit("host:"), part))
    paths = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("path:"), part))
    return F.array_distinct(F.filter(F.concat(hosts, paths), lambda token: ~token.isin("host:", "path:")))


def mined_rules(labelled: DataFrame, least_support: float, least_pages: int, least_confidence: float) -> DataFrame:
    """Token combinations (``tokens``) that mean ``block``, each under its rarest token (``token``).

    A combination needs the given share of the labelled pages and that many pages.
    """
    least_support = min(1.0, max(least_support, least_pages / max(1, labelled.count())))
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "verdict")).alias("items"))
    model = FPGrowth(minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", LABEL + "block"))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), "confidence")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    each = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(single, "token")
    return each.groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))


def site(host: Column) -> Column:
    """The last two parts of a host, which its subdomains share."""
    return F.substring_index(host, ".", -2)


def fitting_combinations(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """URLs (with ``tokens``) beside every mined combination that they hold in full (``wanted``)."""
    index = bounded_broadcast(mined.withColumnRenamed("tokens", "wanted"))
    hits = urls.withColumn("token", F.explode("tokens")).join(index, "token")
    return hits.where(F.size(F.array_except("wanted", "tokens")) == 0)


def backed_by_sites(mined: DataFrame, labelled: DataFrame, least_sites: int) -> DataFrame:
    """The combinations that mean ``block`` on at least ``least_sites`` sites.

    One site's blocked section says nothing about like-named sections elsewhere.
    """
    blocked = labelled.where("verdict = 'block'").select("tokens", "site").distinct()
    sites = fitting_combinations(blocked, mined).groupBy("wanted").agg(F.count_distinct("site").alias("sites"))
    return mined.join(sites.where(F.col("sites") >= least_sites).select(F.col("wanted").alias("tokens")), "tokens", "left_semi")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    least_support: float = 0.002,
    least_pages: int = 10,
    least_confidence: float = 0.9,
    least_sites: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to pages with a ``url``.

    A curated rule fits its host and all subdomains if the path starts with the
    rule's; the longest one decides.  Pages without a rule are blocked if a
    mined combination fits (``confidence`` is that of the surest one) and else
    allowed; a combination needs blocked pages of ``least_sites`` sites.  A null or malformed URL has an empty host and path and is
    allowed; repeated rows get equal verdicts.  Columns of these names in the
    input are replaced.
    """
    parsed = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    parsed = parsed.withColumn("_rule", _fitting_rule(rules, F.col("host"), F.col("path")))
    urls = parsed.select("host", "path", "_rule").withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = urls.where("_rule is not null").select("tokens", site(F.col("host")).alias("site"), F.col("_rule.verdict").alias("verdict"))
    labelled = saved(known, "labelled-urls")
    open_urls = urls.where("_rule is null").select("host", "path", "tokens").distinct()
    if labelled.isEmpty():
        fired = open_urls.select("host", "path", F.lit(None).cast("double").alias("confidence")).limit(0)
    else:
        mined = saved(mined_rules(labelled, least_support, least_pages, least_confidence), "url-rules")
        mined = saved(backed_by_sites(mined, labelled, least_sites), "backed-url-rules")
        fired = fitting_combinations(open_urls, mined).groupBy("host", "path").agg(F.max("confidence").alias("confidence"))
    # Pages with a curated rule or without a host match nothing; they stay out of the join, where one key would gather them.
    parsed, searched = parsed.drop("confidence"), F.col("_rule").isNull() & (F.col("host") != "")
    judged = parsed.where(searched).join(fired, ["host", "path"], "left")
    judged = judged.unionByName(parsed.where(~searched).withColumn("confidence", F.lit(None).cast("double")))
    confidence = F.when(F.col("_rule").isNull(), F.col("confidence"))
    verdict = F.coalesce("_rule.verdict", F.when(confidence.isNotNull(), "block").otherwise("allow"))
    names = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict", "confidence")]
    return judged.select(
        *names, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), confidence.alias("confidence")
    )
