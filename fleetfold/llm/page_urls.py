"""Filtering of pages by URL rules and by the reputation of their host.

A host's share of bad pages is estimated by empirical Bayes: labelled outcomes are beta-binomial
around the share of the registered domain, that around the public suffix's, and that around the
whole corpus's. How strongly a level pulls its members towards it is fitted to how much they
differ. A host is blocked when the lower bound of its posterior share is above a limit, so a few
bad pages on a little-known host are not enough.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, functions as F

# Host, path and verdict; a rule holds for the host's subdomains too.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Some public suffixes of two labels under which names are registered; others are taken to have one label.
# Callers can pass the full public list.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.in",
                      "co.jp", "ne.jp", "or.jp", "co.kr", "co.nz", "co.za", "com.ar", "com.br",
                      "com.cn", "com.mx", "com.tr", "com.tw")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(host: Column, path: Column, rules, pick) -> Column:
    """``pick(rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
        found = F.when(fits, F.lit(pick(rule))).otherwise(found)
    return found


def _levels(host: Column, suffixes: Collection[str]) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, port and user name left aside."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"(:[0-9]*)?\.?$", "")
    labels = F.split(name, r"\.")
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = tail(2).isin(*suffixes)
    return F.when(long, tail(3)).otherwise(tail(2)), F.when(long, tail(2)).otherwise(tail(1))


def _strength(groups: DataFrame, mean: str) -> float:
    """How many labelled pages the prior counts for, from the spread of ``bad`` of ``labelled``
    around ``mean`` beyond what chance gives (method of moments)."""
    m, n, k = F.col(mean), F.col("labelled"), F.col("bad")
    row = groups.agg(F.sum((k - n * m) ** 2 - n * m * (1 - m)), F.sum(n * (n - 1) * m * (1 - m))).first()
    alike = (row[0] or 0.0) / row[1] if row[1] else 0.0
    return 1 / min(max(alike, 1e-3), 0.5) - 1


def host_reputation(pages: DataFrame, z: float = 1.645, suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Per ``host`` of ``pages`` (``host``, and ``bad``: 1, 0, or null where a page has no label):
    ``labelled``, ``bad_share`` (posterior mean) and ``bad_at_least`` (its lower bound, ``z``
    standard deviations down). A host without labels has its domain's estimate.

    A domain is pulled towards the rest of its suffix, and a host towards the rest of its domain: no
    group's own pages count in what it is pulled towards. ``suffixes``: public ones of two labels."""
    domain, suffix = _levels(F.col("host"), suffixes)
    known = (pages.groupBy("host").agg(F.count("bad").alias("labelled"),
                                       F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
             .withColumns({"domain": domain, "suffix": suffix}).checkpoint())
    whole = known.agg(F.sum("bad"), F.sum("labelled")).first()
    groups = known.select(F.lit(((whole[0] or 0) + 1) / ((whole[1] or 0) + 2)).alias("prior"), "*")
    for outer, inner in (("suffix", "domain"), ("domain", "host")):
        def sums(level: str) -> DataFrame:
            return groups.groupBy(level).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"),
                                             F.first("prior").alias("prior"), F.first(outer).alias("outer"))
        s = _strength(sums(outer), "prior")
        around = sums(outer).select("outer", F.col("labelled").alias("n"), F.col("bad").alias("k"))
        rest = (F.col("k") - F.col("bad") + s * F.col("prior")) / (F.col("n") - F.col("labelled") + s)
        pulled = sums(inner).join(around, "outer").select(inner, rest.alias("pulled"))
        groups = groups.join(pulled, inner).withColumn("prior", F.col("pulled")).drop("pulled")
    s = _strength(groups, "prior")
    share = (F.col("bad") + s * F.col("prior")) / (F.col("labelled") + s)
    return groups.select("host", "labelled", share.alias("bad_share")).withColumn(
        "bad_at_least", F.greatest(F.lit(0.0), F.col("bad_share") - z * F.sqrt(
            F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("labelled") + s + 1))))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules=RULES, limit: float = 0.5,
                suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL, else by its host.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``doc_id`` and ``bad`` (1 or 0) for
    documents whose id ends a page's path. Returns one row per page: ``page_id, host, path, rule,
    verdict, bad_share, bad_at_least``. Null and malformed URLs have an empty host, judged like
    any other; repeated pages are all returned, and of repeated outcomes the worst counts.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    document = F.regexp_extract("path", r"/([0-9]{1,18})(?:\.\w+)?/?$", 1).try_cast("bigint")
    worst = outcomes.where("doc_id is not null").groupBy("doc_id").agg(F.max("bad").alias("bad"))
    labelled = parts.select("host", document.alias("doc_id")).join(worst, "doc_id", "left")
    reputation = host_reputation(labelled, suffixes=suffixes).drop("labelled")
    host, path = F.col("host"), F.col("path")
    by_host = F.when(F.col("bad_at_least") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return (parts.join(reputation, "host", "left")
            .select("page_id", "host", "path",
                    _first_rule(host, path, rules, lambda r: r[0] + r[1]).alias("rule"),
                    F.coalesce(_first_rule(host, path, rules, lambda r: r[2]), by_host).alias("verdict"),
                    "bad_share", "bad_at_least"))
