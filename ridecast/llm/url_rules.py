"""Allow or block web addresses by listed rules and by rules mined from them.

A listed rule names a host and the start of a path; it fits the host and its
subdomains, and the longest fitting rule decides.  The addresses that it decides
are the labels for all others: frequent-pattern growth mines the combinations of
address tokens that go with a verdict, and those with enough support and
confidence become rules of their own.  They are matched by an inverted index
that holds each rule under its rarest token.  The most confident one decides,
then the one with more support, then blocking, then the one with fewer tokens;
without any, the address is allowed.

A token names its place (domain, site, first label of the host, first two parts
of the path, file ending, first parameter), so an address has at most seven and
the number of mined combinations stays bounded.

Everything is built from DataFrame functions and Spark's own pattern mining;
there is no Python in the tasks.

Defined cases: a null address, or one without ``://``, has an empty host and
path, no rule and no token; repeated rows each get a result; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import stored

ALLOW, BLOCK = "allow", "block"

# A combination counts if it occurs in this share of the decided addresses and
# if this share of the addresses that have it get the same verdict.
SUPPORT = 0.002
CONFIDENCE = 0.9

VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns host and path, with its verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda entry: len(entry[0])):
        host, slash, start = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The tokens of an address, each with its place; digits count as one token whatever their value."""
    labels, parts = F.split("host", r"\."), F.filter(F.split("path", "/"), lambda part: part != "")

    def token(place: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"{place}="), F.regexp_replace(value, "[0-9]+", "#")))

    tokens = F.array(
        token("domain", F.element_at(labels, -1)),
        token("site", F.when(F.size(labels) > 1, F.array_join(F.slice(labels, -2, 2), "."))),
        token("label", F.when(F.size(labels) > 2, F.get(labels, F.lit(0)))),
        token("part1", F.get(parts, F.lit(0))),
        token("part2", F.get(parts, F.lit(1))),
        token("ending", F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})\z", 1)),
        token("parameter", F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^=&#]+)", 1)),
    )
    return F.array_compact(tokens)


def mine_rules(decided: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from addresses with ``tokens`` and ``verdict``: tokens, verdict, confidence, support and the rarest token."""
    items = decided.select(F.array_append("tokens", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    verdict = F.get("consequent", F.lit(0))
    rules = model.associationRules.where(F.startswith(verdict, F.lit(VERDICT))).select(
        F.array_sort("antecedent").alias("rule_tokens"),
        F.substring(verdict, len(VERDICT) + 1, 100).alias("mined_verdict"),
        "confidence",
        "support",
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    rarest = (
        rules.select("rule_tokens", F.explode("rule_tokens").alias("token"))
        .join(single, "token")
        .groupBy("rule_tokens")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("token"))
    )
    return stored(rules.join(rarest, "rule_tokens"), "url-rules")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: host, path, the listed rule that fits, the verdict, and the tokens of the mined rule if that decided.

    ``rules`` are pairs of host with path, such as ``example.com/en/``, and verdict.
    """
    url = F.col("url")
    parsed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    parsed = parsed.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parsed.select("page_id", "host", "path", url_tokens(url).alias("tokens"), listed_rule(rules).alias("listed"))
    decided = judged.where("listed is not null").select("page_id", "host", "path", "tokens", "listed.*")
    others = judged.where("listed is null").drop("listed")

    # Addresses with the same tokens get the same verdict, so each set of tokens is judged once.
    strength = F.struct("confidence", "support", "mined_verdict", -F.size("rule_tokens"), "rule_tokens")
    verdicts = (
        others.select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(mine_rules(decided), "token")
        .where(F.size(F.array_except("rule_tokens", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(strength).alias("best"))
        .select("tokens", F.col("best.mined_verdict").alias("verdict"), F.array_join("best.rule_tokens", " ").alias("mined_rule"))
    )
    mined = others.join(verdicts, "tokens", "left").select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"), "mined_rule"
    )
    return decided.select("page_id", "host", "path", "rule", "verdict", F.lit(None).cast("string").alias("mined_rule")).unionByName(mined)
