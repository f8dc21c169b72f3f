"""Allow or block web addresses by a list of rules.

Two kinds of rule share one index:

* a *site rule* such as ``example.org/es/`` names a host and the start of a
  path; it fits that host and all its subdomains, and the longest fitting
  rule decides;
* a *pattern rule* such as ``||ads.*/banner^`` decides where no site rule
  fits.  ``*`` stands for any text, ``^`` for a separator or the end, and a
  leading ``||`` for the start of a host label.  An allowing pattern outranks
  a blocking one.

A rule is indexed by the one of its literal tokens that is rarest in the
addresses to judge.  The tokens of an address fetch its candidate rules, and
only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"

# The rules are sent whole to every task, so their number is checked.
MAX_RULES = 100_000


class Rule(NamedTuple):
    text: str
    verdict: str  # "allow" or "block"
    is_site: bool
    regex: str
    tokens: list[str]


def _ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(UPPER, LOWER))


def site_rule(text: str, verdict: str) -> Rule:
    """A host with the start of a path, such as ``example.org/en/``."""
    host, slash, path = text.partition("/")
    host = _ascii_lower(host)
    regex = r"^(?:[^/?#]*\.)?" + re.escape(host + slash + path)
    # A token that touches the open end may go on in the address.
    tokens = re.findall(TOKEN + "(?![a-z0-9]|$)", _ascii_lower(host + slash + path))
    return Rule(text, verdict, True, regex, tokens)


def pattern_rule(text: str, verdict: str) -> Rule:
    """A wildcard pattern over the whole lower-cased address."""
    anchored = text.startswith("||")
    body = _ascii_lower(text[2:] if anchored else text)
    parts = {"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}
    regex = (r"(?s)^[^:/?#]*://(?:[^/?#]*\.)?" if anchored else "(?s)") + "".join(
        parts.get(c, re.escape(c)) for c in body
    )
    start = "" if anchored else "(?<!^)"
    tokens = re.findall(rf"{start}(?<![a-z0-9*]){TOKEN}(?![a-z0-9*]|$)", body)
    return Rule(text, verdict, False, regex, tokens)


def _rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"expected 1 to {MAX_RULES} rules, got {len(rules)}")
    entries = [
        F.struct(
            F.lit(r.text).alias("rule"),
            F.lit(r.verdict).alias("verdict"),
            F.lit(r.is_site).alias("is_site"),
            F.lit(r.regex).alias("regex"),
            # The empty token belongs to every address: rules without a whole token are always tried.
            F.array(*map(F.lit, sorted(set(r.tokens)) or [""])).alias("tokens"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*entries)))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _url_tokens(urls: DataFrame) -> DataFrame:
    found = F.regexp_extract_all(F.translate("url", UPPER, LOWER), F.lit(TOKEN), F.lit(0))
    return urls.withColumn("token", F.explode(F.array_distinct(F.concat(found, F.array(F.lit(""))))))


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each rule once, with the token of its own that the fewest addresses hold."""
    tokens = rules.select("rule", "is_site", "verdict", "regex", F.explode("tokens").alias("token"))
    wanted = F.broadcast(tokens.select("token").distinct())
    seen = url_tokens.join(wanted, "token", "left_semi").groupBy("token").count()
    return (
        tokens.join(seen, "token", "left")
        .groupBy("rule", "is_site", "verdict", "regex")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
        .select("rule", "is_site", "verdict", "regex", F.col("rarest.token").alias("token"))
    )


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], url: str = "url", into: str = "url_verdict"
) -> DataFrame:
    """Every row of ``pages`` with a struct column ``into``: host, path, rule, pattern, verdict.

    ``rule`` is the deciding site rule and ``pattern`` the deciding pattern
    rule; at most one of them is set, and without either the verdict is
    ``allow``.  A null or empty address, or one without ``://``, has an empty
    host and path and is allowed.  Equal addresses are judged once.  Repeated
    rows stay repeated, other columns pass through, and a column already
    named ``into`` is replaced.
    """
    table = _rule_table(pages.sparkSession, list(rules))
    urls = pages.select(F.coalesce(F.col(url), F.lit("")).alias("url")).distinct()
    index = _index_by_rarest_token(table, _url_tokens(urls))

    subject = F.when(F.col("is_site"), F.concat(host_of(F.col("url")), path_of(F.col("url")))).otherwise(
        F.translate("url", UPPER, LOWER)
    )
    fitting = _url_tokens(urls).join(F.broadcast(index), "token").where(F.regexp_like(subject, F.col("regex")))
    length = F.length("rule")
    best = fitting.groupBy(F.col("url").alias("judged_url")).agg(
        F.max(F.when(F.col("is_site"), F.struct(length, "rule", "verdict"))).alias("site"),
        F.max(
            F.when(~F.col("is_site"), F.struct(F.col("verdict") == "allow", length, "rule", "verdict"))
        ).alias("pattern"),
    )

    rows = pages.select(F.struct("*").alias("row"), F.coalesce(F.col(url), F.lit("")).alias("url"))
    verdict = F.struct(
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.col("site.rule").alias("rule"),
        F.when(F.col("site").isNull(), F.col("pattern.rule")).alias("pattern"),
        F.coalesce("site.verdict", "pattern.verdict", F.lit("allow")).alias("verdict"),
    )
    judged = rows.join(best, F.col("url") == F.col("judged_url"), "left").select("row", verdict.alias("judged"))
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c != into]
    return judged.select(*kept, F.col("judged").alias(into))
