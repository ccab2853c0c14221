"""Verdicts on page addresses by many pattern rules, with column functions only.

Two kinds of rules. A site rule is a host and the beginning of a path, such as ``example.org/en/``; it fits
the host and its subdomains, and the longest fitting one decides. A pattern is looked for anywhere in
the lower-cased address: ``^`` is the edge of a word (an end of the address or any character that is
neither letter nor digit), ``*`` any run of characters. Patterns decide where no site rule fits.

Every rule is filed under its rarest literal word, by how many addresses hold each word. An
address fetches the rules filed under its own words, and only those run their regular
expressions. A rule without a whole literal word is tried on every address.

Nulls: a null address, or one without ``://``, has empty host and path; patterns are still tried
on the latter. No rules, or none that fits: ``allow``. Ties between site rules of one length go to ``block``.
Equal addresses are judged once, so one address on many pages costs no more than one page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of addresses that offer gambling, pornography, link farms and the like.
SPAM_PATTERNS = ("^casino^", "^poker^", "^free-bets^", "^sportsbook^", "^adult^", "^xxx^", "^porn^",
                 "^escorts^", "^spam-farm^", "^link-farm^", "^payday-loans^", "^free-pills^", "^warez^")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = "[a-z0-9]+"


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def url_host(url: Column) -> Column:
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(df: DataFrame, site_rules: Sequence[tuple[str, str]], patterns: Sequence[str]) -> DataFrame:
    """Rules as rows (rule, action, site); ``site_rules`` are (action, rule), patterns block."""
    rules = [(rule, action, True) for action, rule in site_rules] + [(p, "block", False) for p in patterns]
    if not rules:
        rules = [("", "allow", False)]
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("action"), F.lit(site).alias("site"))
                     for rule, action, site in rules])
    return df.sparkSession.range(1).select(F.inline(rows)).where("rule <> ''")


def _compiled(rules: DataFrame) -> DataFrame:
    """``rules`` with their regular expression and the whole words a match must hold."""
    quoted = F.regexp_replace("rule", r"([^A-Za-z0-9^*])", r"\\$1")
    pattern = F.regexp_replace(F.regexp_replace(_lower(quoted), r"\*", ".*"), r"\^", "(?:^|[^a-z0-9]|\\$)")
    prefix = F.concat(F.lit(r"^(?:[^/]*\.)?"), F.regexp_replace(quoted, r"([*^])", r"\\$1"))
    # a word next to an open end or a * may be a part of a longer one in the address
    framed = F.concat(F.when(F.col("site"), "/").otherwise("*"), _lower(F.col("rule")), F.lit("*"))
    words = F.regexp_extract_all(framed, F.lit(f"(?<=[^a-z0-9*]){_WORD}(?=[^a-z0-9*])"), 0)
    return rules.select("rule", "action", "site", F.when(F.col("site"), prefix).otherwise(pattern).alias("regex"),
                        words.alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (the site rule that fits, else null) and verdict.

    ``rules`` has rule, action (allow or block) and site (false for a pattern).
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    urls = pages.select(F.col(url).alias("_url")).where("_url is not null").distinct()
    words = F.array_distinct(F.regexp_extract_all(_lower(F.col("_url")), F.lit(_WORD), 0))
    seen = urls.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    compiled = _compiled(rules)
    rarest = (compiled.select("rule", "site", F.explode("words").alias("word")).join(seen, "word", "left")
              .groupBy("rule", "site").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word"))["word"].alias("word")))
    filed = (compiled.join(rarest, ["rule", "site"], "left")
             .withColumn("word", F.coalesce("word", F.lit(""))).drop("words"))
    fetched = urls.select("_url", F.explode(F.array_append(words, F.lit(""))).alias("word")).join(filed, "word")
    subject = F.when(F.col("site"), F.concat(url_host(F.col("_url")), url_path(F.col("_url")))) \
        .otherwise(_lower(F.col("_url")))
    order = F.struct("site", F.length("rule").alias("size"), (F.col("action") == "block").alias("blocks"),
                     "rule", "action")
    best = (fetched.withColumn("subject", subject).where("subject rlike regex")
            .groupBy("_url").agg(F.max(order).alias("_best")))
    return (pages.join(best, F.col(url) == F.col("_url"), "left")
            .select(*pages.columns, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                    F.when(F.col("_best.site"), F.col("_best.rule")).alias("rule"),
                    F.coalesce("_best.action", F.lit("allow")).alias("verdict")))
