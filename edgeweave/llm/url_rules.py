"""Blocking pages by their URL: written rules, and rules mined from labelled pages.

Spark's FP-growth finds combinations of URL tokens that labelled bad pages
share. A combination becomes a rule if it is frequent enough and bad often
enough. To match, each rule is filed under its rarest token, so a URL only
meets rules that one of its tokens leads to.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import lower_ascii, stored

# (verdict, host, path): for the host and its subdomains where the path starts so. The longest wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BAD = "label=bad"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and without "://"."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return lower_ascii(part(r"(?s)^.*?://([^/?#]*)")), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host and the path, each marked with where it stands."""
    split = lambda text, at, name: F.transform(F.filter(F.split(text, at), lambda x: x != ""), lambda x: F.concat(F.lit(name), x))
    return F.array_distinct(F.concat(split(host, r"\.", "host:"), split(path, "/", "path:")))


def mine_rules(labelled: DataFrame, confidence: float, least_pages: int) -> DataFrame:
    """(rule, tokens, key) from labelled pages (tokens, bad); key is the rule's rarest token."""
    labelled = stored(labelled.select("tokens", "bad", F.monotonically_increasing_id().alias("row")), "url-labelled")
    each = labelled.select("row", "bad", F.explode("tokens").alias("token"))
    # A token of fewer bad pages is in no rule, and the search grows with the tokens it gets.
    useful = each.where("bad").groupBy("token").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least_pages).select("token")
    baskets = each.join(useful, "token").groupBy("row", "bad").agg(F.collect_list("token").alias("tokens"))
    baskets = stored(baskets.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items")), "url-baskets")
    # FP-growth takes a share and rounds the pages up, so half a page less is exact.
    support = min(1.0, (least_pages - 0.5) / max(baskets.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.array_sort("antecedent").alias("tokens"))
    found = found.withColumn("rule", F.array_join("tokens", " "))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = found.select("rule", F.explode("tokens").alias("token")).join(single, "token").groupBy("rule").agg(F.min(F.struct("freq", "token"))["token"].alias("key"))
    return stored(found.join(rarest, "rule"), "url-rules")


def judge_urls(pages: DataFrame, bad_pages: DataFrame, confidence: float = 0.8, least_pages: int = 10) -> DataFrame:
    """A verdict, allow or block, for every page.

    ``pages`` needs page_id and url, ``bad_pages`` page_id and bad (boolean) for
    the pages that have a label; other columns are ignored. Returns a row per
    row: page_id, host, path, rule (the written rule that decides, or null),
    verdict and mined (the mined rule that fits best, or null). Where no written
    rule fits, a page is blocked if a mined one does. A mined rule fits at least
    ``least_pages`` bad pages, however many are labelled, and a share of
    ``confidence`` or more of the labelled pages it fits are bad. A null url has
    an empty host and path and is allowed. Without labels nothing is mined. An empty
    table gives an empty result.
    """
    host, path = _host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_rules(parts.join(bad_pages.where(F.col("bad").isNotNull()).select("page_id", "bad"), "page_id"), confidence, least_pages)

    # Equal URLs are matched once, whatever number of pages has them.
    tokens = parts.select("host", "path", "tokens").distinct()
    leads = tokens.select("host", "path", "tokens", F.explode("tokens").alias("key")).join(mined.select("key", "rule", F.col("tokens").alias("needed")), "key")
    fits = leads.where(F.size(F.array_except("needed", "tokens")) == 0)
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.size("needed"), "rule"))["rule"].alias("mined"))

    written = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of, start in sorted(RULES, key=lambda r: len(r[1] + r[2])):
        fit = ((F.col("host") == of) | F.col("host").endswith("." + of)) & F.col("path").startswith(start)
        written = F.when(fit, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(written)
    judged = parts.join(best, ["host", "path"], "left").withColumn("written", written)
    verdict = F.coalesce("written.verdict", F.when(F.col("mined").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("written.rule").alias("rule"), verdict.alias("verdict"), "mined")
