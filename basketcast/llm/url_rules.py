"""Decide by its address alone whether a page is wanted.

Listed rules (a host and the start of a path) come first; the longest that fits decides.  All other addresses are
judged by association rules: FP-growth finds combinations of address tokens that are frequent among labelled
addresses, and those that mostly stand with unwanted pages become blocking rules.  An inverted index from each rule's
rarest token to the rule finds the rules that fit an address.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize

MIN_SUPPORT = 0.002
MIN_ADDRESSES = 20
MIN_CONFIDENCE = 0.6
UNWANTED = "unwanted"
LISTED = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
          ("net/es/", "block"), ("net/fr/", "block"))


def split_address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of an address; both are empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def with_tokens(urls: DataFrame) -> DataFrame:
    """Add host, path, domains (the host and the domains above it) and tokens to rows with a url.

    Tokens are the domains, the words of the path, its file ending and the names of query fields.  Numbers are left out:
    they name single pages.
    """
    host, path = split_address(F.col("url"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fields = F.regexp_extract_all("url", F.lit(r"[?&]([^=&#]+)"), F.lit(1))

    def named(kind: str, values: Column) -> Column:
        return F.transform(values, lambda x: F.concat(F.lit(f"{kind}:"), x))

    words = F.filter(F.split("path", r"[/._-]+"), lambda x: ~x.rlike("^[0-9]*$"))
    return (urls.withColumn("host", host).withColumn("path", path).withColumn("domains", domains).withColumn(
        "tokens", F.array_distinct(F.concat(named("domain", F.col("domains")), named("path", words),
                                            named("field", F.coalesce(fields, F.array()))))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Blocking rules from ``labelled`` (url, unwanted): tokens, confidence, support and key (the rarest token).

    A rule needs ``MIN_SUPPORT`` of all addresses, ``MIN_ADDRESSES`` at least, and ``MIN_CONFIDENCE``.  A rule is dropped if part of its tokens makes a
    rule that is at least as sure.
    """
    marked = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    baskets = materialize(with_tokens(labelled.where("url is not null")).select(F.concat("tokens", marked).alias("items")),
                          "address-tokens")
    support = min(1.0, max(MIN_SUPPORT, MIN_ADDRESSES / max(1, baskets.count())))
    model = FPGrowth(minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    found = materialize(model.associationRules.where(F.col("consequent")[0] == UNWANTED).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "address-rules")
    parts = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"), F.col("part")[0].alias("token"))
    wider = (found.select("tokens", "confidence", F.explode("tokens").alias("token")).join(parts, "token")
             .where("size(part) < size(tokens) and part_confidence >= confidence and size(array_except(part, tokens)) = 0"))
    counts = baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    keys = (found.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
            .groupBy("tokens").agg(F.min_by("token", F.struct("count", "token")).alias("key")))
    return materialize(found.join(wider.select("tokens").distinct(), "tokens", "left_anti").join(keys, "tokens"), "block-rules")


def judge_addresses(pages: DataFrame, labelled: DataFrame, listed=LISTED) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (the listed rule that decided, else null), verdict (allow or block) and confidence (of
    the surest mined rule that fits, else null).  A null or broken address is allowed unless a rule fits it.  Each
    different address is judged once.
    """
    spark = pages.sparkSession
    rules = spark.createDataFrame([(rule, rule.partition("/")[0], "/" + rule.partition("/")[2], verdict)
                                   for rule, verdict in listed], "rule string, domain string, start string, rule_verdict string")
    urls = materialize(with_tokens(pages.select(F.col("url").cast("string")).distinct()), "addresses")
    by_list = (urls.select("url", "path", F.explode("domains").alias("domain")).join(rules, "domain")
               .where("startswith(path, start)").groupBy("url")
               .agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), "rule")).alias("listed")))
    mined = mine_rules(labelled).select(F.col("key"), F.col("tokens").alias("needed"), "confidence")
    by_tokens = (urls.select("url", "tokens", F.explode("tokens").alias("key")).join(mined, "key")
                 .where("size(array_except(needed, tokens)) = 0").groupBy("url").agg(F.max("confidence").alias("confidence")))
    judged = urls.join(by_list, "url", "left").join(by_tokens, "url", "left").select(
        F.col("url").alias("address"), "host", "path", "listed.rule", F.coalesce(
            "listed.rule_verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence")
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return own.join(judged, own["url"].eqNullSafe(judged["address"])).drop("url", "address")
