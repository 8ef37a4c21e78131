"""URL filtering: listed rules first, mined association rules for the rest.

A list of host and path rules settles the URLs it covers. Those URLs then serve
as labelled examples: FP-growth finds combinations of URL tokens (host parts,
path segments, query names) that go with a block, rules below a confidence or
support are pruned, and the remaining ones judge the other URLs. Rules are
matched through an inverted index from token to rule, never rule by rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import materialize

# (host, path, verdict): a rule holds for the host, its subdomains and paths that start with its own.
LISTED = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
# A mined rule must block this many times as often as labelled URLs are blocked on average.
MIN_LIFT = 1.25
BLOCK_ITEM, ALLOW_ITEM = "verdict=block", "verdict=allow"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z in lower case."""
    raw = F.coalesce(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host_col: Column, path_col: Column, rules=None) -> tuple[Column, Column]:
    """The longest listed rule that covers a URL, as ``host/path`` text, and its verdict; both null if none."""
    by_length = sorted(LISTED if rules is None else rules, key=lambda r: -len(r[0] + r[1]))
    fits = [((host_col == h) | host_col.endswith("." + h)) & path_col.startswith(p) for h, p, _ in by_length]
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for fit, (h, p, v) in reversed(list(zip(fits, by_length))):
        name = F.when(fit, F.lit(h + p)).otherwise(name)
        verdict = F.when(fit, F.lit(v)).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column, host_col: Column, path_col: Column) -> Column:
    """Distinct tokens of a URL: host parts, path segments with digits folded, names in the query."""
    parts = F.transform(F.split(host_col, "\\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path_col, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    query = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit("[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    return F.array_distinct(F.filter(F.concat(parts, segments, query), lambda x: ~x.endswith(":")))


def tested_tokens(rules=None) -> list[str]:
    """Tokens of the listed rules. Labels follow from them, so they say nothing about other URLs."""
    listed = LISTED if rules is None else rules
    return sorted({f"host:{x}" for h, _, _ in listed for x in h.split(".")} | {f"path:{x}" for _, p, _ in listed for x in p.split("/") if x})


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_id, tokens, confidence): token combinations that go with a block.

    ``labelled`` has ``tokens`` and ``verdict``. Of rules with equal
    confidence, those that only narrow a shorter one are dropped by the
    matching, which needs the shorter one to hold anyway.
    """
    items = labelled.groupBy("tokens", "verdict").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"), F.explode(F.sequence(F.lit(1), F.col("n"))))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items.select("items"))
    rules = model.associationRules.where(
        (F.size("consequent") == 1) & (F.col("lift") >= MIN_LIFT) & (F.col("consequent")[0] == BLOCK_ITEM) & ~F.array_contains("antecedent", ALLOW_ITEM))
    return materialize(rules.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"),
                                    F.col("antecedent").alias("tokens"), "confidence"), "rules")


def blocked_by_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` arrays in which all tokens of at least one rule occur."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    sets = token_sets.select(F.col("tokens").alias("_set")).distinct()
    found = sets.select("_set", F.explode("_set").alias("token")).join(index, "token")
    return found.groupBy("_set", "rule_id", "needed").agg(F.count(F.lit(1)).alias("met")).where("met = needed") \
        .select(F.col("_set").alias("tokens")).distinct()


def filter_urls(pages: DataFrame, rules=None, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Judge every URL: page_id, host, path, rule and verdict (allow or block).

    A URL that no listed rule covers is blocked when a mined rule holds and
    allowed otherwise; mined rules leave out what the listed ones test; so are null URLs and those without ``://``. Without a
    labelled URL there are no mined rules.
    """
    read = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, listed = listed_rule(F.col("host"), F.col("path"), rules)
    judged = read.select("page_id", "host", "path", rule.alias("rule"), listed.alias("listed"),
                         F.array_except(url_tokens(F.col("url"), F.col("host"), F.col("path")),
                                        F.array(*map(F.lit, tested_tokens(rules))).cast("array<string>")).alias("tokens"))
    judged = materialize(judged, "urls")
    labelled = judged.where("listed is not null").select("tokens", F.col("listed").alias("verdict"))
    open_urls = judged.where("listed is null")
    if labelled.isEmpty():
        blocked = judged.select("tokens").limit(0)
    else:
        blocked = blocked_by_rules(open_urls, mine_rules(labelled, min_support, min_confidence))
    rest = open_urls.join(blocked.withColumn("_hit", F.lit("block")), "tokens", "left").withColumn("listed", F.coalesce("_hit", F.lit("allow")))
    columns = ["page_id", "host", "path", "rule", F.col("listed").alias("verdict")]
    return judged.where("listed is not null").select(*columns).unionByName(rest.select(*columns))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``filter_urls`` of the pages table under the listed rules."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
