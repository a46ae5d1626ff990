"""URL filtering by rules and, where none fits, by boosted trees on the URL's form.

The trees learn from labelled URLs how unwanted addresses look. Without any, the
rules' own verdicts are the labels.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Verdict by host and the beginning of the path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# The trees are fitted on at most this many labelled URLs.
LEARNED_URLS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "host_labels", "suffix_blocked"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path begins this one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a text, from how often each character occurs."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    size = F.greatest(F.size(chars), F.lit(1)).cast("double")
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / size
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the numbers that the trees see; ``urls`` has url, host and path."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    size = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": _entropy(url),
            "parameters": F.size(F.filter(F.split(query, "&"), lambda x: x != "")).cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def _with_parts(urls: DataFrame) -> DataFrame:
    return lexical_features(urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_score.

    A rule decides wherever one fits. Otherwise the trees do, and ``block_score`` is
    their probability of block. They learn from ``labelled``, which has ``url`` and the
    boolean ``blocked``, or else from the URLs that a rule decides. If all labels
    agree, that verdict holds for the rest, and allow if there are none. A null URL or
    one without ``://`` has an empty host and path. Repeated pages get equal verdicts;
    an empty table gives an empty result.
    """
    urls = _with_parts(pages.select("page_id", "url"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.lit(False)
    for rule, verdict in rules.items():
        if verdict == "block":
            blocked = blocked | (F.col("rule") == rule)
    by_rule = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
    if labelled is None:
        known = urls.where("rule is not null").withColumn("label", blocked.cast("double"))
    else:
        known = _with_parts(labelled.where("blocked is not null").select("url", F.col("blocked").cast("double").alias("label")))
    # Suffix statistics cover all labelled URLs; a suffix without any gets the overall share.
    counts = known.groupBy("suffix").agg(F.count("label").alias("n"), F.sum("label").alias("blocked"))
    overall = counts.agg(F.sum("n"), F.sum("blocked")).first()
    n, n_blocked = overall[0] or 0, overall[1] or 0.0
    result = ["page_id", "host", "path", "rule"]
    if n_blocked in (0, n):
        only = "block" if n and n_blocked == n else "allow"
        return urls.select(*result, F.coalesce(by_rule, F.lit(only)).alias("verdict"), F.lit(float(only == "block")).alias("block_score"))
    share = n_blocked / n
    rates = counts.select("suffix", ((F.col("blocked") + share * 10) / (F.col("n") + 10)).alias("suffix_blocked"))
    rated = lambda some: some.join(rates, "suffix", "left").fillna(share, ["suffix_blocked"])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    some = vectors.transform(rated(known)).select("url", "label", "features").orderBy(F.xxhash64("url", "label")).limit(LEARNED_URLS)
    some = some.select("label", "features").repartition(4).cache()
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7, subsamplingRate=0.8).fit(some)
    some.unpersist()
    chance = F.element_at(vector_to_array(F.col("probability")), 2)
    judged = model.transform(vectors.transform(rated(urls))).withColumn("block_score", chance)
    by_trees = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select(*result, F.coalesce(by_rule, by_trees).alias("verdict"), "block_score")


def pages_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, learned from the table ``labelled_urls``."""
    labelled = spark.read.parquet(f"{folder}/labelled_urls.parquet").select("url", F.col("unwanted").alias("blocked"))
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), labelled=labelled)
