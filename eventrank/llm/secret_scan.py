"""Secrets in documents, with a random forest that removes false findings.

Candidates are long words with digits, all values assigned to a name such as
``password``, and URLs with a password. Findings whose form settles the matter
are the labels: keys of a known issuer or under a key's heading, URLs with a
password and values assigned to such a name on one side; addresses, numbers and
digests without such a name on the other. The forest learns from them how secrets
look and stand in a text, also from copies of the named ones without their name,
and judges every candidate whose form does not settle it. All steps are built-in
expressions and Spark's own learner, and take time in proportion to a text's length.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.session import checkpoint

LEAST_CHARS = 12
# The forest is fitted on at most this many labelled findings of each kind.
LEARNED_FINDINGS = 10_000
# Not author, authority or secretary, which people write before a colon.
_NAMES = "(?:passw|pwd|secret(?!ar)|token|api_?key|access_?key|auth(?!or(?:s|ed|ity|ities)?(?![a-z]))|credential|private|bearer)"
SECRET_NAMES = f"(?i){_NAMES}"
# A value assigned to such a name within a word, up to the next assignment.
ASSIGNED = (
    rf"""(?i)["']?(?:[a-z_][a-z0-9_.-]{{0,60}})?{_NAMES}[a-z0-9_.-]{{0,60}}["']?[=:](?!//)"""
    r"""(?:"[^"]+"|'[^']+'|.+?(?=[&;,}]["']?[a-z_][a-z0-9_.-]{0,60}["']?[=:]|$))"""
)
# A URL with user:password@.
LOGIN = "(?i)^[a-z][a-z0-9+.-]*://[^/@:]*:[^/@]+@"
# Forms of keys that well-known issuers give out.
ISSUED = (
    "^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36}$|^github_pat_[0-9A-Za-z_]{22,}$|^glpat-[0-9A-Za-z_-]{20,}$"
    "|^xox[abprs]-[0-9A-Za-z-]{10,}$|^AIza[0-9A-Za-z_-]{35}$|^[rs]k_(live|test)_[0-9A-Za-z]{10,}$|^npm_[0-9A-Za-z]{36}$"
    r"|^SG\.[0-9A-Za-z_-]{16,}\.[0-9A-Za-z_-]{16,}$|^eyJ[0-9A-Za-z_-]+\.eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]+$"
)
# The last word of a private key's heading; the key follows.
KEY_HEADING = "KEY-----"
# Words that stand between a name and its value.
SCHEMES = "(?i)^(bearer|basic|token)$"
HARMLESS = r"^[^@]+@[^@]+\.[a-z]+$|^[a-z]+://|^[0-9.,:()+/-]+$"
# Digests, unique ids, and numbers after a short prefix, as orders and versions have; only a name makes them secrets.
IDENTIFIERS = (
    "^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    "|^[A-Za-z]{1,10}[-_#/]?[0-9]+([-_./][0-9]+)*$|^sha(1|256|512)[-:]"
)
# The most common words of all documents, by which a value's parts are told from random letters.
DICTIONARY_WORDS = 3_000
# Places of the words that a candidate takes along.
AROUND = {"here": 0, "previous": -1, "second": -2, "third": -3, "next": 1}
FEATURES = ["length", "digit_share", "upper_share", "transitions", "distinct_share", "dictionary", "path", "named", "name_near", "quoted", "before", "after"]


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The words of three letters or more that stand in the most documents."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), "[^a-z]+"))
    counts = docs.select(F.explode(F.filter(words, lambda w: F.length(w).between(3, 20))).alias("w")).groupBy("w").count()
    return [r.w for r in counts.orderBy(F.desc("count"), "w").limit(size).collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """Words that may hold a secret: doc_id, word (place), name, value and the words around.

    Values of secret-like names count whatever their length; other words must be long and have a digit.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")
    long = lambda w: (F.length(w) >= LEAST_CHARS) & w.rlike("[0-9]")
    login = lambda w: w.contains("://") & w.rlike(r"://[^/@:]*:[^/@]+@")
    # Only the few marked places become rows: the word itself, or the one that follows a name and its sign.
    itself = lambda w, i: F.when(long(w) | login(w) | (w.rlike(SECRET_NAMES) & w.rlike(ASSIGNED)), i)
    follows = lambda w, i: F.when(w.rlike(SECRET_NAMES), F.when(w.rlike("[=:]$"), i + 1).when(F.get("words", i + 1).isin("=", ":", ":="), i + 2))
    places = F.array_distinct(F.filter(F.concat(F.transform("words", itself), F.transform("words", follows)), lambda i: i < F.size("words")))
    # A row takes along the words around its place, not the text.
    at = lambda i, k: F.coalesce(F.get("words", i + k), F.lit(""))
    around = F.transform(places, lambda i: F.struct(i.alias("word"), *(at(i, k).alias(n) for n, k in AROUND.items())))
    found = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), words.alias("words")).select("doc_id", "source", F.inline(around))
    # A word such as a connection string can assign several secrets.
    whole = F.col("here")
    pieces = F.regexp_extract_all(whole, F.lit(ASSIGNED), F.lit(0))
    rest = (F.size(pieces) == 0) | ((long(whole) | login(whole)) & ~F.startswith(whole, F.get(pieces, 0)))
    found = found.select("*", F.explode(F.concat(pieces, F.when(rest, F.array(whole)).otherwise(F.array().cast("array<string>")))).alias("raw"))
    raw, previous, second = F.col("raw"), F.col("previous"), F.col("second")
    assigned = F.regexp_extract(raw, r"^[\"']?([A-Za-z_][A-Za-z0-9_.-]*)[\"']?[=:](?!//)", 1)
    name = (
        F.when(assigned != "", assigned)
        .when(previous.isin("=", ":", ":="), second)
        .when(previous.rlike("[=:]$") | previous.rlike(SCHEMES), previous)
        .when(previous.endswith(KEY_HEADING), "private key")
        .otherwise("")
    )
    value = F.regexp_replace(F.when(assigned != "", F.regexp_replace(raw, r"^[^=:]*[=:]", "")).otherwise(raw), r"^[\"'(<\[]+|[\"')>\].,;]+$", "")
    near = F.concat_ws(" ", "third", "second", "previous").rlike(SECRET_NAMES)
    found = found.select("doc_id", "source", "word", name.alias("name"), value.alias("value"), raw.rlike("[\"']").alias("is_quoted"), "previous", "next", near.alias("is_near"))
    likely = (F.length("value") >= LEAST_CHARS) | ((F.col("value") != "") & F.col("name").rlike(SECRET_NAMES)) | F.col("value").rlike(LOGIN)
    return found.where(likely & ~F.col("value").rlike(SCHEMES))


def _share(pattern: str) -> Column:
    return F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """The numbers that the forest sees; ``words`` are those of a dictionary."""
    parts = F.filter(F.split(F.lower("value"), "[^a-z]+"), lambda p: F.length(p) >= 3)
    known = F.filter(parts, lambda p: p.isin(words)) if words else F.slice(parts, 1, 0)
    # Letters, digits and other characters as a, 0 and -; a transition is a change between them.
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[^A-Za-z0-9]", "-"), "[A-Za-z]", "a"), "[0-9]", "0")
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    chars = F.array_distinct(F.split("value", ""))
    return found.withColumns(
        {
            "length": F.length("value").cast("double"),
            "digit_share": _share("[^0-9]"),
            "upper_share": _share("[^A-Z]"),
            "transitions": (runs - 1) / F.length("value"),
            "distinct_share": F.size(chars) / F.length("value"),
            "dictionary": F.size(known) / F.greatest(F.size(parts), F.lit(1)),
            "path": (F.length(F.regexp_replace(F.concat("source", "value"), r"[^/\\.]", ""))).cast("double"),
            "named": (F.col("name").rlike(SECRET_NAMES) | F.col("value").rlike(LOGIN)).cast("double"),
            "name_near": F.col("is_near").cast("double"),
            "quoted": F.col("is_quoted").cast("double"),
            "before": F.length("previous").cast("double"),
            "after": F.length("next").cast("double"),
        }
    )


def is_certain() -> Column:
    """Whether a finding's form alone shows a secret: an issuer's key, a private key or a login."""
    return F.col("value").rlike(ISSUED) | F.col("value").rlike(LOGIN) | (F.col("name") == "private key")


def label(found: DataFrame) -> DataFrame:
    """Add ``label``: 1 for certain secrets, 0 for certain false findings, else null."""
    value, named = F.col("value"), F.col("name").rlike(SECRET_NAMES)
    harmless = value.rlike(HARMLESS) | (value.rlike(IDENTIFIERS) & ~named & ~F.col("is_near"))
    # A short word without digits after such a name may be plain prose, so it is left to the forest.
    telling = (F.length(value) >= LEAST_CHARS) | value.rlike("[0-9]")
    return found.withColumn("label", F.when(is_certain(), 1.0).when(harmless, 0.0).when(named & telling, 1.0))


def _without_names(known: DataFrame) -> DataFrame:
    """Copies of labelled secrets as they would stand without a name; digests and plain words are no secrets then."""
    bare = known.where((F.col("label") == 1) & (F.col("length") >= LEAST_CHARS) & (F.col("dictionary") < 0.5) & ~F.col("value").rlike(IDENTIFIERS) & F.col("value").rlike("[0-9]"))
    return bare.withColumns({"named": F.lit(0.0), "name_near": F.lit(0.0), "quoted": F.lit(0.0)})


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """One row per candidate: doc_id, word, name, masked, value_sha256, score, is_secret.

    ``findings`` may give other labelled findings to learn from, with the columns
    of ``candidates`` and ``label``. The result shows a value's first four characters only. Null and
    empty texts have no candidates; repeated rows are repeated in the result. If
    all labels agree there is nothing to learn, and they decide alone.
    """
    words = dictionary(docs)
    # Candidates are few; written once, they are not searched for again to fit and to judge.
    found = checkpoint(features(label(candidates(docs)), words))
    known = (features(findings, words) if findings is not None else found).where("label is not null")
    known = known.unionByName(_without_names(known)).select("label", *FEATURES)
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    shown = [
        "doc_id",
        "word",
        "name",
        F.concat(F.substring("value", 1, 4), F.lit("…")).alias("masked"),
        F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"),
    ]
    if len(sizes) < 2:
        certain = F.coalesce("label", F.lit(0.0))
        return found.select(*shown, certain.alias("score"), (certain == 1).alias("is_secret"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    some = [known.where(F.col("label") == kind).orderBy(F.xxhash64(*FEATURES)).limit(LEARNED_FINDINGS) for kind in sorted(sizes)]
    model = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7).fit(vectors.transform(some[0].union(some[1])).select("label", "features"))
    chance = F.element_at(vector_to_array(F.col("probability")), 2)
    scored = model.transform(vectors.transform(found)).withColumn("score", F.when(is_certain(), 1.0).otherwise(chance))
    return scored.select(*shown, "score", (F.col("score") >= 0.5).alias("is_secret"))


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Likely secrets in each document."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
