"""Learn from reviewed URLs which ones are unwanted or leak a credential.

Most reviewed hosts are new, so nothing is learned about hosts as such, only about
how addresses are built: the parts of host names, the sections and the form of the
path, and what the values of parameters look like. Both models are logistic
regressions over these few or hashed features, so they stay small at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_UNTIL = dt.date(2016, 11, 15)
HASHED = 1 << 14
# Values that mix capitals, small letters and digits are keys more often than hashes or words are.
VALUES = ["longest_mixed", "longest_hex", "longest_word", "parameters", "login"]


def url_form(urls: DataFrame) -> DataFrame:
    """Add to rows with a ``url`` the words of its form and the measures of its parameters' values.

    Columns: ``form``, an array of strings, and the numbers in :data:`VALUES`. A null
    URL counts as empty.
    """
    url = F.coalesce("url", F.lit(""))
    authority = F.regexp_extract(url, r"://([^/?#]*)", 1)
    host = F.lower(F.substring_index(authority, "@", -1))
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda p: p != "")
    last = F.coalesce(F.element_at(F.filter(folders, lambda p: ~p.rlike("^[0-9]+$")), -1), F.lit(""))
    word = lambda kind, value: F.concat(F.lit(f"{kind}:"), value.cast("string"))
    form = F.concat(
        F.transform(F.split(host, "[^a-z]+"), lambda p: word("host", p)),
        F.array(
            word("suffix", F.substring_index(host, ".", -1)),
            word("digits in host", host.rlike("[0-9]")),
            word("section", F.coalesce(F.get(folders, 0), F.lit(""))),
            word("depth", F.least(F.size(folders), F.lit(8))),
            word("dated", path.rlike("/[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}/")),
            word("words", F.least(F.size(F.split(last, "-")), F.lit(9))),
            word("numbered", last.rlike(r"-[0-9]+(\.[a-z]+)?$")),
            word("ending", F.regexp_extract(path, r"(\.[a-z]+|/)$", 1)),
        ),
    )
    pairs = F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda p: p != "")
    values = F.transform(pairs, lambda p: F.regexp_replace(p, "^[^=]*=?", ""))
    mixed = lambda v: v.rlike("[A-Z]") & v.rlike("[a-z]")

    def longest(which) -> Column:
        # Lengths beyond that of any key say nothing more.
        sizes = F.transform(F.filter(values, which), lambda v: F.least(F.length(v), F.lit(64)))
        return F.coalesce(F.array_max(sizes), F.lit(0)).cast("double")

    return urls.withColumns(
        {
            "form": form,
            "longest_mixed": longest(mixed),
            "longest_hex": longest(lambda v: v.rlike("^[0-9a-f]*$") & v.rlike("[a-f]")),
            "longest_word": longest(lambda v: v.rlike("^[a-z]*$")),
            "parameters": F.least(F.size(pairs), F.lit(20)).cast("double"),
            "login": authority.contains("@").cast("double"),
        }
    )


def score_reviewed_urls(reviews: DataFrame, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """``(review_id, unwanted_score, leak_score)`` for URLs reviewed after ``train_until``.

    ``reviews`` has review_id, review_day, url, unwanted and secret. Labels of later
    reviews are never read, and equal URLs get equal scores. Where the earlier
    reviews agree on everything or are missing, there is nothing to learn and the
    scores are their common answer, or else 0.
    """
    scored = url_form(reviews.where(F.col("review_day") > F.lit(train_until)).select("review_id", "url"))
    known = reviews.where(F.col("review_day") <= F.lit(train_until))
    known = url_form(known.select("url", F.col("unwanted").cast("double").alias("unwanted"), F.col("secret").isNotNull().cast("double").alias("leak")))
    known = known.where("unwanted is not null")
    features = {"unwanted": HashingTF(inputCol="form", outputCol="features", numFeatures=HASHED, binary=True), "leak": VectorAssembler(inputCols=VALUES, outputCol="features")}
    shares = known.agg(*(F.avg(label).alias(label) for label in features)).first()
    for label, vectors in features.items():
        score = f"{label}_score"
        if shares[label] in (None, 0.0, 1.0):
            scored = scored.withColumn(score, F.lit(shares[label] or 0.0))
            continue
        model = Pipeline(stages=[vectors, LogisticRegression(labelCol=label, maxIter=50, regParam=0.01)]).fit(known)
        judged = model.transform(scored).withColumn(score, vector_to_array("probability")[1])
        scored = judged.drop("features", "rawPrediction", "probability", "prediction")
    return scored.select("review_id", "unwanted_score", "leak_score")
