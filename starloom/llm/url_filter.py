"""Verdicts on web addresses: rules by host and path first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled addresses that the classifier is trained from.
SAMPLE_ROWS = 5_000
#: Hashed n-grams: several times as many as a full sample has, so that few share a weight.
FEATURES = 1 << 16


def host_and_path(url: str) -> tuple[Column, Column]:
    """Columns: the host with A-Z in lower case, and the path up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1)


def matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``decided``, the longest fitting rule (rule, verdict), or null.

    Rules are looked up once per distinct host, through equal joins on its parent
    domains, so their table may be large.  Of rules equally long, the one with the
    longer host wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = pages.select("host").distinct().select("host", F.explode(parents).alias("domain"))
    rank = (-F.length(F.concat("rule_host", "rule_path"))).alias("rank")
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna().distinct()
    entry = F.struct(rank, (-F.length("rule_host")).alias("depth"), F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "verdict")
    fitting = hosts.join(known, F.col("domain") == F.col("rule_host")).groupBy("host").agg(F.array_sort(F.collect_set(entry)).alias("fitting"))
    first = F.get(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["rule_path"])), F.lit(0))
    return pages.join(fitting, "host", "left").withColumn("decided", first).drop("fitting")


def buckets() -> Column:
    """Column: the hash buckets, each once, of all runs of three and five characters of host and path."""

    def grams(text: Column, n: int, mark: str) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(places, lambda k: F.pmod(F.hash(F.lit(mark), F.substring(text, k, F.lit(n))), F.lit(FEATURES)))

    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat("path", F.lit("$"))
    return F.array_distinct(F.concat(grams(host, 3, "h"), grams(host, 5, "h"), grams(path, 3, "p"), grams(path, 5, "p")))


def learned_weights(sample: DataFrame) -> tuple[list[float], float]:
    """The weight of each bucket and the intercept of a logistic regression on ``sample`` (host, path, verdict)."""
    rows = sample.select(buckets().cast("array<string>").alias("buckets"), (F.col("verdict") == "block").cast("double").alias("label")).cache()
    seen = CountVectorizer(inputCol="buckets", outputCol="features", vocabSize=FEATURES, binary=True).fit(rows)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(seen.transform(rows))
    weights = [0.0] * FEATURES
    for bucket, weight in zip(seen.vocabulary, model.coefficients.toArray().tolist()):
        weights[int(bucket)] = weight
    rows.unpersist()
    return weights, model.intercept


def judge(pages: DataFrame, rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``); a rule fits its
    host and all subdomains where the path starts with the rule's.
    ``labelled`` (url, verdict) trains the classifier.  Returns page_id, host, path, ``rule``, ``verdict`` and ``score``,
    the classifier's probability of ``block``.  A null address has an empty host
    and path and is judged like any other.  If the labels know one verdict only,
    all take that; without labels, addresses are allowed.
    """
    host, path = host_and_path("url")
    parts = matching_rule(pages.select("page_id", "url", host.alias("host"), path.alias("path")), rules)
    examples = labelled.select(host.alias("host"), path.alias("path"), "verdict")
    order = (F.xxhash64("host", "path"), "host", "path", "verdict")
    sample = examples.where("verdict in ('allow', 'block')").distinct().orderBy(*order).limit(SAMPLE_ROWS)
    kinds = sorted(r[0] for r in sample.select("verdict").distinct().collect())
    if len(kinds) == 2:
        weights, intercept = learned_weights(sample)
        # One row with a fixed number of weights; every address looks up those of its buckets.
        table = pages.sparkSession.createDataFrame([(weights,)], "weights array<double>").scalar()
        total = F.aggregate(buckets(), F.lit(intercept), lambda s, k: s + F.get("weights", k))
        scored = parts.withColumn("weights", table).withColumn("score", 1 / (1 + F.exp(-total)))
    else:
        scored = parts.withColumn("score", F.lit(float(kinds == ["block"])))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", learned).alias("verdict"), "score")
