"""Rule-based text quality: fixed limits, then robust multivariate outliers.

Statistics of the texts that pass the limits are transformed to roughly
symmetric values.  For each language and source the minimum covariance
determinant is approached by concentration steps: mean and covariance of the
share of documents nearest to the last estimate, starting from medians and
quartiles.  Documents at a large Mahalanobis distance are rejected.  Every
group's estimate is blended with that of all documents; the group's own part
grows smoothly with its size, so that a small one is held against all and a large one against itself.
Everything runs as built-in expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import document_keys, stored

MIN_WORDS = 50
STEPS = 3
SHARE = 0.75  # of a group's documents behind an estimate
PRIOR = 200  # documents of a group whose own estimate counts as much as that of all
ALL = 0  # the pool of all documents
CUTOFF = 50.0  # squared distance; the 0.999 quantile for normal values is 20.5
MEDIAN_DISTANCE = 4.351  # of a squared distance in five dimensions, for normal values
# Added to the standard deviation of each value, so that a group of like texts doesn't reject a slightly different one.
SPREADS = (0.5, 0.5, 0.3, 1.0, 1.0)
# Words added to a text's length where repeats are set against it: one repeated line says little about a short text.
PADDING = 100


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the statistics of the whole text to ``id_key, text_key, doc_id, lang, source``."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = documents.select(*document_keys(), F.col("doc_id").cast("bigint"), F.col("lang").cast("string"),
                            F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", words.alias("words")).select(
        "id_key", "text_key", "doc_id", "lang", "source", "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"))
    order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.filter("ordered", lambda x, j: F.coalesce(x["h"] == F.get("ordered", j - 1)["h"], F.lit(False))
                       | F.coalesce(x["h"] == F.get("ordered", j + 1)["h"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeats, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return rows.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), order)).select(
        "id_key", "text_key", "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("ordered").isNull(), 0).otherwise(F.size(covered)).cast("bigint").alias("n_repeat_words"))


def _distance(values: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i, value in enumerate(values):
        rest = F.col(value) - F.col(f"m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _moments(rows: DataFrame, values: list[str]) -> DataFrame:
    """Per group the mean and the covariance."""
    return rows.groupBy("pool").agg(
        *(F.avg(v).alias(f"m{i}") for i, v in enumerate(values)),
        *(F.covar_pop(values[i], values[j]).alias(f"c{i}{j}") for i in range(len(values)) for j in range(i + 1)))


def _blended(moments: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    """Per group the mean and the Cholesky factor of the covariance, drawn towards those of all documents.

    ``weights`` is the part of the group's own.  How far the two means lie apart adds nothing to the
    covariance, or a small group of junk would widen its own limits.
    """
    typical = [name for name in moments.columns if name != "pool"]
    overall = moments.where(F.col("pool") == ALL).select(*(F.col(name).alias(f"all_{name}") for name in typical))  # one row
    table = moments.join(weights, "pool").join(F.broadcast(overall), F.lit(True))
    own = F.col("weight")

    def mixed(name: str) -> Column:
        return own * F.col(name) + (1 - own) * F.col(f"all_{name}")

    table = table.select("pool", *(mixed(f"m{i}").alias(f"m{i}") for i in range(n)), *(
        mixed(f"c{i}{j}").alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)))
    for i in range(n):
        for j in range(i + 1):
            left = F.col(f"c{i}{j}") + (SPREADS[i] ** 2 if i == j else 0)
            for k in range(j):
                left = left - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            table = table.withColumn(f"l{i}{j}", F.sqrt(left) if i == j else left / F.col(f"l{j}{j}"))
    return table.drop(*(f"c{i}{j}" for i in range(n) for j in range(i + 1)))


def outlier_distances(rows: DataFrame, values: list[str]) -> DataFrame:
    """Robust squared distance of every row within its ``pool``.

    The rows of all groups must be there once more under the pool ``ALL``.
    """
    size = F.count(F.lit(1))
    quartiles = stored(rows.groupBy("pool").agg(
        F.when(F.col("pool") == ALL, 1.0).otherwise(size * size / (size * size + PRIOR ** 2)).alias("weight"),
        *(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(v) for v in values)), "outlier-quartiles")
    weights = quartiles.select("pool", "weight")
    start = quartiles.select("pool", *(F.col(v)[1].alias(f"m{i}") for i, v in enumerate(values)), *(
        (F.pow((F.col(v)[2] - F.col(v)[0]) / 1.349, F.lit(2.0)) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i, v in enumerate(values) for j in range(i + 1)))
    estimate = stored(_blended(start, weights, len(values)), "outlier-estimates")
    for _ in range(STEPS):
        placed = rows.join(estimate, "pool").select("pool", *values, _distance(values).alias("distance"))
        near = stored(placed.groupBy("pool").agg(F.percentile_approx("distance", SHARE, 1000).alias("within")),
                      "outlier-shares")
        moments = stored(_moments(placed.join(near, "pool").where("distance <= within"), values), "outlier-moments")
        estimate = stored(_blended(moments, weights, len(values)), "outlier-estimates")
    placed = rows.join(estimate, "pool").select(*rows.columns, _distance(values).alias("distance"))
    # A covariance of the nearest share is too small; the median distance sets it right, for a small group mostly that of all.
    scale = stored(placed.groupBy("pool").agg(F.log(F.greatest(
        F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE, F.lit(1.0))).alias("scale")), "outlier-scales")
    overall = scale.where(F.col("pool") == ALL).select(F.col("scale").alias("all_scale"))
    scale = scale.join(weights, "pool").join(F.broadcast(overall), F.lit(True)).select(
        "pool", F.exp(F.col("weight") * F.col("scale") + (1 - F.col("weight")) * F.col("all_scale")).alias("scale"))
    return placed.join(scale, "pool").withColumn("distance", F.col("distance") / F.col("scale"))


def judge_texts(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    three-word windows that the text repeats.  The others are kept unless they
    are outliers among the documents of their language and source; the fewer
    these are, the more all documents within the limits count instead.  Null
    texts have no words; null languages and sources are groups of their own.
    """
    rows = stored(text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "text-statistics")
    passed = rows.where("NOT base_failed")
    group = F.xxhash64(F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0")))
    share = [("word_chars", "n_words"), ("n_symbols", "word_chars")]
    ratios = [F.col(a) / F.greatest(F.col(b), F.lit(1)) for a, b in share]
    padded = F.col("n_words") + PADDING
    values = passed.select(
        "id_key", "text_key", F.explode(F.array(group, F.lit(ALL).cast("bigint"))).alias("pool"),
        F.log("n_words").alias("x0"), (3 * F.log(ratios[0])).alias("x1"), (10 * F.sqrt(ratios[1])).alias("x2"),
        (100 * F.col("n_dup_lines") / padded).alias("x3"), (20 * F.col("n_repeat_words") / padded).alias("x4"))
    judged = outlier_distances(stored(values, "outlier-values"), [f"x{i}" for i in range(5)])
    outliers = stored(judged.where((F.col("distance") > CUTOFF) & (F.col("pool") != ALL))
                      .select("id_key", "text_key").distinct().withColumn("outlier", F.lit(True)), "outliers")
    return rows.join(outliers, ["id_key", "text_key"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("outlier").isNull()).alias("kept"))
