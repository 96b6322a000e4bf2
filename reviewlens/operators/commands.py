"""The query command language: validation and set-based evaluation of command files.

A command line is a verb and space-separated arguments, for example
``getTopKMoviesAverage 4``.  Each file's report echoes every command and
follows it with its result lines.

Commands are evaluated per verb family, not one by one: each family's
ranked source (product averages, review counts, word counts, helpfulness)
is computed once, and every command's result lines are an equi-join of that
source with the command's generated positions 1..k.  The work therefore
grows with the data and the number of distinct verbs, not with the number of
command lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import WHOLE_PATTERN, round5, tokens
from reviewlens.operators import ranking
from reviewlens.operators.ranking import explode_positions, global_positions, top_k
from reviewlens.operators.ratings import user_helpfulness
from reviewlens.operators.text import by_word_count, word_counts
from reviewlens.session import reliable_checkpoint

# The command language: each verb and the arguments it takes, in the order
# of the original command set.
COMMAND_VERBS = {
    "totalMoviesAverageScore": (),
    "totalMovieAverage": ("text",),
    "getTopKMoviesAverage": ("int",),
    "movieWithHighestAverage": (),
    "reviewCountPerMovieTopKMovies": ("int",),
    "mostReviewedProduct": (),
    "mostPopularMovieReviewedByKUsers": ("int",),
    "moviesReviewWordsCount": ("int",),
    "topYMoviesReviewTopXWordsCount": ("int", "int"),
    "topKHelpfullUsers": ("int",),
    "moviesCount": (),
}

# Report text of an empty result where the original prints a sentinel.
NO_PRODUCT = "No Movies Found !!!"


def _arity() -> F.Column:
    expr = F.lit(0)
    for verb, args in COMMAND_VERBS.items():
        expr = F.when(F.col("verb") == verb, F.lit(len(args))).otherwise(expr)
    return expr


def _int_arg_ok(i: int) -> F.Column:
    part = F.get(F.col("parts"), i)
    return part.rlike(WHOLE_PATTERN) & part.try_cast("int").isNotNull()


def validate_commands(requests: DataFrame) -> DataFrame:
    """One row per non-empty command line: verb, valid and the first failing reason.

    A line splits at single spaces with trailing empty parts dropped (the
    token rule); the verb must match exactly; integer arguments are 32-bit
    signed decimal numbers.  Also returns the parts for evaluation.
    """
    parsed = (requests.filter(F.col("command") != "")
              .select("request_id", "position", "command", tokens("command").alias("parts"))
              .withColumn("verb", F.coalesce(F.get(F.col("parts"), 0), F.lit(""))))
    int_two = F.col("verb") == "topYMoviesReviewTopXWordsCount"
    int_one = F.col("verb").isin(*[v for v, a in COMMAND_VERBS.items() if a and a[0] == "int"])
    numbers_ok = (F.when(int_two, _int_arg_ok(1) & _int_arg_ok(2))
                  .when(int_one, _int_arg_ok(1)).otherwise(F.lit(True)))
    reason = (F.when(~F.col("verb").isin(*COMMAND_VERBS), F.lit("unknown_verb"))
              .when(F.size("parts") < _arity() + 1, F.lit("missing_argument"))
              .when(~numbers_ok, F.lit("bad_number")))
    return (parsed.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()))


def _fmt(c: F.Column) -> F.Column:
    """Numbers as the original report prints them (Java-style doubles)."""
    return c.cast("string")


def _product_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("score").alias("scored_count"),
        F.sum("score").alias("score_sum"))


def _positions_join(commands: DataFrame, limit: F.Column, ranked: DataFrame,
                    keys: list[str], max_limit: int) -> DataFrame:
    """Result lines of top-k commands: positions 1..limit joined to a ranked table."""
    limited = commands.withColumn("_limit", F.greatest(F.lit(0), limit))
    return (explode_positions(limited, "_limit", "position_k", max_limit=max_limit)
            .join(ranked, keys + ["position_k"])
            .select("request_id", "position", F.col("position_k").alias("idx"), "line"))


def evaluate_commands(valid: DataFrame, reviews: DataFrame) -> DataFrame:
    """Result lines (request_id, position, idx, line) of valid commands; idx 0 is the echo."""
    valid = reliable_checkpoint(valid.select(
        "request_id", "position", "command", "verb",
        F.get(F.col("parts"), 1).alias("arg1"), F.get(F.col("parts"), 2).alias("arg2")))
    stats = reliable_checkpoint(_product_stats(reviews))
    # One row per verb in use (at most 11): the largest integer arguments of each.
    maxima = {r["verb"]: (int(r["a1"] or 0), int(r["a2"] or 0)) for r in valid.groupBy("verb").agg(
        F.max(F.col("arg1").try_cast("int")).alias("a1"),
        F.max(F.col("arg2").try_cast("int")).alias("a2")).collect()}
    verbs = set(maxima)
    pieces = [valid.select("request_id", "position", F.lit(0).alias("idx"), F.col("command").alias("line"))]

    averages = (stats.filter(F.col("scored_count") > 0)
                .select("product_id", "scored_count",
                        round5(F.col("score_sum") / F.col("scored_count")).alias("avg_score")))
    by_avg = [F.desc("avg_score"), F.asc("product_id")]
    by_count = [F.desc("review_count"), F.asc("product_id")]

    def of(verb: str) -> DataFrame:
        return valid.filter(F.col("verb") == verb)

    def k_max(verb: str) -> int:
        return maxima[verb][0]

    def ranked_lines(source: DataFrame, order: list, k: int, line: F.Column) -> tuple[DataFrame, int]:
        best = top_k(source, order, k, "position_k").select(
            F.col("position_k").cast("bigint").alias("position_k"), line.alias("line"))
        best = reliable_checkpoint(best)
        return best, best.count()

    if "totalMoviesAverageScore" in verbs:
        total = reviews.agg(F.coalesce(round5(F.avg("score")), F.lit(0.0)).alias("v"))
        line = total.select(F.concat(F.lit("Total average: "), _fmt(F.col("v"))).alias("line"))
        pieces.append(_scalar_lines(of("totalMoviesAverageScore"), line, "totalMoviesAverageScore"))
    if "movieWithHighestAverage" in verbs:
        best = top_k(averages, by_avg, 1).select(F.format_string(
            "Movie{productId='%s', score=%s}", "product_id", _fmt(F.col("avg_score"))).alias("m"))
        line = (best.agg(F.max("m").alias("m"))
                .select(F.concat(F.lit("The movie with highest average:  "),
                                 F.coalesce("m", F.lit(""))).alias("line")))
        pieces.append(_scalar_lines(of("movieWithHighestAverage"), line, "movieWithHighestAverage"))
    if "mostReviewedProduct" in verbs:
        best = top_k(stats, by_count, 1).select("product_id")
        line = (best.agg(F.max("product_id").alias("p"))
                .select(F.concat(F.lit("The most reviewed movie product id is "),
                                 F.coalesce("p", F.lit(NO_PRODUCT))).alias("line")))
        pieces.append(_scalar_lines(of("mostReviewedProduct"), line, "mostReviewedProduct"))
    if "moviesCount" in verbs:
        line = stats.agg(F.count(F.lit(1)).alias("n")).select(
            F.format_string("Total number of distinct movies reviewed [%d].", "n").alias("line"))
        pieces.append(_scalar_lines(of("moviesCount"), line, "moviesCount"))
    if "totalMovieAverage" in verbs:
        pieces.append(_pattern_average_lines(of("totalMovieAverage"), stats))
    if "getTopKMoviesAverage" in verbs:
        cmds = of("getTopKMoviesAverage")
        ranked, n = ranked_lines(averages, by_avg, k_max("getTopKMoviesAverage"), F.format_string(
            "Movie{productId='%s', score=%s}", "product_id", _fmt(F.col("avg_score"))))
        pieces.append(_positions_join(cmds, F.least(F.col("arg1").cast("int"), F.lit(n)), ranked, [], n))
    if "reviewCountPerMovieTopKMovies" in verbs:
        cmds = of("reviewCountPerMovieTopKMovies")
        ranked, n = ranked_lines(stats, by_count, k_max("reviewCountPerMovieTopKMovies"), F.format_string(
            "Movie product id = [%s], reviews count [%d].", "product_id", "review_count"))
        pieces.append(_positions_join(cmds, F.least(F.col("arg1").cast("int"), F.lit(n)), ranked, [], n))
    if "moviesReviewWordsCount" in verbs:
        cmds = of("moviesReviewWordsCount")
        ranked, n = ranked_lines(word_counts(reviews), by_word_count(), k_max("moviesReviewWordsCount"),
                                 F.format_string("Word = [%s], number of occurrences [%d].",
                                                 "word", "word_count"))
        pieces.append(_positions_join(cmds, F.least(F.col("arg1").cast("int"), F.lit(n)), ranked, [], n))
    if "topKHelpfullUsers" in verbs:
        cmds = of("topKHelpfullUsers")
        ranked, n = ranked_lines(user_helpfulness(reviews), [F.desc("helpfulness"), F.asc("user_id")],
                                 k_max("topKHelpfullUsers"), F.format_string(
                                     "User id = [%s], helpfulness [%s].", "user_id",
                                     _fmt(F.col("helpfulness"))))
        pieces.append(_positions_join(cmds, F.least(F.col("arg1").cast("int"), F.lit(n)), ranked, [], n))
    if "mostPopularMovieReviewedByKUsers" in verbs:
        pieces.append(_min_reviews_lines(of("mostPopularMovieReviewedByKUsers"), averages))
    if "topYMoviesReviewTopXWordsCount" in verbs:
        pieces.append(_top_product_word_lines(of("topYMoviesReviewTopXWordsCount"), reviews, stats,
                                              maxima["topYMoviesReviewTopXWordsCount"][1]))

    lines = pieces[0]
    for piece in pieces[1:]:
        lines = lines.unionByName(piece)
    return lines


def _scalar_lines(cmds: DataFrame, line: DataFrame, verb: str) -> DataFrame:
    """A one-row result line attached to every command of a verb (a one-row broadcast)."""
    return (cmds.join(F.broadcast(line.withColumn("verb", F.lit(verb))), "verb")
            .select("request_id", "position", F.lit(1).alias("idx"), "line"))


def _pattern_average_lines(cmds: DataFrame, stats: DataFrame) -> DataFrame:
    """'Movies P average is v' for substring patterns, as an equi-join on substrings.

    Every product id is cut into its substrings of each pattern length in use,
    so "id contains pattern" becomes "substring equals pattern".
    """
    patterns = cmds.select(F.col("arg1").alias("pattern")).distinct()
    # One value per distinct pattern length in the command files.
    lengths = sorted({r[0] for r in patterns.select(F.length("pattern")).distinct().collect()})
    cuts = []
    for n in lengths:
        if n == 0:
            cuts.append(F.array(F.lit("")))
        else:
            starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("product_id") - n + 1))
            cut = F.transform(starts, lambda i: F.substring(F.col("product_id"), i, n))
            cuts.append(F.when(F.length("product_id") >= n, cut).otherwise(F.array().cast("array<string>")))
    pieces = (stats.filter(F.col("scored_count") > 0)
              .select("product_id", "scored_count", "score_sum",
                      F.explode(F.array_distinct(F.flatten(F.array(*cuts)))).alias("pattern")))
    sums = (pieces.join(patterns, "pattern", "left_semi").groupBy("pattern")
            .agg(F.sum("score_sum").alias("s"), F.sum("scored_count").alias("c")))
    values = patterns.join(sums, "pattern", "left").select(
        "pattern", F.coalesce(round5(F.col("s") / F.col("c")), F.lit(0.0)).alias("v"))
    return (cmds.join(values, cmds.arg1 == values.pattern)
            .select("request_id", "position", F.lit(1).alias("idx"),
                    F.concat(F.lit("Movies "), F.col("arg1"), F.lit(" average is "), _fmt(F.col("v")))
                    .alias("line")))


def _min_reviews_lines(cmds: DataFrame, averages: DataFrame) -> DataFrame:
    """Best product among those with at least N scored rows, for every N in use.

    Products are ranked once by (mean desc, id).  For each scored-row count c
    the best rank with exactly c rows is kept; a running minimum over c in
    descending order then answers "at least N" for all N together.  That
    window holds one row per distinct count, at most sqrt(2 * rows) of them.
    """
    ranked = reliable_checkpoint(global_positions(
        averages, [F.desc("avg_score"), F.asc("product_id")], "rank_pos"))
    levels = ranked.groupBy(F.col("scored_count").alias("c")).agg(F.min("rank_pos").alias("best"))
    asks = cmds.select(F.col("arg1").cast("int").cast("bigint").alias("c")).distinct()
    combined = (levels.select("c", "best", F.lit(0).alias("ask"))
                .unionByName(asks.select("c", F.lit(None).cast("bigint").alias("best"),
                                         F.lit(1).alias("ask"))))
    w = Window.orderBy(F.desc("c"), F.asc("ask")).rowsBetween(Window.unboundedPreceding, 0)
    answers = (combined.withColumn("best", F.min("best").over(w)).filter(F.col("ask") == 1)
               .join(ranked.select(F.col("rank_pos").alias("best"), "product_id"), "best", "left")
               .select(F.col("c").alias("n"), "product_id"))
    return (cmds.withColumn("n", F.col("arg1").cast("int").cast("bigint")).join(answers, "n")
            .select("request_id", "position", F.lit(1).alias("idx"),
                    F.concat(F.lit("Most popular movie with highest average score, reviewed by at least "),
                             F.col("n").cast("string"), F.lit(" users "),
                             F.coalesce("product_id", F.lit(""))).alias("line")))


def _nested_word_counts(limits: DataFrame, products: DataFrame, reviews: DataFrame, n_products: int) -> DataFrame:
    """Word counts over the first ``lim`` products, for every limit at once: (lim, word, word_count).

    Each set of products holds the smaller ones, so a product belongs to the
    ring between two limits.  Words are counted once per ring, and a running sum over a
    word's rings, one row per limit in use, gives its count for every limit.
    """
    by_limit = Window.orderBy("lim")
    rings = reliable_checkpoint(limits.select(
        "lim", F.row_number().over(by_limit).alias("ring"), F.coalesce(F.lag("lim").over(by_limit), F.lit(0)).alias("inner")))
    n_rings = rings.count()
    members = explode_positions(rings.withColumn("width", F.col("lim") - F.col("inner")), "width", "step", max_limit=n_products)
    members = (members.select("ring", (F.col("inner") + F.col("step")).alias("ppos"))
               .join(products.select("ppos", "product_id"), "ppos").select("ring", "product_id"))
    counts = (reviews.filter(F.col("text").isNotNull()).select("product_id", "text").join(members, "product_id")
              .select("ring", F.explode(tokens("text")).alias("word"))
              .groupBy("ring", "word").agg(F.count(F.lit(1)).alias("n")))
    by_ring = Window.partitionBy("word").orderBy("ring")
    sums = counts.select("word", F.sum("n").over(by_ring).alias("word_count"), "ring",
                         F.coalesce(F.lead("ring").over(by_ring), F.lit(n_rings + 1)).alias("next"))
    return (sums.select("word", "word_count", F.explode(F.sequence("ring", F.col("next") - 1)).alias("ring"))
            .join(rings.select("ring", "lim"), "ring").select("lim", "word", "word_count"))


def _top_product_word_lines(cmds: DataFrame, reviews: DataFrame, stats: DataFrame, x_max: int) -> DataFrame:
    """Pooled top words over the Y most reviewed products, for every (Y, X) in use."""
    cmds = cmds.withColumn("y", F.col("arg1").cast("int")).withColumn("x", F.col("arg2").cast("int"))
    products = reliable_checkpoint(global_positions(
        stats, [F.desc("review_count"), F.asc("product_id")], "ppos"))
    n_products = products.count()
    ys = reliable_checkpoint(cmds.filter((F.col("y") > 0) & (F.col("x") > 0)).select("y").distinct()
                             .withColumn("lim", F.least(F.col("y"), F.lit(n_products)).cast("bigint")))
    pooled = _nested_word_counts(ys.select("lim").distinct(), products, reviews, n_products).join(ys, "lim").select("y", "word", "word_count")
    x_max = max(x_max, 0)
    line = F.format_string("Word = [%s], number of occurrences [%d].", "word", "word_count").alias("line")
    if x_max <= ranking.SMALL_K:
        # Spark keeps at most x_max rows per y in each task before the shuffle.
        numbered = pooled.withColumn("position_k", F.row_number().over(
            Window.partitionBy("y").orderBy(*by_word_count()))).filter(F.col("position_k") <= x_max)
    else:
        # One total order over (y, count, word), numbered without a per-y window.
        ordered = global_positions(pooled, [F.asc("y"), *by_word_count()], "g")
        starts = ordered.groupBy("y").agg(F.min("g").alias("g0"))
        numbered = (ordered.join(starts, "y")
                    .withColumn("position_k", F.col("g") - F.col("g0") + 1)
                    .filter(F.col("position_k") <= x_max))
    ranked = numbered.select("y", F.col("position_k").cast("bigint").alias("position_k"), line)
    ranked = reliable_checkpoint(ranked)
    # A command never expands past the words its pool has, however large its x.
    per_y = ranked.groupBy("y").agg(F.count(F.lit(1)).alias("n_y"))
    longest = int(per_y.agg(F.max("n_y")).first()[0] or 0)
    limited = (cmds.join(per_y, "y", "left")
               .withColumn("_lim", F.when(F.col("y") > 0, F.least(F.col("x"), F.coalesce("n_y", F.lit(0))))
                           .otherwise(F.lit(0))))
    return _positions_join(limited, F.col("_lim"), ranked, ["y"], longest)


def number_report_lines(lines: DataFrame) -> DataFrame:
    """(request_id, line_no, line): result lines numbered in command order per file.

    Each command's line count is summed and offset by the counts of the
    commands before it in the same file (a window over command rows, not
    over report lines).
    """
    counts = lines.groupBy("request_id", "position").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(
        Window.partitionBy("request_id").orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (lines.join(offsets.select("request_id", "position", "offset"), ["request_id", "position"])
            .select("request_id", (F.col("offset") + F.col("idx") + 1).cast("int").alias("line_no"), "line"))
