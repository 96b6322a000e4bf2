"""Command validation and the per-file reports, checked line by line."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.operators import ratings, text
from reviewlens.operators.commands import validate_commands
from reviewlens.plans import commands as jobs
from tests.oracle import assert_matches_sql


def test_validation_matches_sql(spark, odd_dir):
    assert_matches_sql(jobs.validate_query_requests(spark, odd_dir), odd_dir,
                       jobs.VALIDATE_QUERY_REQUESTS_SQL)


def test_validation_cases(spark):
    # Command lines made up for the test, most of them malformed on purpose.
    cmds = ["getTopKMoviesAverage 4", "getTopKMoviesAverage  4", "gettopkmoviesaverage 4",
            "topYMoviesReviewTopXWordsCount 3", "topYMoviesReviewTopXWordsCount 3 x",
            "moviesCount extra", "   ", "totalMovieAverage  ", "topKHelpfullUsers 99999999999",
            "topKHelpfullUsers +5 "]
    df = spark.createDataFrame([(1, i + 1, c) for i, c in enumerate(cmds)],
                               "request_id long, position int, command string")
    got = [(r.verb, r.reason) for r in validate_commands(df).orderBy("position").collect()]
    assert got == [("getTopKMoviesAverage", None), ("getTopKMoviesAverage", "bad_number"),
                   ("gettopkmoviesaverage", "unknown_verb"),
                   ("topYMoviesReviewTopXWordsCount", "missing_argument"),
                   ("topYMoviesReviewTopXWordsCount", "bad_number"), ("moviesCount", None),
                   ("", "unknown_verb"), ("totalMovieAverage", "missing_argument"),
                   ("topKHelpfullUsers", "bad_number"), ("topKHelpfullUsers", None)]


def _expected_lines(reviews, command: str) -> list[str]:
    """Evaluate one command with the single-query operators (the slow, obvious way)."""
    parts = command.rstrip(" ").split(" ")
    verb, args = parts[0], parts[1:]
    out = [command]

    def num(v):
        return str(float(v)) if v is not None else None

    def spark_num(v):
        return reviews.sparkSession.createDataFrame([(float(v),)], "v double").select(
            F.col("v").cast("string")).first()[0]

    if verb == "totalMoviesAverageScore":
        out.append("Total average: " + spark_num(ratings.overall_average_score(reviews).first()[0]))
    elif verb == "totalMovieAverage":
        v = ratings.product_average_score(reviews, args[0]).first()["avg_score"]
        out.append(f"Movies {args[0]} average is {spark_num(v)}")
    elif verb == "getTopKMoviesAverage":
        for r in ratings.top_products_by_average(reviews, int(args[0])).collect():
            out.append(f"Movie{{productId='{r.product_id}', score={spark_num(r.avg_score)}}}")
    elif verb == "movieWithHighestAverage":
        r = ratings.highest_average_product(reviews).first()
        m = f"Movie{{productId='{r.product_id}', score={spark_num(r.avg_score)}}}" if r else ""
        out.append("The movie with highest average:  " + m)
    elif verb == "reviewCountPerMovieTopKMovies":
        for r in ratings.top_products_by_review_count(reviews, int(args[0])).collect():
            out.append(f"Movie product id = [{r.product_id}], reviews count [{r.review_count}].")
    elif verb == "mostReviewedProduct":
        r = ratings.most_reviewed_product(reviews).first()
        out.append("The most reviewed movie product id is " + (r.product_id if r else "No Movies Found !!!"))
    elif verb == "mostPopularMovieReviewedByKUsers":
        r = ratings.best_product_with_min_reviews(reviews, int(args[0])).first()
        out.append(f"Most popular movie with highest average score, reviewed by at least {int(args[0])} users "
                   + (r.product_id if r else ""))
    elif verb == "moviesReviewWordsCount":
        for r in text.top_words(reviews, int(args[0])).collect():
            out.append(f"Word = [{r.word}], number of occurrences [{r.word_count}].")
    elif verb == "topYMoviesReviewTopXWordsCount":
        for r in text.top_words_in_top_products(reviews, int(args[0]), int(args[1])).collect():
            out.append(f"Word = [{r.word}], number of occurrences [{r.word_count}].")
    elif verb == "topKHelpfullUsers":
        for r in ratings.top_helpful_users(reviews, int(args[0])).collect():
            out.append(f"User id = [{r.user_id}], helpfulness [{spark_num(r.helpfulness)}].")
    elif verb == "moviesCount":
        out.append(f"Total number of distinct movies reviewed [{ratings.distinct_product_count(reviews).first()[0]}].")
    del num
    return out


def test_reports_equal_one_command_at_a_time(spark, odd_dir):
    requests = jobs.query_requests(spark, odd_dir)
    chosen = [r[0] for r in requests.select("request_id").distinct().orderBy("request_id").limit(3).collect()]
    requests = requests.filter(F.col("request_id").isin(chosen))
    reviews = jobs.reviews(spark, odd_dir)
    got = {}
    for r in jobs.command_report_lines(requests, reviews).collect():
        got.setdefault(r.request_id, []).append((r.line_no, r.line))
    checked = validate_commands(requests).filter("valid").select("request_id", "position", "command")
    expected = {}
    for r in checked.orderBy("request_id", "position").collect():
        expected.setdefault(r.request_id, []).extend(_expected_lines(reviews, r.command))
    assert set(got) == set(expected)
    for rid, lines in got.items():
        assert [n for n, _ in sorted(lines)] == list(range(1, len(lines) + 1))
        assert [line for _, line in sorted(lines)] == expected[rid]


def test_huge_arguments_list_everything_once(spark, odd_dir):
    from reviewlens.operators import ranking
    reviews = jobs.reviews(spark, odd_dir)
    cmds = ["topYMoviesReviewTopXWordsCount 3 2147483647", "getTopKMoviesAverage 2147483647",
            "topYMoviesReviewTopXWordsCount 3 5"]
    requests = spark.createDataFrame([(7, i + 1, c) for i, c in enumerate(cmds)],
                                     "request_id long, position int, command string")
    saved = ranking.SMALL_K
    ranking.SMALL_K = 50
    try:
        lines = [r.line for r in jobs.command_report_lines(requests, reviews).orderBy("line_no").collect()]
    finally:
        ranking.SMALL_K = saved
    pooled = text.top_words_in_top_products(reviews, 3, 10**9).count()
    products = ratings.product_averages(reviews).count()
    assert len(lines) == 3 + pooled + products + 5
    assert lines[0] == cmds[0] and lines[1 + pooled] == cmds[1]
    top5 = [f"Word = [{r.word}], number of occurrences [{r.word_count}]."
            for r in text.top_words_in_top_products(reviews, 3, 5).collect()]
    assert lines[-5:] == top5
