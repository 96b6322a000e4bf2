"""reviewlens: product-review analytics as Spark DataFrame jobs.

The package loads review tables (typed rows or raw tab-separated lines),
answers rating, ranking, word-count and helpfulness questions, ranks
reviewers by PageRank over the co-review graph, fits and evaluates an ALS
recommender, and keeps running aggregates over arriving line batches.

Layout:
  sources/    table loading, raw-line parsing and validation, result sinks
  functions/  column expressions shared by every job (rounding, tokens, votes)
  operators/  DataFrame -> DataFrame operators, one module per area
  plans/      jobs of (spark, data_dir) that load tables and run operators
  streaming/  Structured Streaming jobs over arriving review-line batches
"""

__version__ = "0.1.0"
