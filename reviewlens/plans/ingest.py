"""Ingestion jobs over raw delivered review lines (``review_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import ingest as ops
from reviewlens.session import run_folder
from reviewlens.sources.review_lines import rejected_lines, valid_reviews
from reviewlens.sources.sinks import write_table
from reviewlens.sources.tables import review_lines

LATENESS_DAYS = 30
MERGE_ROUNDS = 3

# DuckDB statement of the line rules: split at tabs, values from two
# characters after each field's first colon, and the first failing check.
PARSED_LINES_CTE = r"""
WITH s AS (SELECT *, string_split(line, chr(9)) AS f FROM review_lines),
v AS (SELECT *, list_transform(f, lambda x: substring(x, instr(x, ':') + 2, 1000000000)) AS val FROM s),
p AS (
  SELECT *,
    CASE WHEN len(f) < 8 THEN 'too_few_fields'
         WHEN len(list_filter(f[1:8], lambda x: length(x) <= instr(x, ':'))) > 0 THEN 'empty_field'
         WHEN NOT regexp_full_match(val[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN 'bad_score'
         WHEN NOT regexp_full_match(val[6], '^[+-]?[0-9]+$')
              OR TRY_CAST(val[6] AS BIGINT) IS NULL THEN 'bad_time'
    END AS reason
  FROM v)
"""

VALUES_SQL = """val[1] AS product_id, val[2] AS user_id, val[3] AS profile_name, val[4] AS helpfulness,
       CAST(val[5] AS DOUBLE) AS score, CAST(val[6] AS BIGINT) AS review_time,
       val[7] AS summary, val[8] AS text"""

INGEST_REVIEW_LINES_SQL = PARSED_LINES_CTE + f"""
SELECT file_name, line_no, {VALUES_SQL} FROM p WHERE reason IS NULL
"""

REJECT_REVIEW_LINES_SQL = PARSED_LINES_CTE + """
SELECT file_name, line_no, batch_id, line, reason FROM p WHERE reason IS NOT NULL
"""

REVIEW_LINE_BATCH_SUMMARY_SQL = PARSED_LINES_CTE + """
SELECT batch_id, count(DISTINCT file_name) AS files, count(*) AS lines,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS valid_lines,
       CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS rejected_lines,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM p GROUP BY batch_id
"""

DUPLICATE_REVIEW_LINES_SQL = """
SELECT file_name, line_no, line, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM review_lines GROUP BY file_name, line_no, line HAVING count(*) > 1
"""

COMPARE_FILE_DELIVERIES_SQL = """
WITH h AS (SELECT DISTINCT file_name, batch_id, line_no, line FROM review_lines),
d AS (SELECT file_name, batch_id, count(*) AS lines,
             lag(batch_id) OVER (PARTITION BY file_name ORDER BY batch_id) AS previous
      FROM h GROUP BY file_name, batch_id),
c AS (SELECT d.*,
        (SELECT count(*) FROM (SELECT line_no, line FROM h WHERE h.file_name = d.file_name AND h.batch_id = d.batch_id
           EXCEPT SELECT line_no, line FROM h WHERE h.file_name = d.file_name AND h.batch_id = d.previous)) AS added,
        (SELECT count(*) FROM (SELECT line_no, line FROM h WHERE h.file_name = d.file_name AND h.batch_id = d.previous
           EXCEPT SELECT line_no, line FROM h WHERE h.file_name = d.file_name AND h.batch_id = d.batch_id)) AS gone
      FROM d)
SELECT file_name, batch_id, lines, added AS new_lines, gone AS gone_lines,
       CASE WHEN previous IS NULL THEN 'first' WHEN added = 0 AND gone = 0 THEN 'same' ELSE 'changed' END AS status
FROM c
"""

LATE_REVIEW_LINES_SQL = PARSED_LINES_CTE + f"""
, t AS (
  SELECT file_name, line_no, batch_id, CAST(val[6] AS BIGINT) AS review_time, arrived_at,
         CAST(floor(epoch(arrived_at) / 86400) AS BIGINT)
           - CAST(floor(CAST(val[6] AS BIGINT) / 86400) AS BIGINT) AS lag_days
  FROM p WHERE reason IS NULL)
SELECT file_name, line_no, batch_id, review_time, arrived_at, lag_days,
       CASE WHEN lag_days > {LATENESS_DAYS} THEN 'late' ELSE 'early' END AS kind
FROM t WHERE lag_days > {LATENESS_DAYS} OR lag_days < 0
"""

MERGE_REVIEW_BATCHES_SQL = PARSED_LINES_CTE + f"""
, w AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                               ORDER BY batch_id DESC, arrived_at DESC, line DESC) AS rn
  FROM p)
SELECT file_name, line_no, batch_id, {VALUES_SQL} FROM w WHERE rn = 1 AND reason IS NULL
"""


def ingest_lines(spark: SparkSession, lines: DataFrame, strict: bool = False) -> dict[str, str]:
    """Validate and parse raw lines; write the typed review table and the quarantine.

    Returns the written paths.  In strict mode the job fails on the first
    invalid line instead of quarantining it.
    """
    rejects = rejected_lines(lines)
    if strict:
        bad = rejects.limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(f"invalid review line {row.file_name}:{row.line_no} ({row.reason})")
    folder = run_folder(spark, "ingest_review_lines")
    table = write_table(valid_reviews(lines), f"{folder}/reviews")
    quarantine = write_table(rejects, f"{folder}/quarantine")
    return {"reviews": table, "quarantine": quarantine}


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered lines into a typed review table; returns that table."""
    paths = ingest_lines(spark, review_lines(spark, data_dir))
    return spark.read.parquet(paths["reviews"])


def reject_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid raw line with the first reason it fails."""
    return rejected_lines(review_lines(spark, data_dir))


def review_line_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch: files, lines, valid and rejected lines, arrival span."""
    return ops.review_line_batch_summary(review_lines(spark, data_dir))


def duplicate_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that arrived more than once."""
    return ops.duplicate_review_lines(review_lines(spark, data_dir))


def compare_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivery of a file is its first, an exact re-send or a changed one."""
    return ops.compare_file_deliveries(review_lines(spark, data_dir))


def late_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines reviewed long before, or after, the day their file arrived."""
    return ops.late_review_lines(review_lines(spark, data_dir), LATENESS_DAYS)


def merge_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered batches, in batch order, into a stored review table.

    The batches are merged in MERGE_ROUNDS consecutive groups; the stored
    table is then read back as the current review table.
    """
    lines = review_lines(spark, data_dir)
    # One value per delivery hour: a small list that bounds the merge rounds.
    batch_ids = [r[0] for r in lines.select("batch_id").distinct().orderBy("batch_id").collect()]
    folder = run_folder(spark, "merge_review_batches")
    table = f"{folder}/reviews_log"
    if not batch_ids:
        return ops.current_reviews_of(lines.limit(0))
    step = max(1, -(-len(batch_ids) // MERGE_ROUNDS))
    for i in range(0, len(batch_ids), step):
        lo, hi = batch_ids[i], batch_ids[min(i + step, len(batch_ids)) - 1]
        incoming = lines.filter(F.col("batch_id").between(lo, hi))
        ops.merge_batch(spark, table, incoming, first=(i == 0))
    ops.quarantined_lines(spark, table).write.parquet(f"{folder}/quarantine")
    return ops.current_reviews(spark, table)
