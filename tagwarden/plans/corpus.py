"""Corpus jobs: payload lists to a labelled corpus, and repair of broken CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corpus as ops
from ..sources.payloads import payload_lines
from ..sources.ragged import repair_ragged_lines, write_semicolon_texts
from ..tables import output_dir, read_table


def job_start(created_at: dt.datetime | None = None) -> Column:
    """The one timestamp stamped on every row of a corpus run."""
    ts = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts).cast("timestamp")


def read_payload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return payload_lines(read_table(spark, base_dir, "payload_list"))


def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload lines for corpora, which treat URL lists like any other file."""
    return payload_lines(read_table(spark, base_dir, "payload_list"), url_lists=False)


def training_corpus(spark: SparkSession, base_dir: str, created_at: dt.datetime | None = None) -> DataFrame:
    return ops.build_corpus(spark, corpus_lines(spark, base_dir), job_start(created_at), labelled=True)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and read it back, so that nothing that follows works it out again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_training_corpus(
    spark: SparkSession, base_dir: str, created_at: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Build, write (corpus, per-class files, statistics) and return the labelled corpus."""
    ts = job_start(created_at)
    out = out_dir or output_dir(spark, base_dir, "training_corpus")
    corpus = _written(ops.build_corpus(spark, corpus_lines(spark, base_dir), ts, labelled=True), f"{out}/corpus")
    ops.write_corpus(corpus, ops.corpus_stats(corpus, ts), out, labelled=True)
    return corpus


def build_unlabelled_corpus(
    spark: SparkSession, base_dir: str, created_at: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    ts = job_start(created_at)
    out = out_dir or output_dir(spark, base_dir, "unlabelled_corpus")
    corpus = _written(ops.build_corpus(spark, corpus_lines(spark, base_dir), ts, labelled=False), f"{out}/corpus")
    ops.write_corpus(corpus, ops.unlabelled_stats(corpus, ts), out, labelled=False)
    return corpus


def corpus_stats(spark: SparkSession, base_dir: str, created_at: dt.datetime | None = None) -> DataFrame:
    ts = job_start(created_at)
    corpus = ops.build_corpus(spark, corpus_lines(spark, base_dir), ts, labelled=True)
    return ops.corpus_stats(corpus, ts)


def repair_training_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted records; the cleaned texts and the rejected lines are written alongside."""
    accepted, rejected = repair_ragged_lines(read_table(spark, base_dir, "ragged_lines"))
    out = out_dir or output_dir(spark, base_dir, "repaired_csv")
    accepted = _written(accepted, f"{out}/accepted")
    write_semicolon_texts(accepted, f"{out}/texts_csv")
    rejected.write.mode("overwrite").parquet(f"{out}/rejects")
    return accepted


# Reference SQL (DuckDB dialect).
SQL_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
READ_PAYLOAD_LINES_SQL = f"""
WITH l AS (SELECT line_id, file_name, line,
                  regexp_replace(line, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g') AS value FROM payload_list)
SELECT line_id, file_name, value FROM l
WHERE length(value) > 0
  AND NOT (CASE WHEN suffix(file_name, 'urls.txt') THEN starts_with(value, '#') ELSE starts_with(line, '#') END)
"""
REPAIR_TRAINING_CSV_SQL = f"""
WITH b AS (SELECT line_id, file_name, regexp_replace(line, '\\r$', '') AS record FROM ragged_lines WHERE line_no <> 1),
a AS (SELECT line_id, file_name,
             regexp_extract(record, '(?s)^([^,]*),(.*),([^,]*)$', 1) AS f1,
             regexp_extract(record, '(?s)^([^,]*),(.*),([^,]*)$', 2) AS f2,
             regexp_extract(record, '(?s)^([^,]*),(.*),([^,]*)$', 3) AS f3
      FROM b WHERE regexp_matches(record, '(?s)^([^,]*),(.*),([^,]*)$')),
s AS (SELECT *, regexp_replace(f2, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g') AS t0,
             regexp_replace(f1, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g') AS i0,
             regexp_replace(f3, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g') AS l0 FROM a),
q AS (SELECT *, CASE WHEN length(t0) >= 2 AND starts_with(t0, '"') AND suffix(t0, '"')
                     THEN substr(t0, 2, length(t0) - 2) ELSE t0 END AS t1 FROM s)
SELECT line_id, file_name,
       CASE WHEN regexp_matches(i0, '^[+-]?[0-9]+$') THEN TRY_CAST(i0 AS BIGINT) END AS id,
       CASE WHEN length(t1) >= 2 AND starts_with(t1, '''') AND suffix(t1, '''')
            THEN substr(t1, 2, length(t1) - 2) ELSE t1 END AS text,
       CASE WHEN regexp_matches(l0, '^[+-]?[0-9]+$') THEN TRY_CAST(l0 AS INTEGER) END AS label
FROM q
"""
