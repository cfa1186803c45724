"""Comment-board jobs that need no detector: validation, appends, the feed, reasons per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import utc_day
from ..operators import board as ops
from ..tables import output_dir, path_exists, read_table


def validate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.validate_posts(read_table(spark, base_dir, "message_posts"))


def board_max_id(stored: DataFrame) -> int:
    """Largest stored ID, 0 for an empty board (one scalar reaches the driver)."""
    return int(stored.agg(F.coalesce(F.max("ID"), F.lit(0)).alias("m")).collect()[0]["m"])


ADDED_SCHEMA = "post_id bigint, ID bigint, UserName string, Date timestamp, Text string"


def added_rows(spark: SparkSession, board_dir: str) -> DataFrame:
    """What earlier runs added to the board kept in ``board_dir``."""
    reader = spark.read.schema(ADDED_SCHEMA)
    return reader.parquet(board_dir) if path_exists(spark, board_dir) else spark.createDataFrame([], ADDED_SCHEMA)


def add_to_board(spark: SparkSession, base_dir: str, accepted: DataFrame, board_dir: str) -> DataFrame:
    """Add the accepted posts that the board lacks, after its last ID; all rows that runs have added.

    Earlier rows stay as they are and a repeated run adds none.  One writer at a time may add.
    """
    earlier = added_rows(spark, board_dir)
    last = max(board_max_id(read_table(spark, base_dir, "stored_messages")), board_max_id(earlier))
    new = accepted.join(earlier.select("post_id"), "post_id", "left_anti")
    ops.assign_board_ids(new, last).write.mode("append").parquet(board_dir)
    return added_rows(spark, board_dir)


def append_messages(spark: SparkSession, base_dir: str, board_dir: str | None = None) -> DataFrame:
    """New board rows for the valid posts, appended to the board's table of additions."""
    valid = validate_messages(spark, base_dir).where(F.col("reject_reason").isNull())
    added = add_to_board(spark, base_dir, valid, board_dir or output_dir(spark, base_dir, "board_appended"))
    return added.join(valid, "post_id", "left_semi").select("ID", "UserName", "Date", "Text")


def list_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.feed(read_table(spark, base_dir, "stored_messages"))


def rejection_reasons_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validate_messages(spark, base_dir).where(F.col("reject_reason").isNotNull())
    return v.groupBy(utc_day("received_at").alias("day"), "reject_reason").agg(F.count(F.lit(1)).alias("posts"))


# Reference SQL (DuckDB dialect).
VALIDATE_MESSAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (post_id) post_id, received_at, body FROM message_posts),
j AS (SELECT post_id, received_at,
             CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL ELSE CAST(body AS JSON) END AS v FROM p),
t AS (SELECT post_id, received_at, v,
             coalesce(json_type(v) = 'OBJECT', false) AS is_object,
             json_type(v, '$.UserName') AS tn, json_type(v, '$.Text') AS tt FROM j),
s AS (SELECT *, CASE WHEN tn = 'VARCHAR' THEN v ->> '$.UserName' END AS user_name,
                CASE WHEN tt = 'VARCHAR' THEN v ->> '$.Text' END AS text FROM t)
SELECT post_id, received_at, user_name, text,
       CASE WHEN NOT is_object THEN 'malformed_body'
            WHEN tn IS NULL OR tt IS NULL THEN 'missing_field'
            WHEN user_name IS NULL OR text IS NULL THEN 'not_a_string'
            WHEN length(user_name) > 25 THEN 'name_too_long'
            WHEN length(text) > 1000 THEN 'text_too_long' END AS reject_reason
FROM s
"""
APPEND_MESSAGES_SQL = f"""
WITH v AS ({VALIDATE_MESSAGES_SQL}),
m AS (SELECT coalesce(max(ID), 0) AS m FROM stored_messages)
SELECT m.m + row_number() OVER (ORDER BY received_at, post_id) AS ID, user_name AS UserName,
       date_trunc('second', received_at) AS Date, text AS Text
FROM v, m WHERE reject_reason IS NULL
"""
LIST_MESSAGES_SQL = "SELECT UserName, Text, Date FROM stored_messages"
REJECTION_REASONS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, reject_reason, count(*) AS posts
FROM ({VALIDATE_MESSAGES_SQL}) WHERE reject_reason IS NOT NULL GROUP BY ALL
"""
