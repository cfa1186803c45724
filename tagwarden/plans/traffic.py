"""Jobs over stored traffic: the sanitized request log, its summaries, raw request fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import traffic as ops
from ..tables import output_dir, read_table

# Rank accuracy of the latency percentiles: within 1 / accuracy of the group size
# (the report needs 1%; a larger value only grows every group's sketch).
PERCENTILE_ACCURACY = 1_000


def distinct_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_requests(read_table(spark, base_dir, "request_log"))


def without_copies(table: DataFrame, key: str) -> DataFrame:
    """The rows of a table just read from Parquet, without those that repeat an earlier row's ``key``.

    Only keys and row addresses are shuffled: the few extra copies are found by them and left out by
    an anti-join on their addresses, so all other rows stay where they were read.
    """
    address = F.struct("_metadata.file_path", "_metadata.row_index").alias("_address")
    rows = table.select("*", address)
    addresses = rows.select(key, "_address")
    first = addresses.groupBy(key).agg(F.min("_address").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1")
    extra = addresses.join(first, key).where("_address <> _first").select("_address")
    return rows.join(extra, "_address", "left_anti").drop("_address")


def sanitize_request_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sanitize the log, write the safe table, and return it."""
    log = without_copies(read_table(spark, base_dir, "request_log"), "request_id")
    target = out_dir or output_dir(spark, base_dir, "sanitized_request_log")
    ops.sanitize(log).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def status_class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    log = distinct_log(spark, base_dir)
    return log.groupBy("method", ops.status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    log = distinct_log(spark, base_dir).where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = log.groupBy("method", ops.url_path(F.col("url")).alias("path")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q")
    )
    return out.select(
        "method", "path", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def slowest_requests(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` slowest requests (a top-k report), ties by request_id."""
    log = distinct_log(spark, base_dir).where(F.col("seconds").isNotNull())
    top_rows = log.select("request_id", "started_at", "method", "url", "status", "seconds").orderBy(
        F.col("seconds").desc(), F.col("request_id").asc()
    ).limit(top)
    w = Window.orderBy(F.col("seconds").desc(), F.col("request_id").asc())
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "*")


def request_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.request_fields(read_table(spark, base_dir, "raw_requests", spread=True))


# Reference SQL (DuckDB dialect).
SQL_DISTINCT_LOG = "SELECT DISTINCT ON (request_id) * FROM request_log"
SQL_STATUS_CLASS = """CASE WHEN status IS NULL THEN NULL WHEN status BETWEEN 100 AND 499
     THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END"""
SANITIZE_REQUEST_LOG_SQL = f"""
SELECT request_id, substr(request_id, 1, 8) AS short_id, started_at, method, url,
       coalesce(client, 'Unknown') AS client,
       list_transform(headers, lambda h: {{'name': h.name, 'value': CASE WHEN lower(h.name) IN
           ('authorization', 'cookie', 'proxy-authorization') THEN '***' ELSE h.value END}}) AS headers,
       CASE WHEN method IN ('GET', 'HEAD') OR body IS NULL OR body = '' THEN NULL
            WHEN json_valid(body) THEN body ELSE substr(body, 1, 500) END AS body,
       status, {SQL_STATUS_CLASS} AS status_class,
       CAST(round(CAST(CAST(seconds AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS seconds,
       list_transform(response_headers, lambda h: {{'name': h.name, 'value': CASE WHEN lower(h.name) IN
           ('authorization', 'cookie', 'proxy-authorization', 'set-cookie') THEN '***' ELSE h.value END}})
           AS response_headers
FROM ({SQL_DISTINCT_LOG})
"""
STATUS_CLASS_SUMMARY_SQL = f"""
SELECT method, {SQL_STATUS_CLASS} AS status_class, count(*) AS requests,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM ({SQL_DISTINCT_LOG}) GROUP BY ALL
"""
SLOWEST_REQUESTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, request_id) AS INTEGER) AS rank,
       request_id, started_at, method, url, status, seconds
FROM ({SQL_DISTINCT_LOG}) WHERE seconds IS NOT NULL
ORDER BY seconds DESC, request_id LIMIT 20
"""
SQL_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
REQUEST_FIELDS_SQL = f"""
WITH l AS (SELECT request_id, string_split_regex(raw, '\\r?\\n') AS lines FROM raw_requests),
p AS (SELECT request_id, lines, list_position(lines, '') AS blank FROM l),
hb AS (SELECT request_id,
              CASE WHEN blank IS NULL OR blank = 0 THEN lines ELSE lines[1:blank - 1] END AS head,
              CASE WHEN blank IS NULL OR blank = 0 THEN [] ELSE lines[blank + 1:] END AS body FROM p),
f AS (
  SELECT request_id, 'referer' AS kind, NULL AS name,
         regexp_extract(x, '^Referer:{SQL_WS}*([^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+)', 1) AS value, 0 AS grp, o AS ord
  FROM (SELECT request_id, unnest(head) AS x, generate_subscripts(head, 1) AS o FROM hb) WHERE starts_with(x, 'Referer:')
  UNION ALL
  SELECT request_id, 'action', NULL,
         regexp_extract(x, '^POST{SQL_WS}+([^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+)', 1), 0, o
  FROM (SELECT request_id, unnest(head) AS x, generate_subscripts(head, 1) AS o FROM hb) WHERE starts_with(x, 'POST ')
  UNION ALL
  SELECT request_id, 'cookie', NULL, item, o, k FROM (
    SELECT request_id, o, unnest(items) AS item, generate_subscripts(items, 1) AS k FROM (
      SELECT request_id, o, string_split(regexp_replace(substr(x, 8), '^{SQL_WS}+|{SQL_WS}+$', '', 'g'), '; ') AS items
      FROM (SELECT request_id, unnest(head) AS x, generate_subscripts(head, 1) AS o FROM hb)
      WHERE starts_with(x, 'Cookie:')))
  UNION ALL
  SELECT request_id, 'form', NULL, item, o, k FROM (
    SELECT request_id, o, unnest(items) AS item, generate_subscripts(items, 1) AS k FROM (
      SELECT request_id, o, string_split(y, '&') AS items FROM (
        SELECT request_id, o, regexp_replace(x, '^{SQL_WS}+|{SQL_WS}+$', '', 'g') AS y
        FROM (SELECT request_id, unnest(body) AS x, generate_subscripts(body, 1) AS o FROM hb)) WHERE y <> ''))
),
kept AS (
  SELECT request_id, kind, grp, ord,
         CASE WHEN kind IN ('cookie', 'form') THEN split_part(value, '=', 1) END AS name,
         CASE WHEN kind IN ('cookie', 'form') THEN substr(value, strpos(value, '=') + 1) ELSE value END AS value
  FROM f WHERE (kind IN ('cookie', 'form') AND strpos(value, '=') > 0) OR (kind IN ('referer', 'action') AND value <> '')
)
SELECT request_id, kind,
       CAST(row_number() OVER (PARTITION BY request_id, kind ORDER BY grp, ord) - 1 AS INTEGER) AS pos,
       name, value, value = 'FUZZ' AS is_marker
FROM kept
"""
