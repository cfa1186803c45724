"""Structured Streaming jobs: the live gate, its counters, detector counters, log sanitizing.

Every job keeps its progress in a checkpoint below the shared folder, so a
stopped or failed query restarts where it left off.  Writes made inside
``foreachBatch`` go to a partition named by the micro-batch id with
overwrite, so a re-run batch replaces its own output and never doubles it.
Redelivered rows are dropped by the keys in the query's state, which RocksDB
keeps on disk and in the checkpoint: a row counts once however late it comes,
and a late one costs no more than any other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..operators import board, gate, traffic
from ..operators.evaluation import detector_stats_columns
from ..plans.board import board_max_id
from ..plans.detector import ensure_detector, service_scores
from ..plans.samples import detector_stats_input
from ..tables import output_dir, read_table, spread_thin

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_glob(base_dir: str, name: str) -> str:
    """A glob that matches the table's own path, so a single-file table can be streamed."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(base_dir, name))


def _start(writer, trigger: dict | None) -> StreamingQuery:
    """Start a query with its state in RocksDB; the default trigger processes what is available and stops."""
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings that it was started with
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that a query writes, or None if no micro-batch has written rows yet; other troubles raise."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def start_moderation(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start gating posts as they arrive; decisions and board additions are written per micro-batch.

    Pass ``trigger={"processingTime": "5 seconds"}`` to keep the feed current.
    The detector is loaded once, here, not in the per-batch work.
    """
    out = out_dir or output_dir(spark, base_dir, "moderation_stream")
    detector = ensure_detector(spark, base_dir)
    stored_max = board_max_id(read_table(spark, base_dir, "stored_messages"))
    posts = stream_table(spark, base_dir, "message_posts", max_files_per_trigger).dropDuplicates(["post_id"])
    board_path, decisions_path = f"{out}/board_appended", f"{out}/decisions"
    # One row per micro-batch with the highest board ID it assigned, so the
    # next batch finds its first ID without scanning earlier additions.
    last_ids_path = f"{out}/board_last_ids"

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = gate.decide(detector, board.validate_posts(batch, dedupe=False)).persist(StorageLevel.MEMORY_AND_DISK)
        _write_batch(decided.select(*gate.DECISION_COLUMNS), decisions_path, batch_id)
        earlier = _read_or_none(spark, last_ids_path)
        start = stored_max
        if earlier is not None:
            prior = earlier.where(F.col("batch") < batch_id).agg(F.max("last_id")).collect()[0][0]
            start = max(start, int(prior or 0))
        accepted = decided.where(F.col("status") == gate.STATUS_ACCEPTED)
        rows = board.assign_board_ids(accepted, start).persist(StorageLevel.MEMORY_AND_DISK)
        _write_batch(rows, board_path, batch_id)
        last = rows.agg(F.coalesce(F.max("ID"), F.lit(start)).cast("long").alias("last_id"))
        _write_batch(last, last_ids_path, batch_id)
        rows.unpersist()
        decided.unpersist()

    return _start(posts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def moderate_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Gate every post that has arrived, restarting from the checkpoint, and return all decisions."""
    out = out_dir or output_dir(spark, base_dir, "moderation_stream")
    start_moderation(spark, base_dir, out, None, max_files_per_trigger).awaitTermination()
    decisions = _read_or_none(spark, f"{out}/decisions")
    if decisions is None:
        return spark.createDataFrame([], "post_id bigint, invalid_reason string, probability double, is_xss boolean, status int")
    return decisions.select(*gate.DECISION_COLUMNS)


def start_moderation_counters(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting the live gate's scored posts and detections, one partial count per micro-batch."""
    out = out_dir or output_dir(spark, base_dir, "moderation_counters_stream")
    detector = ensure_detector(spark, base_dir)
    posts = stream_table(spark, base_dir, "message_posts", max_files_per_trigger).dropDuplicates(["post_id"])
    counts_path = f"{out}/batch_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = gate.decide(detector, board.validate_posts(batch, dedupe=False))
        valid = decided.where(F.col("invalid_reason").isNull())
        counts = valid.agg(
            F.count(F.lit(1)).alias("total_predictions"),
            F.count_if(F.col("probability") >= gate.SERVICE_THRESHOLD).alias("xss_detected"),
        )
        _write_batch(counts, counts_path, batch_id)

    return _start(posts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def moderation_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counters row: the sum of the per-batch counts written so far."""
    counts_path = f"{out_dir}/batch_counts"
    written = _read_or_none(spark, counts_path)
    if written is None:
        written = spark.createDataFrame([], "total_predictions bigint, xss_detected bigint")
    totals = written.agg(
        F.coalesce(F.sum("total_predictions"), F.lit(0)).cast("long").alias("total_predictions"),
        F.coalesce(F.sum("xss_detected"), F.lit(0)).cast("long").alias("xss_detected"),
    )
    zero = F.lit(0).cast("long")
    return totals.select("total_predictions", "xss_detected", zero.alias("false_positives"), zero.alias("false_negatives"))


def moderation_counters_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counters of the live gate after every post that has arrived."""
    out = out_dir or output_dir(spark, base_dir, "moderation_counters_stream")
    start_moderation_counters(spark, base_dir, out, None, max_files_per_trigger).awaitTermination()
    return moderation_counters(spark, out)


def start_detector_stats(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the detector counters over the scored export as it streams in.

    The counters are a streaming aggregation whose state lives in the
    checkpoint; each micro-batch overwrites the one-row result table.
    """
    out = out_dir or output_dir(spark, base_dir, "detector_stats_stream")
    rows = detector_stats_input(stream_table(spark, base_dir, "training_texts", max_files_per_trigger))
    counters = rows.agg(*detector_stats_columns())
    result_path = f"{out}/counters"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(result_path)

    return _start(
        counters.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint"),
        trigger,
    )


def detector_stats_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The detector counters after every row of the export that has arrived."""
    out = out_dir or output_dir(spark, base_dir, "detector_stats_stream")
    start_detector_stats(spark, base_dir, out, None, max_files_per_trigger).awaitTermination()
    result = _read_or_none(spark, f"{out}/counters")
    if result is None:
        return spark.createDataFrame(
            [(0, 0, 0, 0)], "total_predictions bigint, xss_detected bigint, false_positives bigint, false_negatives bigint"
        )
    return result


def start_log_sanitizing(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start sanitizing log entries as they arrive into a Parquet table written exactly once."""
    out = out_dir or output_dir(spark, base_dir, "sanitized_request_log_stream")
    # Sanitized first, so that no raw headers or bodies are sent to the state's tasks.
    log = traffic.sanitize(stream_table(spark, base_dir, "request_log", max_files_per_trigger)).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/table", batch_id)

    return _start(log.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def sanitize_request_log_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The sanitized table after every log entry that has arrived."""
    out = out_dir or output_dir(spark, base_dir, "sanitized_request_log_stream")
    start_log_sanitizing(spark, base_dir, out, None, max_files_per_trigger).awaitTermination()
    table = _read_or_none(spark, f"{out}/table")
    return traffic.sanitize(read_table(spark, base_dir, "request_log").limit(0)) if table is None else table.drop("batch")


def start_text_scoring(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start scoring export texts as they arrive, as the service answers, into a table per micro-batch.

    Every arriving row is scored, repeats included, exactly like the batch
    scoring; the detector is loaded once, here.
    """
    out = out_dir or output_dir(spark, base_dir, "scored_texts_stream")
    detector = ensure_detector(spark, base_dir)
    texts = stream_table(spark, base_dir, "training_texts", max_files_per_trigger).select(
        F.col("id").cast("bigint").alias("id"), "text"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch read from few files arrives in few partitions; spread it before scoring.
        _write_batch(service_scores(detector, spread_thin(batch)), f"{out}/scored", batch_id)

    return _start(texts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint"), trigger)


def score_texts_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The scored table after every export row that has arrived."""
    out = out_dir or output_dir(spark, base_dir, "scored_texts_stream")
    start_text_scoring(spark, base_dir, out, None, max_files_per_trigger).awaitTermination()
    scored = _read_or_none(spark, f"{out}/scored")
    if scored is None:
        return spark.createDataFrame([], service_scores_schema())
    return scored.drop("batch")


def service_scores_schema() -> str:
    return (
        "id bigint, code_sample string, probability double, prediction int, is_xss boolean, threshold double, "
        "risk_level string, features array<string>"
    )
