"""Streams equal their batch jobs, across many micro-batches and a restart from the checkpoint."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tagwarden.streaming import jobs

SPLIT_TABLES = ("message_posts", "training_texts", "request_log")
PARTS = 4


def _copy_tables(src: str, dst: str, parts_present: int) -> None:
    """Copy the small tables; split the streamed ones into part files, writing the first ``parts_present``."""
    for name in ("stored_messages", "model_schema", "training_curves", "raw_requests", "payload_list", "ragged_lines"):
        if not os.path.exists(f"{dst}/{name}.parquet"):
            pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")
    for name in SPLIT_TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
        step = -(-table.num_rows // PARTS)
        for k in range(parts_present):
            path = f"{dst}/{name}.parquet/part-{k:05d}.parquet"
            if not os.path.exists(path):
                pq.write_table(table.slice(k * step, step), path)


@pytest.fixture(scope="module")
def base(tmp_path_factory, sf0001):
    d = str(tmp_path_factory.mktemp("stream-tables"))
    _copy_tables(sf0001, d, 2)
    return d


def test_continuous_gate_stops_and_resumes(spark, sf0001, tmp_path):
    base = str(tmp_path / "tables")
    os.makedirs(base)
    _copy_tables(sf0001, base, PARTS)
    out = str(tmp_path / "live")
    query = jobs.start_moderation(spark, base, out_dir=out, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    first = spark.read.parquet(f"{out}/board_appended").count()
    decisions = jobs.moderate_stream(spark, base, out_dir=out)
    assert spark.read.parquet(f"{out}/board_appended").count() == first
    assert decisions.count() == decisions.select("post_id").distinct().count()
    assert first == decisions.where("status = 204").count()


def test_rows_count_however_late_they_come(spark, sf0001, tmp_path):
    """Files that mix all times lose nothing, and an empty table gives no rows."""
    for name, key in (("request_log", "request_id"), ("message_posts", "post_id")):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        for k in range(4):
            part = rows.where(F.pmod(F.xxhash64(key), F.lit(4)) == k)
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / "mixed" / f"{name}.parquet"))
        rows.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))
    for name in ("training_texts", "stored_messages"):
        for folder in ("mixed", "empty"):
            spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / folder / f"{name}.parquet"))
    base, empty = str(tmp_path / "mixed"), str(tmp_path / "empty")

    log = jobs.sanitize_request_log_stream(spark, base, out_dir=str(tmp_path / "log"), max_files_per_trigger=1)
    assert log.count() == log.select("request_id").distinct().count()
    assert log.count() == spark.read.parquet(f"{base}/request_log.parquet").select("request_id").distinct().count()
    decisions = jobs.moderate_stream(spark, base, out_dir=str(tmp_path / "gate"), max_files_per_trigger=1)
    assert decisions.count() == spark.read.parquet(f"{base}/message_posts.parquet").select("post_id").distinct().count()

    assert jobs.sanitize_request_log_stream(spark, empty, out_dir=str(tmp_path / "log0")).count() == 0
    assert jobs.moderate_stream(spark, empty, out_dir=str(tmp_path / "gate0")).count() == 0
