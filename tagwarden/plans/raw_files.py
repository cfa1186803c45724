"""Jobs that start from raw files: recall on payload lists, and a detector made from broken exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scores import SERVICE_THRESHOLD
from ..operators import detector as det
from ..operators import evaluation
from ..sources.payloads import file_lines, payload_files, payload_lines
from ..tables import output_dir
from .corpus import build_training_corpus, repair_training_csv
from .detector import ensure_detector, fit_and_save


def payload_file_recall(
    spark: SparkSession, base_dir: str, folder: str, threshold: float = SERVICE_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """How many payloads of every list file below ``folder`` the detector of ``base_dir`` would let through.

    The missed ones are written to ``missed`` with their probability and how often the file has them.
    A payload that a file repeats is scored once.
    """
    detector = ensure_detector(spark, base_dir)
    out = out_dir or output_dir(spark, folder, "payload_file_recall")
    names, files = payload_files(spark, folder)
    payloads = payload_lines(file_lines(files), url_lists=False).groupBy("file_name", "value").agg(F.count("*").alias("times"))
    scored = det.score_frame(detector, payloads, "value").select("file_name", "value", "times", "probability")
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    missed = F.col("probability") < threshold
    scored.where(missed).write.mode("overwrite").parquet(f"{out}/missed")
    counts = scored.groupBy("file_name").agg(
        F.sum("times").alias("payloads"), F.coalesce(F.sum(F.when(missed, F.col("times"))), F.lit(0)).alias("missed")
    )
    return names.join(counts, "file_name", "left").fillna(0, ["payloads", "missed"]).withColumn(
        "recall", F.try_divide((F.col("payloads") - F.col("missed")).cast("double"), F.col("payloads").cast("double"))
    )


def retrain_from_raw_files(spark: SparkSession, base_dir: str, threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """Repair the broken exports, fit a detector on them, reload it and test it on the payload corpus.

    The detector has a path of its own, so the one that serves stays as it is.  Rejected lines, the
    repaired texts and the corpus are written by the jobs that make them.
    """
    repaired, path = output_dir(spark, base_dir, "raw_repair"), output_dir(spark, base_dir, "raw_detector")
    texts = repair_training_csv(spark, base_dir, out_dir=repaired).where("label IN (0, 1) AND text IS NOT NULL")
    fit_and_save(spark, texts.select("id", "text", "label"), path)
    detector = det.load_detector(spark, path)

    made = output_dir(spark, base_dir, "raw_corpus")
    repeated = build_training_corpus(spark, base_dir, out_dir=made).groupBy("text", "label").agg(F.count("*").alias("rows"))
    det.score_frame(detector, repeated).select("label", "probability", "rows").write.mode("overwrite").parquet(f"{made}/scored")
    scored = spark.read.parquet(f"{made}/scored")
    rates = evaluation.rates_from_counts(evaluation.confusion_counts(scored, threshold, weight_col="rows"))
    report = spark.read.json(f"{path}/report").select((F.col("training_rows") + F.col("validation_rows")).alias("training_rows"))
    rejected = spark.read.parquet(f"{repaired}/rejects").agg(F.count("*").alias("rejected_lines"))
    auc = evaluation.roc_auc(scored, weight_col="rows").select("auc")
    return rejected.join(report).join(rates).join(auc).select(
        "rejected_lines", "training_rows", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
        "tn", "fp", "fn", "tp", "precision", "recall", "f1", "false_positive_rate", "auc",
    )
