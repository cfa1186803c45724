"""Reports on the saved detector: its thresholds, texts it never saw, and the URLs of logged requests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scores import REPORT_THRESHOLD, SERVICE_THRESHOLD, is_xss
from ..operators import detector as det
from ..operators import evaluation
from ..sources.labeled import labeled_samples, labelled_only
from ..tables import checkpointed, read_table
from .detector import ensure_detector, training_rows


def threshold_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every threshold of a whole percent: hold-out attacks that pass and normal texts that are blocked."""
    detector = ensure_detector(spark, base_dir)
    settings = det.DetectorSettings(**json.loads(detector.meta["settings"]))
    holdout = training_rows(spark, base_dir, settings.seed).where("is_validation")
    return evaluation.threshold_table(det.score_frame(detector, holdout), weight_col="rows")


def evaluate_unseen_texts(
    spark: SparkSession, base_dir: str, thresholds: tuple[float, ...] = (SERVICE_THRESHOLD, REPORT_THRESHOLD)
) -> DataFrame:
    """Quality on the separate test export, apart for texts that the training export holds and new ones.

    Equal test rows are scored once and count as often as they occur.
    """
    detector = ensure_detector(spark, base_dir)
    tests = labelled_only(labeled_samples(read_table(spark, base_dir, "test_texts")))
    known = labelled_only(labeled_samples(read_table(spark, base_dir, "training_texts")))
    digest = F.sha2("text", 256).alias("digest")
    samples = (
        tests.groupBy("text", "label").agg(F.count("*").alias("rows")).select("*", digest)
        .join(known.select(digest).distinct().withColumn("seen", F.lit(True)), "digest", "left")
        .withColumn("seen", F.coalesce("seen", F.lit(False)))
    )
    scored = checkpointed(det.score_frame(detector, samples).select("seen", "label", "probability", "rows"))
    areas = [
        evaluation.roc_auc(scored.where(F.col("seen") == seen), weight_col="rows").select(F.lit(seen).alias("seen"), "auc")
        for seen in (False, True)
    ]
    counts = (
        scored.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
        .groupBy("threshold", "seen").agg(*evaluation.confusion_columns(F.col("threshold"), weight_col="rows"))
    )
    rated = evaluation.rates_from_counts(counts).join(F.broadcast(areas[0].unionByName(areas[1])), "seen")
    return rated.select(
        "threshold", "seen", (F.col("fn") + F.col("tp")).alias("xss_rows"), (F.col("tn") + F.col("fp")).alias("normal_rows"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "false_positive_rate", "auc",
    )


def url_attacks_by_client(spark: SparkSession, base_dir: str, threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """Clients that sent XSS in request URLs: how often, and when first and last.

    A client's equal URLs are collapsed before they are scored, so a polling client costs little.
    """
    detector = ensure_detector(spark, base_dir)
    log = read_table(spark, base_dir, "request_log").select("request_id", "client", "url", "started_at").distinct()
    per_url = log.groupBy(F.coalesce("client", F.lit("Unknown")).alias("client"), "url").agg(
        F.count("*").alias("sent"), F.min("started_at").alias("first_sent"), F.max("started_at").alias("last_sent")
    )
    scored = det.score_frame(detector, per_url, "url").withColumn("attack", is_xss("probability", threshold))
    return (
        scored.groupBy("client").agg(
            F.sum("sent").alias("requests"),
            F.sum(F.when(F.col("attack"), F.col("sent"))).alias("attacks"),
            F.min(F.when(F.col("attack"), F.col("first_sent"))).alias("first_attack"),
            F.max(F.when(F.col("attack"), F.col("last_sent"))).alias("last_attack"),
            F.max("probability").alias("max_probability"),
        ).where("attacks > 0")
    )
