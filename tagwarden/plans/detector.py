"""Detector jobs: fit, save, reload, score, explain and evaluate the XSS classifier.

The model is fitted by :func:`train_detector` and saved below the shared
folder; every other job loads it from that path (fitting it first if it is
not there yet) and loads it once per job.
"""

from __future__ import annotations

import json
import threading

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexical import LEXICAL_NAMES
from ..functions.scores import REPORT_THRESHOLD, SERVICE_THRESHOLD, is_xss, risk_level, risk_level_coarse
from ..functions.text import preview
from ..operators import detector as det
from ..operators import evaluation
from ..operators.features import detect_binary_features, ranked_reasons
from ..operators.sampling import fold_counts, split_counts
from ..sources.labeled import labeled_samples, labelled_only
from ..tables import checkpointed, output_dir, path_exists, read_table

# Learning-curve rows are logged every this many iterations, and at the last.
CURVE_PERIOD = 50

_FITTED: dict[str, det.Detector] = {}
_SUMMARIES: dict[str, dict] = {}
# Jobs may run from several threads; one of them fits or loads a detector at a time.
_DETECTOR_LOCK = threading.RLock()


def detector_path(spark: SparkSession, base_dir: str) -> str:
    return output_dir(spark, base_dir, "detector")


def _labelled(spark: SparkSession, base_dir: str, spread: bool = False) -> DataFrame:
    return labelled_only(labeled_samples(read_table(spark, base_dir, "training_texts", spread=spread)))


def training_rows(spark: SparkSession, base_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Distinct labelled rows with ``is_validation``, copy count ``rows`` and the model input."""
    return det.model_input(split_counts(_labelled(spark, base_dir), seed, test_share))


def categorical_names(features: DataFrame) -> list[str]:
    """Lexical features that take only the values 0 and 1 (at most 80 names reach the driver)."""
    return [r.feature for r in detect_binary_features(features).where("is_binary").collect()]


def fit_input(rows: DataFrame) -> DataFrame:
    """The training rows in as many partitions as their number warrants, dealt out by their id and text.

    The booster exchanges split statistics once per tree level and partition,
    so a small table fitted over many partitions spends its time exchanging.
    It also samples rows by partition: the number must not depend on the cluster.
    """
    count = rows.count()
    return rows.repartition(max(1, min(count // 2_000, 12), count // 100_000), "id", "text")


def fit_and_save(
    spark: SparkSession, labelled: DataFrame, path: str, settings: det.DetectorSettings | None = None
) -> det.Detector:
    """Fit on labelled texts (id, text, label) and write model, term dictionary and hold-out report below ``path``."""
    settings = settings or det.DetectorSettings()
    rows = det.model_input(split_counts(labelled, settings.seed, 0.2)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = det.fit_detector(fit_input(rows), settings, path)
        categorical = categorical_names(rows)
        meta = det.save_detector(model, path, categorical, settings)
        detector = det.attach_trees(spark, model, meta, path)
        det.term_dictionary(model).write.mode("overwrite").parquet(f"{path}/terms")
        holdout = det.score_frame(detector, rows.where("is_validation")).select("label", "probability", "rows")
        holdout = holdout.persist(StorageLevel.MEMORY_AND_DISK)
        counts = evaluation.confusion_counts(holdout, SERVICE_THRESHOLD, weight_col="rows").collect()[0]
        auc = evaluation.roc_auc(holdout, weight_col="rows").collect()[0]
        loss = evaluation.log_loss(holdout, weight_col="rows").collect()[0]
        sides = {r.is_validation: r.n for r in rows.groupBy("is_validation").agg(F.sum("rows").alias("n")).collect()}
        summary = {
            "training_rows": int(sides.get(False, 0)),
            "validation_rows": int(sides.get(True, 0)),
            "feature_count": len(det.INPUT_NAMES),
            "categorical_count": len(categorical),
            "tree_count": int(detector.gbt.getNumTrees),
            "validation_auc": auc.auc,
            "validation_logloss": loss.logloss,
        }
        report = {**summary, "confusion_matrix": [[counts.tn, counts.fp], [counts.fn, counts.tp]]}
        spark.createDataFrame([report]).coalesce(1).write.mode("overwrite").json(f"{path}/report")
        holdout.unpersist()
    finally:
        rows.unpersist()
    _FITTED[path] = detector
    _SUMMARIES[path] = summary
    return detector


def ensure_detector(spark: SparkSession, base_dir: str) -> det.Detector:
    """The saved detector, loaded once per process; fitted and saved first if absent."""
    path = detector_path(spark, base_dir)
    with _DETECTOR_LOCK:
        if path in _FITTED:
            return _FITTED[path]
        if not path_exists(spark, f"{path}/report"):  # written last
            return fit_and_save(spark, _labelled(spark, base_dir), path)
        detector = det.load_detector(spark, path)
        _FITTED[path] = detector
        return detector


SUMMARY_SCHEMA = (
    "training_rows bigint, validation_rows bigint, feature_count int, categorical_count int, tree_count int, "
    "validation_auc double, validation_logloss double"
)


def train_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the 80% side, keep the trees that do best on the stratified 20% hold-out, save, and describe the model."""
    path = detector_path(spark, base_dir)
    with _DETECTOR_LOCK:
        fit_and_save(spark, _labelled(spark, base_dir), path)
        s = _SUMMARIES[path]
    return spark.createDataFrame([tuple(s[k] for k in s)], SUMMARY_SCHEMA)


def holdout_predictions(spark: SparkSession, base_dir: str, threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """Which hold-out texts are XSS, and how risky is each: ``id, label, probability, is_xss, risk_level``."""
    detector = ensure_detector(spark, base_dir)
    settings = det.DetectorSettings(**json.loads(detector.meta["settings"]))
    holdout = training_rows(spark, base_dir, settings.seed).where("is_validation")
    scored = det.score_frame(detector, holdout)
    return det.expand_rows(scored.select("id", "label", "probability", "rows")).select(
        "id", "label", "probability", is_xss("probability", threshold).alias("is_xss"),
        risk_level("probability").alias("risk_level"),
    )


def _scored_labelled(spark: SparkSession, base_dir: str, detector: det.Detector) -> DataFrame:
    return det.score_frame(detector, _labelled(spark, base_dir, spread=True)).select("id", "label", "probability")


def evaluate_detector(spark: SparkSession, base_dir: str, threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """Confusion matrix (truth as rows), rates and AUC of the saved detector on the labelled export."""
    detector = ensure_detector(spark, base_dir)
    scored = checkpointed(_scored_labelled(spark, base_dir, detector))
    auc = evaluation.roc_auc(scored).collect()[0].auc
    out = evaluation.rates_from_counts(evaluation.confusion_counts(scored, threshold))
    return out.select(
        "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "false_positive_rate",
        F.lit(auc).cast("double").alias("auc"),
    )


def classification_report_model(spark: SparkSession, base_dir: str, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    detector = ensure_detector(spark, base_dir)
    return evaluation.classification_report(_scored_labelled(spark, base_dir, detector), threshold)


def lexical_reasons(limit: int, sep: str) -> F.Column:
    """Reasons from the ``contributions`` array: lexical features only, with their values."""
    return ranked_reasons(
        [(name, F.col("contributions")[i], F.col(name)) for i, name in enumerate(LEXICAL_NAMES)], limit, sep
    )


def explained(detector: det.Detector, df: DataFrame, keep: list[str], wanted: F.Column | None = None) -> DataFrame:
    """Score ``df`` and attach per-input contributions, if given only where ``wanted``; ``keep`` columns pass through."""
    scored = det.score_frame(detector, df)
    return det.with_contributions(detector, scored, keep + ["probability", "prediction", *LEXICAL_NAMES], wanted)


def service_scores(detector: det.Detector, src: DataFrame, threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """``id, text`` rows scored as the service answers: probability, class, verdict, tier, five reasons."""
    has = F.col("text").isNotNull()
    exp = explained(detector, src, ["id", "text"], has)
    return exp.select(
        "id",
        F.col("text").alias("code_sample"),
        "probability",
        "prediction",
        is_xss("probability", threshold).alias("is_xss"),
        F.lit(float(threshold)).alias("threshold"),
        risk_level("probability").alias("risk_level"),
        F.when(has, lexical_reasons(5, "=")).alias("features"),
    )


def score_texts_batch(
    spark: SparkSession, base_dir: str, threshold: float = SERVICE_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Every training text scored as the service does, written to a table and returned."""
    detector = ensure_detector(spark, base_dir)
    src = read_table(spark, base_dir, "training_texts", spread=True).select(F.col("id").cast("bigint").alias("id"), "text")
    out = service_scores(detector, src, threshold)
    target = out_dir or output_dir(spark, base_dir, "scored_texts")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def preview_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    detector = ensure_detector(spark, base_dir)
    src = labeled_samples(read_table(spark, base_dir, "training_texts", spread=True)).select("id", "text")
    p = F.col("probability")
    exp = explained(detector, src, ["id", "text"], p > 0.5)
    return exp.select(
        "id",
        preview("text").alias("text"),
        is_xss(p, REPORT_THRESHOLD).alias("is_xss"),
        p.alias("probability"),
        risk_level_coarse(p).alias("risk_level"),
        F.when(p > 0.5, lexical_reasons(3, ": ")).alias("triggered_features"),
    )


def feature_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text and model input: the exact tree Shapley value of the log-odds margin."""
    detector = ensure_detector(spark, base_dir)
    src = labeled_samples(read_table(spark, base_dir, "training_texts", spread=True)).select("id", "text")
    exp = explained(detector, src, ["id"])
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                (F.col(name).cast("int") if name in LEXICAL_NAMES else F.lit(None).cast("int")).alias("value"),
                F.col("contributions")[i].alias("contribution"),
            )
            for i, name in enumerate(det.INPUT_NAMES)
        ]
    )
    return exp.select("id", F.inline(entries), "bias")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    detector = ensure_detector(spark, base_dir)
    table = det.importances(detector).sort_values(["importance", "feature"], ascending=[False, True])
    table["rank"] = range(1, len(table) + 1)
    return spark.createDataFrame(table, "feature string, importance double, rank int")


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted detector to a new path, reload it from there, and compare every score."""
    fitted = ensure_detector(spark, base_dir)
    path = output_dir(spark, base_dir, "detector_roundtrip")
    settings = det.DetectorSettings(**json.loads(fitted.meta["settings"]))
    det.save_detector(fitted.model, path, list(fitted.meta["cat_features"]), settings)
    loaded = det.load_detector(spark, path)
    src = labeled_samples(read_table(spark, base_dir, "training_texts", spread=True)).select("id", "text")
    a = det.score_frame(fitted, src).select("id", "text", F.col("probability").alias("_p_saved"))
    b = det.score_frame(loaded, a).select("_p_saved", F.col("probability").alias("_p_loaded"))
    differing = b.where(~F.col("_p_saved").eqNullSafe(F.col("_p_loaded"))).count()
    meta = loaded.meta
    row = (
        meta["model_type"], meta["version"], len(meta["feature_names"]), len(meta["cat_features"]),
        int(loaded.gbt.getNumTrees), [0, 1], differing == 0,
    )
    return spark.createDataFrame(
        [row],
        "model_type string, version string, feature_count int, categorical_count int, tree_count int, "
        "classes array<int>, scores_identical boolean",
    )


def curve_prefixes(n_trees: int, period: int = CURVE_PERIOD) -> list[int]:
    """Tree counts at iterations 0, period, 2*period, ... and the last iteration."""
    iters = sorted(set(list(range(0, n_trees, period)) + [n_trees - 1])) if n_trees else []
    return [i + 1 for i in iters]


def holdout_metrics_by_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    detector = ensure_detector(spark, base_dir)
    settings = det.DetectorSettings(**json.loads(detector.meta["settings"]))
    holdout = training_rows(spark, base_dir, settings.seed).where("is_validation")
    scored = det.score_frame(detector, holdout)
    prefixes = curve_prefixes(detector.gbt.getNumTrees)
    prefixed = det.prefix_probabilities(detector.trees, scored, ["label", "rows"], prefixes)
    prefixed = checkpointed(prefixed)
    areas = evaluation.roc_auc(prefixed, weight_col="rows", by=("trees",))
    losses = evaluation.log_loss(prefixed, weight_col="rows", by=("trees",))
    return areas.join(losses, "trees").select((F.col("trees") - 1).alias("iter"), "trees", "auc", "logloss").orderBy("trees")


def _cross_validate_fold(spark: SparkSession, base_dir: str, assigned: DataFrame, k: int, settings) -> list[tuple]:
    rows = assigned.withColumn("is_validation", F.col("fold") == k)
    path = output_dir(spark, base_dir, f"cv_fold_{k}")
    model = det.fit_detector(fit_input(rows), settings, path)
    meta = det.save_detector(model, path, [], settings)
    fold_model = det.attach_trees(spark, model, meta, path)
    scored = det.score_frame(fold_model, rows)
    prefixes = curve_prefixes(fold_model.gbt.getNumTrees)
    prefixed = det.prefix_probabilities(fold_model.trees, scored, ["label", "rows", "is_validation"], prefixes)
    prefixed = checkpointed(prefixed)
    losses = evaluation.log_loss(prefixed, weight_col="rows", by=("is_validation", "trees")).collect()
    loss = {(r.is_validation, r.trees): r.logloss for r in losses}
    areas = evaluation.roc_auc(prefixed.where("is_validation"), weight_col="rows", by=("trees",)).collect()
    auc = {r.trees: r.auc for r in areas}
    return [(k, t - 1, loss.get((False, t)), loss.get((True, t)), auc.get(t)) for t in prefixes]


def cross_validate_detector(spark: SparkSession, base_dir: str, folds: int = 5, parallelism: int = 5) -> DataFrame:
    """One fit per stratified fold (early stopping on the fold); loss and AUC every 50 iterations.

    Folds are fitted concurrently (``parallelism`` at a time), as MLlib's own
    cross-validator does, so the cluster is not idle between a fold's jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    settings = det.DetectorSettings()
    assigned = checkpointed(det.model_input(fold_counts(_labelled(spark, base_dir), settings.seed, folds)))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda k: _cross_validate_fold(spark, base_dir, assigned, k, settings), range(folds)))
    out_rows = [row for fold_rows in results for row in fold_rows]
    return spark.createDataFrame(
        out_rows, "fold int, iter int, learn_logloss double, test_logloss double, test_auc double"
    )


def text_token_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text with a label: the tokens and pairs of tokens that the detector knows from its training side.

    ``log_odds`` tells for each of them how much it speaks for an attack; ``text_odds`` adds them up and
    ``attack_odds`` those that are typical of attacks, as the detector does for a new text.
    """
    detector = ensure_detector(spark, base_dir)
    least = det.DetectorSettings(**json.loads(detector.meta["settings"])).attack_odds
    src = labeled_samples(read_table(spark, base_dir, "training_texts", spread=True)).select("id", "text")
    found = PipelineModel(stages=detector.model.stages[:3]).transform(src.withColumnRenamed("text", det.MODEL_TEXT))
    rows = checkpointed(found.select(F.monotonically_increasing_id().alias("row"), "id", F.size(det.TOKENS).alias("raw_tokens"), det.TERMS))
    known = (
        rows.select("row", F.explode(F.array_distinct(det.TERMS)).alias("term"))
        .join(spark.read.parquet(f"{detector.path}/terms"), "term")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("term_id", "term", "log_odds"))).alias("found"))
    )
    none = F.array().cast("array<struct<term_id:int,term:string,log_odds:double>>")
    described = rows.join(known, "row", "left").withColumn("found", F.coalesce("found", none))
    total = lambda odds: F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
    return described.select(
        "id", F.col("found.term").alias("tokens"), F.col("found.term_id").alias("token_ids"), F.col("found.log_odds").alias("log_odds"),
        total(F.col("found.log_odds")).alias("text_odds"),
        total(F.filter("found.log_odds", lambda odds: odds >= least)).alias("attack_odds"), "raw_tokens",
    )
