"""Jobs over the labelled training export: typed samples, splits and metrics.

The metric jobs run on stand-in scores, a fixed function of id and label, so
their results can be checked exactly; the same operators score real models in
:mod:`tagwarden.plans.detector`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scores
from ..operators import evaluation, sampling
from ..sources.labeled import labeled_samples, labelled_only
from ..tables import read_table


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeled_samples(read_table(spark, base_dir, "training_texts"))


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_only(samples(spark, base_dir))


def stand_in_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with ``probability = ((id * 7) mod 71 + 29 * label) / 100``."""
    return labelled(spark, base_dir).select("id", "label", scores.stand_in_probability().alias("probability"))


def read_labeled_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return samples(spark, base_dir)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return samples(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return sampling.stratified_split(labelled(spark, base_dir), seed, test_share)


def stratified_folds(spark: SparkSession, base_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    return sampling.stratified_folds(labelled(spark, base_dir), seed, folds)


def apply_threshold(spark: SparkSession, base_dir: str, threshold: float = scores.SERVICE_THRESHOLD) -> DataFrame:
    s = stand_in_scores(spark, base_dir)
    return s.select("id", "label", "probability", scores.is_xss("probability", threshold).alias("is_xss"))


def risk_level(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stand_in_scores(spark, base_dir)
    return s.select("id", "probability", scores.risk_level("probability").alias("risk_level"))


def risk_level_coarse(spark: SparkSession, base_dir: str) -> DataFrame:
    s = stand_in_scores(spark, base_dir)
    return s.select("id", "probability", scores.risk_level_coarse("probability").alias("risk_level"))


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = scores.SERVICE_THRESHOLD) -> DataFrame:
    return evaluation.confusion_counts(stand_in_scores(spark, base_dir), threshold)


def binary_metrics(spark: SparkSession, base_dir: str, threshold: float = scores.SERVICE_THRESHOLD) -> DataFrame:
    return evaluation.binary_metrics(stand_in_scores(spark, base_dir), threshold)


def classification_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.classification_report(stand_in_scores(spark, base_dir), threshold)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc(stand_in_scores(spark, base_dir))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc_binned(stand_in_scores(spark, base_dir))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.log_loss(stand_in_scores(spark, base_dir))


def detector_stats_input(training_texts: DataFrame) -> DataFrame:
    """Every row with a text; unknown labels score as label 0 and move only two counters."""
    s = labeled_samples(training_texts)
    return s.select("id", "label", scores.stand_in_probability().alias("probability"))


def detector_stats(spark: SparkSession, base_dir: str, threshold: float = scores.SERVICE_THRESHOLD) -> DataFrame:
    return evaluation.detector_stats(detector_stats_input(read_table(spark, base_dir, "training_texts")), threshold)


# Reference SQL (DuckDB dialect) for the jobs above, over tables registered
# under their own names.  Unicode white space is spelled out as in the jobs.
SQL_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
SQL_LABELED_SAMPLES = f"""
SELECT CAST(id AS BIGINT) AS id, text,
       CAST(CASE regexp_replace(label, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')
            WHEN '1' THEN 1 WHEN '0' THEN 0 END AS INTEGER) AS label
FROM training_texts WHERE text IS NOT NULL
"""
SQL_STAND_IN_SCORES = f"""
SELECT id, label, CAST((id % 71) * 7 % 71 + 29 * label AS DOUBLE) / 100 AS probability
FROM ({SQL_LABELED_SAMPLES}) WHERE label IS NOT NULL
"""
LABELED_SAMPLES_SQL = SQL_LABELED_SAMPLES
CLASS_DISTRIBUTION_SQL = f"SELECT label, count(*) AS rows FROM ({SQL_LABELED_SAMPLES}) GROUP BY label"
APPLY_THRESHOLD_SQL = f"SELECT id, label, probability, probability >= 0.35 AS is_xss FROM ({SQL_STAND_IN_SCORES})"
RISK_LEVEL_SQL = f"""
SELECT id, probability,
       CASE WHEN probability >= 0.8 THEN 'CRITICAL' WHEN probability >= 0.6 THEN 'HIGH'
            WHEN probability >= 0.4 THEN 'MEDIUM' WHEN probability >= 0.2 THEN 'LOW'
            WHEN probability IS NOT NULL THEN 'SAFE' END AS risk_level
FROM ({SQL_STAND_IN_SCORES})
"""
RISK_LEVEL_COARSE_SQL = f"""
SELECT id, probability,
       CASE WHEN probability > 0.7 THEN 'HIGH' WHEN probability > 0.3 THEN 'MEDIUM'
            WHEN probability IS NOT NULL THEN 'LOW' END AS risk_level
FROM ({SQL_STAND_IN_SCORES})
"""
SQL_CONFUSION_AT = """
SELECT count(*) FILTER (WHERE label = 0 AND probability < {t}) AS tn,
       count(*) FILTER (WHERE label = 0 AND probability >= {t}) AS fp,
       count(*) FILTER (WHERE label = 1 AND probability < {t}) AS fn,
       count(*) FILTER (WHERE label = 1 AND probability >= {t}) AS tp
FROM ({scores})
"""
CONFUSION_MATRIX_SQL = SQL_CONFUSION_AT.format(t="0.35", scores=SQL_STAND_IN_SCORES)
BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
r AS (SELECT *, tn + fp + fn + tp AS total,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM c)
SELECT CASE WHEN total = 0 THEN NULL ELSE (tp + tn) / total END AS accuracy,
       p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate
FROM r
"""
CLASSIFICATION_REPORT_SQL = """
WITH c AS ({confusion}),
m AS (SELECT *, tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS total,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN NULL ELSE (tp + tn) / total END, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total = 0 THEN NULL ELSE (p0 * s0 + p1 * s1) / total END,
  CASE WHEN total = 0 THEN NULL ELSE (r0 * s0 + r1 * s1) / total END,
  CASE WHEN total = 0 THEN NULL ELSE (f0 * s0 + f1 * s1) / total END, total FROM f
""".format(confusion=SQL_CONFUSION_AT.format(t="0.5", scores=SQL_STAND_IN_SCORES))
SQL_ROC_AUC_OF = """
WITH g AS (SELECT probability AS p, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg
           FROM ({scores}) WHERE probability IS NOT NULL GROUP BY probability),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c
"""
ROC_AUC_SQL = SQL_ROC_AUC_OF.format(scores=SQL_STAND_IN_SCORES)
LOG_LOSS_SQL = f"""
SELECT count(*) AS rows,
       avg(-ln(CASE WHEN label = 1 THEN least(greatest(probability, 1e-15), 1 - 1e-15)
                    ELSE 1 - least(greatest(probability, 1e-15), 1 - 1e-15) END)) AS logloss
FROM ({SQL_STAND_IN_SCORES})
"""
DETECTOR_STATS_SQL = f"""
WITH s AS (SELECT label, CAST((id % 71) * 7 % 71 + 29 * coalesce(label, 0) AS DOUBLE) / 100 AS probability
           FROM ({SQL_LABELED_SAMPLES}))
SELECT count(*) AS total_predictions,
       count(*) FILTER (WHERE probability >= 0.35) AS xss_detected,
       count(*) FILTER (WHERE probability >= 0.35 AND label = 0) AS false_positives,
       count(*) FILTER (WHERE probability < 0.35 AND label = 1) AS false_negatives
FROM s
"""
