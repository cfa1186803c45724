"""Evaluation of scored tables: confusion counts, rates, reports, AUC, log loss.

Every metric is one distributed aggregation over a table with a 0/1 label and
a probability.  An optional weight column counts a collapsed row as that many
copies, so metrics over a deduplicated table equal those over the full one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import SERVICE_THRESHOLD
from ..tables import checkpointed
from .ranking import weighted_positions, with_quantile_bucket

LOG_LOSS_EPS = 1e-15


def _w(weight_col: str | None) -> Column:
    return F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")


def _sum_if(cond: Column, w: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, w).otherwise(F.lit(0).cast("long"))), F.lit(0).cast("long"))


def confusion_counts(
    scored: DataFrame,
    threshold: float = SERVICE_THRESHOLD,
    label_col: str = "label",
    prob_col: str = "probability",
    weight_col: str | None = None,
) -> DataFrame:
    """One row ``tn, fp, fn, tp``; truth is the row, the thresholded score the column."""
    return scored.agg(*confusion_columns(F.lit(float(threshold)), label_col, prob_col, weight_col))


def confusion_columns(
    threshold: Column, label_col: str = "label", prob_col: str = "probability", weight_col: str | None = None
) -> list[Column]:
    """The aggregates ``tn, fp, fn, tp``; the threshold may be a grouping column."""
    y = F.col(label_col)
    pred = F.col(prob_col) >= threshold
    w = _w(weight_col)
    return [
        _sum_if((y == 0) & ~pred, w).alias("tn"),
        _sum_if((y == 0) & pred, w).alias("fp"),
        _sum_if((y == 1) & ~pred, w).alias("fn"),
        _sum_if((y == 1) & pred, w).alias("tp"),
    ]


def threshold_table(
    scored: DataFrame, label_col: str = "label", prob_col: str = "probability", weight_col: str | None = None
) -> DataFrame:
    """Confusion counts and rates at the thresholds 0.01 to 0.99, one row for each ``threshold_pct``.

    Rows are first counted by the highest threshold that they reach, so only those counts are repeated
    for every threshold.  A table without rows gives zeros.
    """
    reached = F.size(F.filter(F.array(*[F.lit(k / 100) for k in range(1, 100)]), lambda t: F.col(prob_col) >= t))
    levels = (
        scored.where(F.col(prob_col).isNotNull())
        .groupBy(F.col(label_col).cast("int").alias("label"), reached.alias("level")).agg(F.sum(_w(weight_col)).alias("rows"))
    )
    percents = F.explode(F.sequence(F.lit(1), F.lit(99))).alias("threshold_pct")
    none = scored.sparkSession.range(1).select(F.lit(0).alias("label"), F.lit(0).alias("level"), F.lit(0).cast("long").alias("rows"))
    counts = (
        levels.unionByName(none).select("*", percents)
        .groupBy("threshold_pct").agg(*confusion_columns(F.col("threshold_pct"), prob_col="level", weight_col="rows"))
    )
    return rates_from_counts(counts).drop("accuracy")


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall, f1 and false_positive_rate to confusion counts.

    The last four are 0 when their denominator is 0; accuracy is null without rows.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        "*",
        F.try_divide((tp + tn).cast("double"), total.cast("double")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
        _ratio(fp, fp + tn).alias("false_positive_rate"),
    )


def binary_metrics(scored: DataFrame, threshold: float = SERVICE_THRESHOLD, **kw) -> DataFrame:
    return rates_from_counts(confusion_counts(scored, threshold, **kw)).select(
        "accuracy", "precision", "recall", "f1", "false_positive_rate"
    )


def classification_report(scored: DataFrame, threshold: float = 0.5, **kw) -> DataFrame:
    """Rows ``0``, ``1``, ``accuracy``, ``macro avg``, ``weighted avg``."""
    c = confusion_counts(scored, threshold, **kw)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    acc = F.try_divide((tp + tn).cast("double"), total.cast("double"))

    def wavg(a: Column, b: Column) -> Column:
        return F.try_divide(a * s0 + b * s1, total.cast("double"))

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            F.lit(p).cast("double").alias("precision") if p is None else p.cast("double").alias("precision"),
            F.lit(r).cast("double").alias("recall") if r is None else r.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), total),
    )
    return c.select(F.inline(rows))


def log_loss(
    scored: DataFrame,
    label_col: str = "label",
    prob_col: str = "probability",
    weight_col: str | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One row, or one for each group of ``by``: ``rows`` and the mean natural-log loss with clipped probabilities."""
    p = F.least(F.greatest(F.col(prob_col), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    loss = -F.log(F.when(F.col(label_col) == 1, p).otherwise(1 - p))
    w = _w(weight_col)
    return scored.groupBy(*by).agg(
        F.coalesce(F.sum(w), F.lit(0).cast("long")).alias("rows"),
        F.try_divide(F.sum(loss * w), F.sum(w).cast("double")).alias("logloss"),
    )


def _score_class_counts(
    scored: DataFrame, label_col: str, prob_col: str, weight_col: str | None, by: tuple[str, ...] = ()
) -> DataFrame:
    w = _w(weight_col)
    return (
        scored.where(F.col(prob_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(*by, F.col(prob_col).cast("double").alias("p"))
        .agg(_sum_if(F.col(label_col) == 1, w).alias("pos"), _sum_if(F.col(label_col) == 0, w).alias("neg"))
    )


def roc_auc(
    scored: DataFrame,
    label_col: str = "label",
    prob_col: str = "probability",
    weight_col: str | None = None,
    buckets: int = 1024,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Exact tie-aware ROC AUC: ``positives, negatives, auc`` (null with one class), one row or one for each group of ``by``.

    Rows collapse to one per distinct score (partial aggregation before the
    shuffle).  Negatives below each score are a running sum inside
    equal-count score buckets plus broadcast bucket offsets, so no single task
    sorts all scores.
    """
    # One row per distinct score, written once to the checkpoint folder: the
    # quantile sketch, the bucket sizes and the running sums all read it.
    per_score = checkpointed(_score_class_counts(scored, label_col, prob_col, weight_col, by))
    bucketed = with_quantile_bucket(per_score, "p", "_score_bucket", buckets)
    below = weighted_positions(bucketed, [*by], F.col("_score_bucket"), [F.col("p")], "neg")
    pairs = F.col("pos").cast("double") * (F.col("start").cast("double") + F.col("neg").cast("double") / 2)
    agg = below.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0).cast("long")).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0).cast("long")).alias("negatives"),
        F.sum(pairs).alias("_pairs"),
    )
    return agg.select(
        *by,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def roc_auc_binned(
    scored: DataFrame,
    label_col: str = "label",
    prob_col: str = "probability",
    weight_col: str | None = None,
    bins: int = 2048,
) -> DataFrame:
    """Approximate ROC AUC from equal-count score bins; exact class counts.

    Pairs in different bins are ordered exactly and pairs within one bin count
    one half, so the error is at most about 1 / bins.  Only the bin table
    (at most ``bins`` rows) is sorted.
    """
    per_score = checkpointed(_score_class_counts(scored, label_col, prob_col, weight_col))
    rows = scored.where(F.col(prob_col).isNotNull()).select(F.col(prob_col).cast("double").alias("p"))
    bucketed = with_quantile_bucket(per_score, "p", "_bin", bins, sketch=(rows, "p"))
    per_bin = bucketed.groupBy("_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = per_bin.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = with_below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / 2)).alias("_pairs"),
    )
    return agg.select(
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def detector_stats(
    scored: DataFrame, threshold: float = SERVICE_THRESHOLD, label_col: str = "label", prob_col: str = "probability"
) -> DataFrame:
    """Usage counters: predictions, detections, and errors where the label is known."""
    return scored.agg(*detector_stats_columns(threshold, label_col, prob_col))


def detector_stats_columns(
    threshold: float = SERVICE_THRESHOLD, label_col: str = "label", prob_col: str = "probability"
) -> list[Column]:
    y = F.col(label_col)
    hit = F.col(prob_col) >= F.lit(float(threshold))
    one = F.lit(1).cast("long")
    return [
        F.count(F.lit(1)).alias("total_predictions"),
        _sum_if(hit, one).alias("xss_detected"),
        _sum_if(hit & (y == 0), one).alias("false_positives"),
        _sum_if(~hit & (y == 1), one).alias("false_negatives"),
    ]
