import pytest

from tagwarden.functions import scores
from tagwarden.operators import evaluation


@pytest.fixture
def four(spark):
    return spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, probability double")


def test_metric_goldens(four):
    c = evaluation.confusion_counts(four, 0.35).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (1, 1, 0, 2)
    m = evaluation.binary_metrics(four, 0.35).collect()[0]
    assert (m.accuracy, m.recall, m.f1, m.false_positive_rate) == (0.75, 1.0, 0.8, 0.5)
    assert abs(m.precision - 2 / 3) < 1e-12
    assert evaluation.roc_auc(four).collect()[0].auc == 0.875
    assert abs(evaluation.roc_auc_binned(four).collect()[0].auc - 0.875) <= 0.005


def test_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "label int, probability double")
    c = evaluation.confusion_counts(empty).collect()[0]
    assert (c.tn, c.fp, c.fn, c.tp) == (0, 0, 0, 0)
    m = evaluation.binary_metrics(empty).collect()[0]
    assert m.accuracy is None and m.precision == 0.0 and m.f1 == 0.0
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.9)], "label int, probability double")
    a = evaluation.roc_auc(one_class).collect()[0]
    assert (a.positives, a.negatives, a.auc) == (2, 0, None)
    none_positive = spark.createDataFrame([(0, 0.1), (1, 0.2)], "label int, probability double")
    m = evaluation.binary_metrics(none_positive, 0.35).collect()[0]
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_score_boundaries(spark):
    rows = [0.19, 0.2, 0.3, 0.35, 0.4, 0.6, 0.7, 0.8, float("nan"), None]
    df = spark.createDataFrame([(p,) for p in rows], "p double")
    got = df.select(
        "p", scores.is_xss("p").alias("x"), scores.risk_level("p").alias("r"), scores.risk_level_coarse("p").alias("c")
    ).collect()
    want = [
        (False, "SAFE", "LOW"), (False, "LOW", "LOW"), (False, "LOW", "LOW"), (True, "LOW", "MEDIUM"),
        (True, "MEDIUM", "MEDIUM"), (True, "HIGH", "MEDIUM"), (True, "HIGH", "MEDIUM"), (True, "CRITICAL", "HIGH"),
        (None, None, None), (None, None, None),
    ]
    assert [(r.x, r.r, r.c) for r in got] == want


def test_weighted_metrics_equal_expanded(spark):
    expanded = spark.createDataFrame(
        [(0, 0.1), (0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (1, 0.8), (1, 0.8)], "label int, probability double"
    )
    weighted = spark.createDataFrame(
        [(0, 0.1, 2), (0, 0.4, 1), (1, 0.4, 1), (1, 0.8, 3)], "label int, probability double, rows long"
    )
    assert evaluation.roc_auc(expanded).collect()[0].auc == evaluation.roc_auc(weighted, weight_col="rows").collect()[0].auc
    a = evaluation.log_loss(expanded).collect()[0]
    b = evaluation.log_loss(weighted, weight_col="rows").collect()[0]
    assert a.rows == b.rows and abs(a.logloss - b.logloss) < 1e-12
