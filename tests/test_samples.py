import pytest

from tagwarden.plans import samples as plans

from .oracle import assert_same

CASES = [
    (plans.read_labeled_csv, plans.LABELED_SAMPLES_SQL),
    (plans.class_distribution, plans.CLASS_DISTRIBUTION_SQL),
    (plans.apply_threshold, plans.APPLY_THRESHOLD_SQL),
    (plans.risk_level, plans.RISK_LEVEL_SQL),
    (plans.risk_level_coarse, plans.RISK_LEVEL_COARSE_SQL),
    (plans.confusion_matrix, plans.CONFUSION_MATRIX_SQL),
    (plans.binary_metrics, plans.BINARY_METRICS_SQL),
    (plans.classification_report, plans.CLASSIFICATION_REPORT_SQL),
    (plans.roc_auc, plans.ROC_AUC_SQL),
    (plans.log_loss, plans.LOG_LOSS_SQL),
    (plans.detector_stats, plans.DETECTOR_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), sql, base)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = plans.roc_auc(spark, sf001).collect()[0]
    approx = plans.roc_auc_binned(spark, sf001).collect()[0]
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc - exact.auc) <= 0.005


def test_split_sizes_and_repeatability(spark, sf001):
    from pyspark.sql import functions as F

    a = plans.stratified_split(spark, sf001)
    counts = {(r.label, r.is_validation): r["count"] for r in a.groupBy("label", "is_validation").count().collect()}
    for label in (0, 1):
        n = counts.get((label, True), 0) + counts.get((label, False), 0)
        assert counts.get((label, True), 0) == int(0.2 * n + 0.5)
    b = plans.stratified_split(spark, sf001).repartition(3)
    key = ["id", "text", "label", "is_validation"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    assert a.count() == plans.labelled(spark, sf001).count()
    assert a.where(F.col("is_validation").isNull()).count() == 0


def test_folds_balanced(spark, sf001):
    f = plans.stratified_folds(spark, sf001)
    sizes = {}
    for r in f.groupBy("label", "fold").count().collect():
        sizes.setdefault(r.label, []).append(r["count"])
    for label, s in sizes.items():
        assert len(s) == 5 and max(s) - min(s) <= 1
    assert f.count() == plans.labelled(spark, sf001).count()


def test_labeled_csv_reader(spark, tmp_path):
    from tagwarden.sources.labeled import read_labeled_csv

    # Made-up export rows for the test: quotes, commas, a newline inside a field, padded and junk labels.
    path = tmp_path / "export.csv"
    path.write_text(
        'id,text,label\n'
        '1,"<a href=""x"">, ok",1\n'
        '2,"line one\nline two", 0\n'
        '3,,1\n'
        '4,"plain",1.0\n'
        '5,"<svg onload=alert(1)>",yes\n',
        encoding="utf-8",
    )
    got = {r.id: (r.text, r.label) for r in read_labeled_csv(spark, str(path)).collect()}
    assert got[1] == ('<a href="x">, ok', 1)
    assert got[2] == ("line one\nline two", 0)
    assert 3 not in got
    assert got[4] == ("plain", None) and got[5] == ("<svg onload=alert(1)>", None)
