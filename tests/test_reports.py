import pytest
from pyspark.sql import functions as F

from tagwarden.operators import detector as det
from tagwarden.operators.evaluation import threshold_table
from tagwarden.plans import detector, reports


def test_threshold_table_counts_every_threshold(spark):
    rows = [(0, 0.0), (0, 0.07), (0, 0.35), (1, 0.35), (1, 0.3499999), (1, 0.99), (1, 1.0), (0, 0.29)]
    scored = spark.createDataFrame(rows, "label int, probability double")
    found = {r.threshold_pct: (r.tn, r.fp, r.fn, r.tp) for r in threshold_table(scored).collect()}
    assert found == {
        k: tuple(sum(y == label and (p >= k / 100) == hit for y, p in rows) for label in (0, 1) for hit in (False, True))
        for k in range(1, 100)
    }
    empty = threshold_table(scored.limit(0)).collect()
    assert len(empty) == 99 and all(r.tp == r.fp == r.tn == r.fn == 0 == r.recall for r in empty)


@pytest.fixture(scope="module")
def model(spark, sf001):
    return detector.ensure_detector(spark, sf001)


def test_tradeoff_covers_the_holdout(spark, sf001, model):
    rows = sorted(reports.threshold_tradeoff(spark, sf001).collect())
    assert [r.threshold_pct for r in rows] == list(range(1, 100))
    assert len({(r.tn + r.fp, r.fn + r.tp) for r in rows}) == 1
    assert all(a.fp >= b.fp and a.tp >= b.tp for a, b in zip(rows, rows[1:]))
    holdout = detector.holdout_predictions(spark, sf001)
    assert rows[34].tp + rows[34].fp == holdout.where("is_xss").count() and rows[0].tp + rows[0].fp + rows[0].tn + rows[0].fn == holdout.count()


def test_unseen_texts_are_told_apart(spark, sf001, model):
    found = {(r.threshold, r.seen): r for r in reports.evaluate_unseen_texts(spark, sf001).collect()}
    known = {r.text for r in spark.read.parquet(f"{sf001}/training_texts.parquet").where("trim(label) in ('0', '1')").collect()}
    tests = spark.read.parquet(f"{sf001}/test_texts.parquet").where("text is not null and trim(label) in ('0', '1')")
    scored = det.score_frame(model, tests).select("text", F.trim("label").alias("label"), "probability").collect()
    for (threshold, seen), r in found.items():
        own = [(s.label, s.probability >= threshold) for s in scored if (s.text in known) == seen]
        assert (r.tn, r.fp, r.fn, r.tp) == tuple(own.count((y, hit)) for y in "01" for hit in (False, True))
        assert (r.xss_rows, r.normal_rows) == (r.fn + r.tp, r.tn + r.fp) and r.auc > 0.8
    assert {seen for _, seen in found} == {s.text in known for s in scored}


def test_clients_with_attacks_in_urls(spark, sf001, model):
    log = spark.read.parquet(f"{sf001}/request_log.parquet").dropDuplicates(["request_id"]).select("client", "url", "started_at")
    expected = {}
    for r in det.score_frame(model, log, "url").select("client", "started_at", "probability").collect():
        expected.setdefault(r.client or "Unknown", []).append((r.probability, r.started_at))
    found = {r.client: r[1:] for r in reports.url_attacks_by_client(spark, sf001).collect()}
    attacks = [r.probability for r in det.score_frame(model, log.where("url LIKE '%\\%3Cscript%'"), "url").collect()]
    assert found and len(attacks) > 20 and sum(p >= 0.35 for p in attacks) >= 0.9 * len(attacks)
    for client, sent in expected.items():
        times = [at for p, at in sent if p >= 0.35]
        assert found.pop(client, None) == ((len(sent), len(times), min(times), max(times), max(sent)[0]) if times else None)
    assert not found
