import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwarden.operators import detector as det


def tiny_trees():
    """Two small trees over vector slots 0, 1 and 85 (a token slot); slot 0 repeats on one path."""
    def tree(feature, threshold, left, right, value, cover):
        return [np.array(a) for a in (feature, threshold, left, right, value, cover)]

    t0 = tree(
        [0, 1, -1, -1, 0, -1, -1], [0.5, 2.5, 0, 0, 3.5, 0, 0], [1, 2, -1, -1, 5, -1, -1], [4, 3, -1, -1, 6, -1, -1],
        [0.0, 0, 0.3, -0.2, 0, 0.5, -0.7], [100, 40, 30, 10, 60, 45, 15],
    )
    t1 = tree([85, -1, 1, -1, -1], [0.5, 0, 1.5, 0, 0], [1, -1, 3, -1, -1], [2, -1, 4, -1, -1],
              [0, 0.1, 0, -0.4, 0.25], [100, 70, 30, 12, 18])
    tabs = det.TreeTables(weights=[1.0, 0.05], feature=[], threshold=[], left=[], right=[], value=[], cover=[])
    for t in (t0, t1):
        for name, arr in zip(("feature", "threshold", "left", "right", "value", "cover"), t):
            getattr(tabs, name).append(arr)
    tabs.used = [0, 1, 85]
    return tabs


def expected_value(tabs, t, node, x, known):
    f = int(tabs.feature[t][node])
    if f < 0:
        return tabs.value[t][node]
    left, right = int(tabs.left[t][node]), int(tabs.right[t][node])
    if f in known:
        nxt = left if x[f] <= tabs.threshold[t][node] else right
        return expected_value(tabs, t, nxt, x, known)
    c = tabs.cover[t]
    return (c[left] * expected_value(tabs, t, left, x, known) + c[right] * expected_value(tabs, t, right, x, known)) / c[node]


def brute_force(tabs, x):
    players = tabs.used
    phi = {p: 0.0 for p in players}
    n = len(players)

    def v(s):
        return sum(2 * w * expected_value(tabs, t, 0, x, set(s)) for t, w in enumerate(tabs.weights))

    for p in players:
        others = [q for q in players if q != p]
        for k in range(n):
            for s in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[p] += weight * (v(s + (p,)) - v(s))
    return phi, v(())


def test_tree_shapley_matches_brute_force():
    tabs = tiny_trees()
    rng = np.random.default_rng(7)
    xs = rng.integers(0, 5, size=(40, 3)).astype(float)
    phi, margins = det.attribution(tabs)(xs)
    _, bias = det.explain_plan(tabs)
    for r, (got, margin) in enumerate(zip(phi, margins)):
        x = {0: xs[r, 0], 1: xs[r, 1], 85: xs[r, 2]}
        want, base = brute_force(tabs, x)
        assert abs(bias - base) < 1e-12
        assert abs(got[0] - want[0]) < 1e-9 and abs(got[1] - want[1]) < 1e-9
        assert abs(got[80] - want[85]) < 1e-9
        assert abs(bias + sum(got) - margin) < 1e-9


def test_prefix_margins_match_trees():
    tabs = tiny_trees()
    x = np.array([[0.0, 3.0, 1.0], [4.0, 0.0, 0.0]])
    m0, m1, m2 = det.ensemble_margins(tabs, x, {0: 0, 1: 1, 85: 2}, [0, 1, 2])
    assert list(m0) == [0.0, 0.0]
    assert np.allclose(m1, [2 * -0.2, 2 * -0.7])
    assert np.allclose(m2, [2 * -0.2 + 2 * 0.05 * 0.25, 2 * -0.7 + 2 * 0.05 * 0.1])


def test_trees_are_kept_up_to_the_best_auc():
    assert det.best_tree_count([0.7, 0.9, 0.8, 0.9], 50) == 2
    assert det.best_tree_count([0.9, 0.8, 0.8, 0.95], 2) == 1
    assert det.best_tree_count([0.9, 0.8, 0.95, 0.8], 2) == 3
    assert det.best_tree_count([None, None], 50) == 2


# Short texts made up for the tests: "bad" stands in attacks only.
TEXTS = [("bad word", 1), ("bad luck", 1), ("bad day", 1), ("good word", 0), ("good luck", 0), ("good day onlyhere", 0), ("", 0), ("bad word", 1)]


def odds_of(spark, texts, held_out=()):
    """Class odds that the trees see for each text, and the fitted stages."""
    rows = spark.createDataFrame([(t, float(y), 1, k in held_out) for k, (t, y) in enumerate(texts)], f"{det.MODEL_TEXT} string, _label double, rows int, held boolean")
    for k, name in enumerate(det.LEXICAL_NAMES):  # the first feature tells the rows apart
        rows = rows.withColumn(name, F.monotonically_increasing_id() if k == 0 else F.lit(0))
    stages, features = det.prepare_features(rows.coalesce(1), det.DetectorSettings(attack_odds=0.5), "held", "rows")
    found = sorted((r[det.FEATURES].toArray() for r in features.collect()), key=lambda x: x[0])
    return [x[len(det.LEXICAL_NAMES):].round(12).tolist() for x in found], stages


def test_every_token_and_pair_has_odds_of_its_own(spark):
    _, stages = odds_of(spark, TEXTS, held_out={1})
    found = {r.term: r.log_odds for r in det.term_dictionary(stages).collect()}
    assert set(found) == {"bad", "good", "word", "day", "luck", "onlyhere", "bad word", "bad day", "good word", "good luck", "good day", "day onlyhere"}
    assert found["bad"] > found["bad word"] > 0 > found["onlyhere"] > found["good"]


def test_term_odds_equal_a_naive_bayes_fit(spark):
    from pyspark.ml.classification import NaiveBayes

    stages = odds_of(spark, TEXTS, held_out={1})[1].stages
    rows = spark.createDataFrame([(t, float(y)) for k, (t, y) in enumerate(TEXTS) if k != 1], f"{det.MODEL_TEXT} string, _label double")
    for stage in stages[:4]:
        rows = stage.transform(rows)
    fitted = NaiveBayes(featuresCol=det.TERM_VECTOR, labelCol="_label").fit(rows)
    assert np.allclose(stages[4].theta.toArray(), fitted.theta.toArray(), atol=1e-12) and np.allclose(stages[4].pi, fitted.pi, atol=1e-12)


def test_the_most_frequent_terms_are_chosen_by_the_tasks(spark, monkeypatch):
    from pyspark.ml.feature import CountVectorizer

    # MLlib's own choice sends the terms of every task to the driver.
    monkeypatch.setattr(CountVectorizer, "fit", lambda *args: pytest.fail("all terms went to the driver"))
    texts = [(f"often often rare{k}", k % 2) for k in range(40)]  # made up: 2 frequent terms, 80 others
    rows = spark.createDataFrame([(t, float(y), 1, False) for t, y in texts], f"{det.MODEL_TEXT} string, _label double, rows int, held boolean")
    rows = rows.select("*", *[F.lit(0).alias(name) for name in det.LEXICAL_NAMES])
    for most in (1, 2, 7):
        stages, _ = det.prepare_features(rows, det.DetectorSettings(max_terms=most), "held", "rows")
        known = stages.stages[3].vocabulary
        assert len(set(known)) == most and known[:2] == ["often", "often often"][:most]


def test_no_text_sees_its_own_label(spark):
    for changed in (0, 5, 6):
        other = [(t, 1 - y if t == TEXTS[changed][0] else y) for t, y in TEXTS]
        before, after = odds_of(spark, TEXTS)[0], odds_of(spark, other)[0]
        assert before[changed] == after[changed] and before != after


@pytest.fixture(scope="module")
def summary(spark, sf001):
    from tagwarden.plans import detector as plans

    return plans.train_detector(spark, sf001).collect()[0]


@pytest.fixture(scope="module")
def detector(spark, sf001, summary):
    from tagwarden.plans import detector as plans

    return plans.ensure_detector(spark, sf001)


def test_contributions_add_up_to_model_margin(spark, sf001, detector):
    from pyspark.ml.functions import vector_to_array

    from tagwarden.plans import detector as plans

    src = plans._labelled(spark, sf001).select("id", "text")
    scored = det.score_frame(detector, src)
    with_raw = detector.model.transform(det.model_input(src)).select(
        "id", (2 * vector_to_array(det.RAW)[1]).alias("model_margin")
    )
    exp = det.with_contributions(detector, scored, ["id"]).select(
        "id", (F.col("bias") + F.aggregate("contributions", F.lit(0.0), lambda a, c: a + c)).alias("sum"), "margin"
    )
    rows = exp.join(with_raw.dropDuplicates(["id"]), "id").collect()
    assert rows
    for r in rows:
        assert abs(r["sum"] - r["model_margin"]) < 1e-6
        assert abs(r["margin"] - r["model_margin"]) < 1e-6


def test_contributions_only_where_wanted(spark, sf001, detector):
    from tagwarden.plans import detector as plans

    scored = det.score_frame(detector, plans._labelled(spark, sf001).select("id", "text"))
    whole = {(r.id, r.text): r.contributions for r in det.with_contributions(detector, scored, ["id", "text"]).collect()}
    some = det.with_contributions(detector, scored, ["id", "text", "probability"], F.col("probability") > 0.5).collect()
    assert {r.contributions is None for r in some} == {True, False}
    for r in some:
        assert r.contributions == (whole[r.id, r.text] if r.probability > 0.5 else None)


def test_train_summary_and_reload(spark, sf001, detector, summary):
    from tagwarden.plans import detector as plans

    s = summary
    assert s.feature_count == 81 and s.validation_auc >= 0.9
    rt = plans.model_roundtrip(spark, sf001).collect()[0]
    assert rt.scores_identical and rt.classes == [0, 1]
    imp = plans.feature_importance(spark, sf001).collect()
    assert len(imp) == 81 and abs(sum(r.importance for r in imp) - 100) < 1e-6


def test_score_texts_keeps_every_row(spark, sf001, detector, tmp_path):
    from tagwarden.plans import detector as plans

    out = plans.score_texts_batch(spark, sf001, out_dir=str(tmp_path / "scored"))
    src = spark.read.parquet(f"{sf001}/training_texts.parquet")
    assert out.count() == src.count()
    nulls = out.where("code_sample IS NULL")
    assert nulls.where("probability IS NOT NULL OR features IS NOT NULL").count() == 0
    bad = out.where("is_xss <> (probability >= 0.35) OR prediction <> CAST(probability > 0.5 AS INT)")
    assert bad.count() == 0


def test_evaluation_laws(spark, sf001, detector, summary):
    from tagwarden.plans import detector as plans
    from tagwarden.plans import samples

    per_label = {r.label: r.rows for r in samples.class_distribution(spark, sf001).collect()}
    ev = plans.evaluate_detector(spark, sf001).collect()[0]
    assert (ev.tn + ev.fp, ev.fn + ev.tp) == (per_label[0], per_label[1])
    assert 0.9 <= ev.auc <= 1.0
    report = {r["class"]: r for r in plans.classification_report_model(spark, sf001).collect()}
    assert (report["0"].support, report["1"].support) == (per_label[0], per_label[1])
    assert report["weighted avg"].support == per_label[0] + per_label[1]
    curve = plans.holdout_metrics_by_iteration(spark, sf001).collect()
    assert curve[0].iter == 0 and curve[-1].trees == summary.tree_count
    assert abs(curve[-1].auc - summary.validation_auc) < 1e-9
    assert abs(curve[-1].logloss - summary.validation_logloss) < 1e-9


def test_token_dictionary_from_training_rows_only(spark, sf001, detector):
    from pyspark.ml.functions import vector_to_array

    from tagwarden.plans import detector as plans

    rows = plans.training_rows(spark, sf001).where("NOT is_validation").select(det.MODEL_TEXT)
    found = rows
    for stage in detector.model.stages[:3]:
        found = stage.transform(found)
    learned = {r.t for r in found.select(F.explode(det.TERMS).alias("t")).distinct().collect()}
    feats = plans.text_token_features(spark, sf001).collect()
    assert len(feats) > 0 and {t for r in feats for t in r.tokens} == learned
    assert all(len(r.tokens) == len(r.token_ids) == len(r.log_odds) <= 2 * r.raw_tokens for r in feats)
    src = plans._labelled(spark, sf001).select("id", "text").dropDuplicates(["id"])
    values = det.score_frame(detector, src).select("id", vector_to_array(det.FEATURES)[83].alias("attack")).collect()
    attack = {r.id: r.attack_odds for r in feats}
    assert all(math.isclose(r.attack, 1 / (1 + math.exp(-attack[r.id])), rel_tol=1e-9) for r in values)


def test_more_trees_only_while_the_auc_rises(spark, tmp_path, monkeypatch):
    from tagwarden.plans import detector as plans

    texts = [(k, f"{'bad' if k % 2 else 'good'} word{k % 7} {'bad' * (k % 5 == 0)}", k % 2 if k % 11 else 0) for k in range(300)]
    labelled = spark.createDataFrame(texts, "id long, text string, label int")
    watched, fitted = [], det.prefix_aucs

    def rising(booster, holdout, weight_col, counts, path):
        assert all(a is not None for a in fitted(booster, holdout, weight_col, counts, path))
        watched.extend(counts)
        return [min(k, 14) / 100 for k in counts]

    monkeypatch.setattr(det, "prefix_aucs", rising)
    settings = det.DetectorSettings(max_iter=40, patience=3, max_depth=2)
    detector = plans.fit_and_save(spark, labelled, str(tmp_path), settings)
    assert watched == list(range(1, 24)) and detector.gbt.getNumTrees == 14
    assert list(detector.gbt.treeWeights) == [1.0] + [0.05] * 13


def test_trees_added_together_equal_trees_added_singly(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(400).select(
        (F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"), F.lit(1).alias("rows"),
        ((F.col("id") % 7 + F.col("id") % 11) % 3 == 0).cast("double").alias("_label"),
    )
    rows = VectorAssembler(inputCols=["a", "b"], outputCol=det.FEATURES).transform(rows.coalesce(1))
    settings = det.DetectorSettings(max_depth=3)
    fitted = GBTClassifier(featuresCol=det.FEATURES, labelCol="_label", maxIter=2, maxDepth=3, predictionCol=det.PRED)
    booster = fitted.setRawPredictionCol(det.RAW).setProbabilityCol(det.PROB).fit(rows)
    together, singly = det.with_next_trees(booster, rows, settings, "rows", 3), booster
    for _ in range(3):
        singly = det.with_next_trees(singly, rows, settings, "rows", 1)
    assert together.getNumTrees == singly.getNumTrees == 5 and list(together.treeWeights) == list(singly.treeWeights)
    a, b = ([r[det.RAW][1] for r in m.transform(rows).select(det.RAW).collect()] for m in (together, singly))
    assert np.allclose(a, b) and len(set(np.round(a, 9))) > 2


def test_trees_of_a_rising_auc_are_fitted_together(spark, tmp_path, monkeypatch):
    from tagwarden.plans import detector as plans

    texts = [(k, f"{'bad' if k % 2 else 'good'} word{k % 7}", k % 2 if k % 11 else 0) for k in range(200)]
    labelled = spark.createDataFrame(texts, "id long, text string, label int")
    monkeypatch.setattr(det, "prefix_aucs", lambda booster, holdout, weight_col, counts, path: [k / 100 for k in counts])
    monkeypatch.setattr(det, "with_next_trees", lambda *args: pytest.fail("a tree was fitted singly"))
    settings = det.DetectorSettings(max_iter=14, patience=1, max_depth=2)
    assert plans.fit_and_save(spark, labelled, str(tmp_path), settings).gbt.getNumTrees == 14
