"""Boosted trees: against MLlib's booster, and what is summed up for each row."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tagwarden.operators import boosting
from tagwarden.operators import detector as det


@pytest.fixture(scope="module")
def rows(spark):
    """400 rows in 3 partitions; each of the 84 inputs but two is nearly always 0."""
    noise = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    first = [(F.col("id") % 7).alias("a"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(11))).alias("b")]
    rest = [(F.col("id") == k).cast("int").alias(f"c{k}") for k in range(82)]
    made = spark.range(400).select("id", *first, *rest, (F.col("id") % 3 + 1).alias("rows"), noise.alias("noise"))
    made = made.withColumn("_label", (((F.col("a") + F.col("b")) % 4 == 0) != F.col("noise")).cast("double"))
    made = VectorAssembler(inputCols=["a", "b", *[f"c{k}" for k in range(82)]], outputCol=det.FEATURES).transform(made)
    return made.select(det.FEATURES, "_label", "rows").repartition(3).localCheckpoint()


def fitted(rows, count, share=1.0):
    booster = boosting.Booster(rows, det.FEATURES, "_label", "rows", max_depth=3, step_size=0.1, share=share, bins=32, seed=42)
    booster.grow(count)
    booster.close()
    return booster


def margins(model, rows):
    return np.array([r[det.RAW][1] for r in model.transform(rows).select(det.RAW).collect()])


def test_trees_equal_those_of_mllib(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "DIRECT_SUMS", 2)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    theirs = GBTClassifier(featuresCol=det.FEATURES, labelCol="_label", weightCol="rows", maxIter=5, maxDepth=3, stepSize=0.1, predictionCol=det.PRED)
    want = margins(theirs.setRawPredictionCol(det.RAW).setProbabilityCol(det.PROB).fit(rows), rows)
    booster = fitted(rows, 5)
    ours = det.mllib_model(booster, 5, det.DetectorSettings(max_depth=3, step_size=0.1), "rows")
    assert np.allclose(margins(ours, rows), want) and len(set(want.round(6))) > 5


def test_only_unusual_inputs_are_summed_up(rows):
    x = np.array([r[0].toArray() for r in rows.select(det.FEATURES).collect()])
    booster = fitted(rows, 1)
    listed = sum(len(block.codes) for block in booster.blocks.collect())
    assert listed < 3 * len(x) < x.size / 20


def test_a_share_of_the_rows_is_drawn_for_each_tree(rows):
    covers = [tree.cover[0] for tree in fitted(rows, 4, share=0.5).trees]
    assert covers == [tree.cover[0] for tree in fitted(rows, 4, share=0.5).trees] and len(set(covers)) > 1
    whole = rows.agg(F.sum("rows")).first()[0]
    assert all(0.35 * whole < cover < 0.65 * whole for cover in covers)


def test_edges_keep_neighbouring_numbers_apart():
    below = np.nextafter(1.0, 0.0)
    (edge,) = boosting.bin_edges(np.array([below, 1.0]), np.ones(2), 32)
    assert below <= edge < 1.0
    assert len(boosting.bin_edges(np.arange(1000.0), np.ones(1000), 32)) == 31


def test_the_detector_is_not_fitted_by_a_booster_that_sums_up_every_input(spark, tmp_path, monkeypatch):
    from tagwarden.plans import detector as plans

    monkeypatch.setattr(GBTClassifier, "fit", lambda *args: pytest.fail("every input of every row was summed up"))
    texts = [(k, f"{'bad' if k % 2 else 'good'} word{k % 7}", k % 2 if k % 11 else 0) for k in range(200)]
    labelled = spark.createDataFrame(texts, "id long, text string, label int")
    assert plans.fit_and_save(spark, labelled, str(tmp_path), det.DetectorSettings(max_iter=3, max_depth=2)).gbt.getNumTrees <= 3
