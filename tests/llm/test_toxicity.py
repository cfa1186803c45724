import random

from pyspark.sql import functions as F

from tagwarden.llm import toxicity


def made_texts(spark, n=1500, seed=2):
    """Random prose; texts labelled 1 hold one of two marker words made up for the test."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 120))]
        if k % 8 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Zzap!", "quux"])
        rows.append((k, " ".join(words), int(k % 8 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_accuracy(spark):
    docs = made_texts(spark)
    model = toxicity.train(docs.where("doc_id % 3 <> 0"))
    held = docs.where("doc_id % 3 = 0").select("label", (toxicity.toxicity_score(F.col("text"), model) >= 0.7).alias("hit"))
    counts = {(r.label, r.hit): r["count"] for r in held.groupBy("label", "hit").count().collect()}
    assert counts.get((1, True), 0) >= 0.9 * (counts.get((1, True), 0) + counts.get((1, False), 0))
    assert counts.get((0, True), 0) == 0
    assert len(model.slots) < 500


def test_odd_rows_and_no_labels(spark, texts):
    docs = texts([None, "", "word", "long text " * 100_000])
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, None), (None, 1), (2, 0)], "doc_id long, label int")
    assert {tuple(r) for r in toxicity.labelled_sample(docs, labels).collect()} == {("word", 0), (None, 1)}
    scores = [r[0] for r in docs.select(toxicity.toxicity_score(F.col("text"), toxicity.train(docs.selectExpr("text", "1 label").limit(0)))).collect()]
    assert scores == [0.5] * 4
