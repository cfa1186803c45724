"""A hot row (a single repeated sample holding most of the table) keeps exact results."""

from pyspark.sql import functions as F

from tagwarden.operators import evaluation, sampling


def hot_samples(spark):
    # Made-up samples for the test: one text repeated 10,000 times among 600 ordinary rows.
    hot = spark.range(10_000).select(F.lit(7).cast("long").alias("id"), F.lit("<b>x</b>").alias("text"), F.lit(1).alias("label"))
    rest = spark.range(600).select(
        F.col("id").cast("long").alias("id"), F.concat(F.lit("t"), F.col("id").cast("string")).alias("text"),
        (F.col("id") % 2).cast("int").alias("label"),
    )
    return hot.unionByName(rest)


def test_split_of_hot_row_is_exact(spark):
    samples = hot_samples(spark)
    split = sampling.stratified_split(samples)
    counts = {(r.label, r.is_validation): r["count"] for r in split.groupBy("label", "is_validation").count().collect()}
    n1, n0 = 10_000 + 300, 300
    assert counts[(1, True)] == int(0.2 * n1 + 0.5) and counts[(1, True)] + counts[(1, False)] == n1
    assert counts[(0, True)] == int(0.2 * n0 + 0.5) and counts[(0, True)] + counts[(0, False)] == n0
    hot = split.where("id = 7 AND text = '<b>x</b>'").count()
    assert hot == 10_000


def test_folds_of_hot_row_are_balanced(spark):
    folds = sampling.stratified_folds(hot_samples(spark))
    sizes = [r["count"] for r in folds.where("label = 1").groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 10_300


def test_expansion_spreads_a_hot_group(spark):
    one = spark.createDataFrame([("hot", 20_000), ("cold", 3)], "key string, rows long")
    from tagwarden.operators.ranking import expand_counts

    out = expand_counts(one, "rows")
    assert {r.key: r["count"] for r in out.groupBy("key").count().collect()} == {"hot": 20_000, "cold": 3}
    per_partition = out.where("key = 'hot'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_partition) > 1


def test_auc_with_a_hot_score(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 3 == 0).cast("int").alias("label"),
        F.when(F.col("id") < 20_000, F.lit(0.5)).otherwise((F.col("id") % 97) / 97.0).alias("probability"),
    )
    exact = evaluation.roc_auc(rows).collect()[0]
    local = [(r.label, r.probability) for r in rows.collect()]
    pos = sorted(p for y, p in local if y == 1)
    neg = sorted(p for y, p in local if y == 0)
    import bisect

    pairs = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert abs(exact.auc - pairs / (len(pos) * len(neg))) < 1e-12


def test_board_ids_with_a_crowded_timestamp(spark):
    import datetime as dt

    from tagwarden.operators.board import assign_board_ids

    # Made-up accepted posts for the test: a third arrive in the same microsecond.
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(i, base if i % 3 == 0 else base + dt.timedelta(seconds=i), f"u{i}", f"t{i}") for i in range(6000)]
    posts = spark.createDataFrame(rows, "post_id long, received_at timestamp, user_name string, text string")
    numbered = assign_board_ids(posts, 100)
    got = {r.Text: r.ID for r in numbered.collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {r[3]: 100 + k for k, r in enumerate(order, start=1)}
    crowded = numbered.where(F.col("Date") == F.lit(base)).select(F.spark_partition_id()).distinct().count()
    assert crowded > 1
