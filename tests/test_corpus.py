import datetime as dt

from pyspark.sql import functions as F

from tagwarden.operators import corpus as ops
from tagwarden.plans import corpus as plans

from .oracle import assert_same

TS = dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


def test_payload_lines_match_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        base = f"{data_root}/{scale}"
        assert_same(plans.read_payload_lines(spark, base), plans.READ_PAYLOAD_LINES_SQL, base)


def test_repair_matches_sql(spark, data_root, tmp_path):
    for scale in ("sf0.01", "odd"):
        base = f"{data_root}/{scale}"
        got = plans.repair_training_csv(spark, base, out_dir=str(tmp_path / scale))
        assert_same(got, plans.REPAIR_TRAINING_CSV_SQL, base)


def test_payload_rules_on_edge_lines(spark):
    rows = [
        (1, "a.txt", "#x"),
        (2, "a.txt", " #x"),
        (3, "a.txt", "   "),
        (4, "a.txt", "<b>\t"),
        (5, "a.txt", "﻿x"),
        (6, "urls.txt", "  #http://a"),
        (7, "urls.txt", " http://b\r"),
        (8, "a.txt", "<b>\t"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    from tagwarden.sources.payloads import payload_lines

    got = {r.line_id: r.value for r in payload_lines(df).collect()}
    assert got == {2: "#x", 4: "<b>", 5: "﻿x", 7: "http://b", 8: "<b>"}


def test_generated_mean_length(spark):
    benign = ops.generate_benign(spark, 6613, F.lit(TS))
    row = benign.agg(F.avg("length").alias("m"), F.countDistinct("text").alias("d"), F.sum("length").alias("s")).collect()[0]
    assert row.m == 27.27899591713292
    assert row.d == 672 and row.s == 180396


def test_corpus_balanced_and_stats(spark, sf001):
    corpus = plans.training_corpus(spark, sf001, TS)
    n = plans.read_payload_lines(spark, sf001).count()
    assert corpus.count() == 2 * n
    stats = plans.corpus_stats(spark, sf001, TS).collect()[0]
    assert stats.total_samples == 2 * n and stats.xss_samples == n and stats.balance_ratio == 0.5
    assert stats.sources == ["generated", "payloadbox"]
    assert stats.created_at == TS


def test_empty_corpus_stats(spark):
    empty = spark.createDataFrame([], "line_id long, file_name string, value string")
    corpus = ops.build_corpus(spark, empty, F.lit(TS))
    s = ops.corpus_stats(corpus, F.lit(TS)).collect()[0]
    assert (s.total_samples, s.xss_samples, s.balance_ratio, s.avg_xss_length, s.sources) == (0, 0, None, None, [])


def test_hostile_text_round_trip(spark, tmp_path):
    # Made-up hostile strings for the test: quotes, separators, CR, LF, padding, empty.
    texts = ['a,"b"', ' lead', 'trail ', 'x\r\ny', '\n', '', '""', "<svg onload=alert(1)>", "﻿#", "\\\"", "tab\t"]
    df = spark.createDataFrame([(t, 1, "payloadbox", len(t), TS) for t in texts], ops.CORPUS_SCHEMA)
    ops.write_csv(df, str(tmp_path / "c"))
    back = ops.read_csv(spark, str(tmp_path / "c"), ops.CORPUS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_build_writes_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "corpus")
    corpus = plans.build_training_corpus(spark, sf0001, TS, out_dir=out)
    back = ops.read_csv(spark, f"{out}/corpus_csv", ops.CORPUS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, corpus.collect()))
    stats = spark.read.json(f"{out}/stats_json").collect()[0]
    assert stats.total_samples == corpus.count()
    xss = ops.read_csv(spark, f"{out}/xss_csv", "text string, source string")
    assert xss.count() == corpus.where("label = 1").count()


def test_unlabelled_corpus_is_the_labelled_one_without_labels(spark, sf0001, tmp_path):
    labelled = plans.training_corpus(spark, sf0001, TS).drop("label")
    unlabelled = plans.build_unlabelled_corpus(spark, sf0001, TS, out_dir=str(tmp_path / "u"))
    assert unlabelled.columns == ["text", "source", "length", "timestamp"]
    assert sorted(map(tuple, unlabelled.collect())) == sorted(map(tuple, labelled.collect()))
    stats = spark.read.json(str(tmp_path / "u" / "stats_json")).collect()[0].asDict()
    assert set(stats) == {"total_samples", "created_at", "sources"} and stats["total_samples"] == unlabelled.count()
