import pytest
from pyspark.sql import functions as F

from tagwarden.operators import board as ops
from tagwarden.plans import board as plans

from .oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_board_jobs_match_sql(spark, data_root, scale, tmp_path):
    base = f"{data_root}/{scale}"
    assert_same(plans.validate_messages(spark, base), plans.VALIDATE_MESSAGES_SQL, base)
    assert_same(plans.list_messages(spark, base), plans.LIST_MESSAGES_SQL, base)
    assert_same(plans.rejection_reasons_daily(spark, base), plans.REJECTION_REASONS_DAILY_SQL, base)
    rows = plans.append_messages(spark, base, board_dir=str(tmp_path / "board"))
    assert_same(rows, plans.APPEND_MESSAGES_SQL, base)
    again = plans.append_messages(spark, base, board_dir=str(tmp_path / "board"))
    assert spark.read.parquet(str(tmp_path / "board")).count() == again.count()


def test_validation_reasons(spark):
    # Made-up post bodies for the test.
    bodies = {
        1: '{"UserName": "a", "Text": ""}',
        2: '{"UserName": null, "Text": "x"}',
        3: '{"UserName": 5, "Text": "x"}',
        4: '{"username": "a", "Text": "x"}',
        5: "[1]",
        6: '{"UserName": "a", "Text": "x"',
        7: "",
        8: None,
        9: '{"UserName": "' + "n" * 26 + '", "Text": "x"}',
        10: '{"UserName": "' + "n" * 25 + '", "Text": "' + "t" * 1000 + '"}',
        11: '{"UserName": "a", "Text": "' + "t" * 1001 + '"}',
        12: '{"UserName": " \\u00e9 ", "Text": "<b>", "extra": 1}',
    }
    df = spark.createDataFrame(
        [(k, b) for k, b in bodies.items()], "post_id long, body string"
    ).withColumn("received_at", F.current_timestamp())
    got = {r.post_id: (r.reject_reason, r.user_name) for r in ops.validate_posts(df).collect()}
    assert got[1] == (None, "a")
    assert got[2][0] == "not_a_string" and got[3][0] == "not_a_string"
    assert got[4][0] == "missing_field"
    assert {got[k][0] for k in (5, 6, 7, 8)} == {"malformed_body"}
    assert got[9][0] == "name_too_long" and got[10][0] is None and got[11][0] == "text_too_long"
    assert got[12] == (None, " é ")


def test_ids_start_at_one_on_an_empty_board(spark):
    import datetime as dt

    from tagwarden.plans.board import board_max_id

    empty = spark.createDataFrame([], "ID long, UserName string, Date timestamp, Text string")
    assert board_max_id(empty) == 0
    t = dt.datetime(2026, 3, 1, 8, 0, 0, 999999)
    # Made-up accepted posts for the test: two share a timestamp, so post_id orders them.
    posts = spark.createDataFrame(
        [(5, t, "a", "x"), (2, t, "b", "y"), (9, t - dt.timedelta(hours=1), "c", "z")],
        "post_id long, received_at timestamp, user_name string, text string",
    )
    rows = sorted((r.ID, r.UserName, r.Date) for r in ops.assign_board_ids(posts, board_max_id(empty)).collect())
    assert rows == [(1, "c", t.replace(microsecond=0) - dt.timedelta(hours=1)), (2, "b", t.replace(microsecond=0)),
                    (3, "a", t.replace(microsecond=0))]


def test_a_body_is_one_json_value_and_nothing_else(spark):
    from tagwarden.operators.traffic import logged_body

    bodies = ['{"UserName":"a","Text":"b"}', '{"UserName":"a","Text":"b"} trailing <script>', '{"UserName":"a","Text":"b"},1', "5 " + "x" * 700, " [1] "]
    df = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "post_id long, body string").withColumn("received_at", F.current_timestamp())
    assert [r.reject_reason for r in ops.validate_posts(df).orderBy("post_id").collect()] == [None] + ["malformed_body"] * 4
    logged = df.orderBy("post_id").select(F.length(logged_body(F.lit("POST"), F.col("body"))).alias("n")).collect()
    assert [r.n for r in logged] == [27, 45, 29, 500, 5]


def test_crowded_moments_are_numbered_exactly_over_several_tasks(spark):
    moments = spark.range(4000).selectExpr("(id * 7919) % 4000 post_id", "timestamp_seconds(1000000 + ((id * 7919) % 4000) % 20) received_at", "'u' user_name", "'t' text")
    rows = ops.assign_board_ids(moments, 10)
    assert rows.rdd.getNumPartitions() > 1
    ids = {r.post_id: r.ID for r in rows.collect()}
    assert [ids[k] for k in sorted(ids, key=lambda k: (k % 20, k))] == list(range(11, 4011))


def test_later_runs_add_to_the_board(spark, sf0001, tmp_path):
    from tagwarden.plans.board import add_to_board, validate_messages

    valid = validate_messages(spark, sf0001).where("reject_reason is null").cache()
    board, half = str(tmp_path / "board"), F.col("post_id") % 2 == 0
    first = {r.post_id: r.ID for r in add_to_board(spark, sf0001, valid.where(half), board).collect()}
    for _ in range(2):  # the repeated run adds nothing
        added = {r.post_id: r.ID for r in add_to_board(spark, sf0001, valid, board).collect()}
        assert len(added) == len(set(added.values())) == valid.count() and first.items() <= added.items()
