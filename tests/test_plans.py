"""Plan guards: feature projections stay native and narrow; filters and pruning reach the scan."""

from tagwarden.functions.compact import compact_columns
from tagwarden.functions.lexical import LEXICAL_NAMES, lexical_columns
from tagwarden.functions.obfuscation import obfuscation_columns
from tagwarden.operators.features import align_wide
from tagwarden.plans import board, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_projections_are_native(spark, sf001):
    src = spark.read.parquet(f"{sf001}/training_texts.parquet")
    for cols in (lexical_columns("text"), obfuscation_columns("text"), compact_columns("text")):
        plan = _plan(src.select("id", *cols))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(features.lexical_features(spark, sf001))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<id:bigint,text:string,label:string>" in plan
    plan = _plan(board.validate_messages(spark, sf001))
    assert "ReadSchema: struct<post_id:bigint,received_at:timestamp,body:string>" in plan


def test_align_wide_fills_and_orders(spark):
    df = spark.createDataFrame([(1, 3, 4, 9)], "id long, html_tag_div int, url_length int, extra int")
    names = ["url_length", "js_file", "html_tag_div"]
    row = align_wide(df, names, ["id"]).collect()[0]
    assert row.asDict() == {"id": 1, "url_length": 4, "js_file": 0, "html_tag_div": 3}
    assert set(LEXICAL_NAMES) >= set(names)
