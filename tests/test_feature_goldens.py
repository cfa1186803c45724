"""Hand-derived feature values for short strings, and edge cases of the text rules."""

import pytest
from pyspark.sql import functions as F

from tagwarden.functions.compact import compact_columns
from tagwarden.functions.lexical import lexical_columns
from tagwarden.functions.obfuscation import obfuscation_columns
from tagwarden.functions.text import preview

# Text, then html_length, js_function_calls, url_keywords_evil and js_max_length.
SMOKE = [
    ("", 0, 0, 0, 0),
    ("plain words only", 16, 0, 0, 0),
    ("<b title='wide'>q</b>", 21, 0, 0, 4),
    ("f(1); g(2)", 10, 2, 0, 0),
    ("say 'ab' or 'abcdef'", 20, 0, 0, 6),
]


def lex(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return df.select("text", *lexical_columns("text")).collect()


def test_smoke_strings(spark):
    rows = lex(spark, [s[0] for s in SMOKE])
    for row, (_, length, calls, evil, longest) in zip(rows, SMOKE):
        assert (row.html_length, row.js_function_calls, row.url_keywords_evil, row.js_max_length) == (
            length, calls, evil, longest,
        ), row.text


def test_edge_cases(spark):
    zero_width, emoji, cyrillic_call, stray, upper_url, mixed = lex(
        spark, ["onload​=1", "\U0001f600", "функция(1)", "100% <b>%zz", "HTTP://a.b", "<ScRiPt>"]
    )
    assert (zero_width.html_event_onload, zero_width.url_event_onload) == (0, 1)
    assert emoji.html_length == 1
    assert cyrillic_call.js_function_calls == 1
    assert stray.html_length == 11
    assert upper_url.url_number_domain == 0
    assert mixed.html_tag_script == 1 and mixed.url_tag_script == 1


def test_query_keywords_and_entropy(spark):
    df = spark.createDataFrame([("/?user=admin&user=x&id=",), ("aabb",), ("",)], "text string")
    rows = df.select(*compact_columns("text"), *obfuscation_columns("text")).collect()
    assert rows[0].url_number_keywords_param == 2
    assert rows[1].entropy == 1.0 and rows[2].entropy == 0.0


@pytest.mark.parametrize("n,want", [(100, 100), (101, 103)])
def test_preview_width(spark, n, want):
    df = spark.createDataFrame([("x" * n,)], "t string")
    got = df.select(preview("t").alias("p")).collect()[0].p
    assert len(got) == want and (got.endswith("...") == (n > 100))


def test_ragged_line_rules(spark):
    from tagwarden.sources.ragged import repair_ragged_lines

    # Made-up broken export lines for the test.
    rows = [(1, "f.csv", 1, "id,text,label"), (2, "f.csv", 2, "7,f(a,b),1"), (3, "f.csv", 3, "no comma"),
            (4, "f.csv", 4, "8, \"'quoted'\" ,0\r"), (5, "f.csv", 5, "x,y,z")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    ok, bad = repair_ragged_lines(df)
    got = {r.line_id: (r.id, r.text, r.label) for r in ok.collect()}
    assert got == {2: (7, "f(a,b)", 1), 4: (8, "quoted", 0), 5: (None, "y", None)}
    assert [r.line_id for r in bad.collect()] == [3]


def test_null_text_gives_null_features(spark):
    df = spark.createDataFrame([(None,)], "text string")
    row = df.select(*lexical_columns("text"), *obfuscation_columns("text"), *compact_columns("text")).collect()[0]
    assert all(v is None for v in row)
    assert df.select(F.lit(1)).count() == 1


def test_inner_white_space_is_stripped_in_linear_time(spark):
    import time

    from tagwarden.functions.text import strip_space

    values = [" " * 3 + "a" + " " * 200_000 + "b \t ", "  ", "", " x ", "﻿ y"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    start = time.time()
    got = [r[0] for r in df.select(strip_space("t")).collect()]
    assert got == [v.strip() for v in values] and time.time() - start < 5


def test_query_names_differ_by_case(spark):
    df = spark.createDataFrame([("/?User=a1&user=b1&USER=c1",)], "text string")
    assert df.select(*compact_columns("text")).first().url_number_keywords_param == 3
