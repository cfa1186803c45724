import time

import pytest

from tagwarden.plans import features as plans

from .oracle import assert_same

JOBS = [
    (plans.lexical_features, plans.LEXICAL_FEATURES_SQL),
    (plans.detect_binary_features, plans.DETECT_BINARY_FEATURES_SQL),
    (plans.align_features, plans.ALIGN_FEATURES_SQL),
    (plans.feature_prevalence_by_label, plans.FEATURE_PREVALENCE_BY_LABEL_SQL),
    (plans.top_reasons, plans.TOP_REASONS_SQL),
    (plans.top_reasons_brief, plans.TOP_REASONS_BRIEF_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_jobs_match_sql(spark, data_root, scale, job, sql):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), sql, base)


def test_lexical_features_not_constant(spark, sf001):
    from pyspark.sql import functions as F

    from tagwarden.functions.lexical import LEXICAL_NAMES

    df = plans.lexical_features(spark, sf001)
    row = df.agg(*[F.countDistinct(n).alias(n) for n in LEXICAL_NAMES]).collect()[0]
    varying = [n for n in LEXICAL_NAMES if row[n] > 1]
    assert len(varying) >= 60


@pytest.mark.parametrize("job", [plans.obfuscation_features, plans.compact_features])
def test_other_feature_sets_run(spark, sf001, job):
    df = job(spark, sf001)
    assert df.count() == plans._samples(spark, sf001).count()


def test_hostile_inputs_finish_quickly(spark):
    from tagwarden.functions.compact import compact_columns
    from tagwarden.functions.lexical import lexical_columns
    from tagwarden.functions.obfuscation import obfuscation_columns

    # Made-up hostile strings for the test: one long word and a repeated near-keyword.
    df = spark.createDataFrame([("a" * 20000,), ("scrip" * 1000,), ("o" + "n" * 20000,), ("<" * 20000,)], "text string")
    start = time.time()
    df.select(*lexical_columns("text"), *obfuscation_columns("text"), *compact_columns("text")).collect()
    assert time.time() - start < 30


def test_keywords_are_found_in_any_case(spark):
    """Texts without a keyword skip its pattern; letters that patterns take for i, s and k are no reason to skip."""
    from pyspark.sql import functions as F

    from tagwarden.functions.lexical import LEXICAL_FEATURES, LEXICAL_NAMES, lexical_columns, spark_pattern

    keywords = "<ScRipt document. function f(x) = function(a) JavaScript: x.JS' ?q=1 https://a.b evAl(.cookie CLICK link class ="
    swaps = [("i", "İ"), ("i", "ı"), ("s", "ſ"), ("k", "K")]
    texts = [keywords, keywords.upper(), keywords.lower(), "", None, *[keywords.lower().replace(a, b) for a, b in swaps]]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert "Contains(" in df.select(*lexical_columns())._jdf.queryExecution().optimizedPlan().toString()
    patterns = {n: spark_pattern(n, kind, p) for n, kind, p in LEXICAL_FEATURES if kind.startswith("count")}
    plain = [F.regexp_count("text", F.lit(p)).alias(f"plain_{n}") for n, p in patterns.items()]
    rows = df.select("text", *lexical_columns(), *plain).collect()
    assert set(patterns) < set(LEXICAL_NAMES) and all(r[n] == r[f"plain_{n}"] for r in rows for n in patterns)
    assert all(r.html_tag_script == 1 for r in rows if r.text)
