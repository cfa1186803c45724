"""The fitted detector spelled out as DuckDB SQL scores every text as Spark does."""

import math

from pyspark.ml.classification import NaiveBayesModel

from tagwarden.functions.lexical import LEXICAL_NAMES, duckdb_lexical_sql
from tagwarden.operators import detector as det
from tagwarden.plans import detector as plans
from tagwarden.plans.samples import SQL_LABELED_SAMPLES

from .oracle import duck_rows


def tree_sql(trees: det.TreeTables, t: int, slot_sql) -> str:
    feat, thr, left, right, value = (trees.feature[t], trees.threshold[t], trees.left[t], trees.right[t], trees.value[t])

    def node(i: int) -> str:
        if left[i] < 0:
            return repr(float(value[i]))
        return f"CASE WHEN {slot_sql(int(feat[i]))} <= {float(thr[i])!r} THEN {node(int(left[i]))} ELSE {node(int(right[i]))} END"

    return node(0)


def frozen_sql(detector: det.Detector, terms: str) -> str:
    """``terms`` is a Parquet folder with the log-odds of the terms that the text model knows."""
    judge = next(stage for stage in detector.model.stages if isinstance(stage, NaiveBayesModel))
    prior, least = float(judge.pi[1] - judge.pi[0]), det.DetectorSettings().attack_odds

    def slot(i: int) -> str:
        if i < len(LEXICAL_NAMES):
            return LEXICAL_NAMES[i]
        total, sign = [("every", ""), ("every", "-"), ("typical", ""), ("typical", "-")][i - len(LEXICAL_NAMES)]
        return f"1 / (1 + exp({sign}{total}))"

    margin = " + ".join(
        f"{w!r} * ({tree_sql(detector.trees, t, slot)})" for t, w in enumerate(detector.trees.weights)
    )
    return f"""
    WITH s AS (SELECT row_number() OVER () AS r, id, text, {duckdb_lexical_sql('text')},
                      regexp_extract_all(lower(text), '{det.TOKEN_PATTERN}') AS toks
               FROM ({SQL_LABELED_SAMPLES})),
    held AS (SELECT DISTINCT r, unnest(toks || list_transform(toks[2:], lambda t, k: toks[k] || ' ' || t)) AS term FROM s),
    odds AS (SELECT r, sum(log_odds) AS every, sum(log_odds) FILTER (log_odds >= {least}) AS typical
             FROM held JOIN read_parquet('{terms}/*.parquet') USING (term) GROUP BY r),
    x AS (SELECT s.*, coalesce(every, 0) + {prior!r} AS every, coalesce(typical, 0) AS typical FROM s LEFT JOIN odds USING (r))
    SELECT id, text, 1 / (1 + exp(-2 * ({margin}))) AS probability FROM x
    """


def test_frozen_model_scores_match(spark, sf001):
    detector = plans.ensure_detector(spark, sf001)
    src = plans._labelled(spark, sf001).select("id", "text")
    got = sorted((r.id, r.text, r.probability) for r in det.score_frame(detector, src).select("id", "text", "probability").collect())
    _, want_rows = duck_rows(frozen_sql(detector, f"{detector.path}/terms".removeprefix("file:")), sf001)
    labelled_ids = {(r.id, r.text) for r in src.collect()}
    want = sorted((i, t, p) for i, t, p in want_rows if (i, t) in labelled_ids)
    assert len(got) == len(want) > 0
    for (gi, gt, gp), (wi, wt, wp) in zip(got, want):
        assert (gi, gt) == (wi, wt)
        assert math.isclose(gp, wp, rel_tol=1e-9, abs_tol=1e-12), (gi, gp, wp)
