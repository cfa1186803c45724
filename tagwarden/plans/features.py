"""Feature jobs over the labelled training export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.compact import compact_columns
from ..functions.lexical import LEXICAL_NAMES, duckdb_lexical_sql
from ..functions.obfuscation import obfuscation_columns
from ..functions.scores import stand_in_probability
from ..operators import features as ops
from ..sources.labeled import labeled_samples, labelled_only
from ..tables import read_table
from .samples import SQL_LABELED_SAMPLES


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeled_samples(read_table(spark, base_dir, "training_texts", spread=True))


def lexical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, label`` and the 80 lexical features of every row with a text."""
    return ops.lexical_table(_samples(spark, base_dir), ["id", "label"])


def obfuscation_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _samples(spark, base_dir).select("id", *obfuscation_columns("text"))


def compact_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _samples(spark, base_dir).select("id", *compact_columns("text"))


def detect_binary_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.detect_binary_features(lexical_features(spark, base_dir))


def align_features(spark: SparkSession, base_dir: str, model_version: str = "v2") -> DataFrame:
    schema = ops.schema_rows(read_table(spark, base_dir, "model_schema"), model_version)
    return ops.align_long(lexical_features(spark, base_dir), schema)


def feature_prevalence_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = lexical_features(spark, base_dir).where(F.col("label").isNotNull())
    return ops.feature_prevalence(labelled)


def stand_in_contributions(features: DataFrame, schema: list[tuple[int, str, bool]]) -> list[tuple]:
    """(name, contribution, value) with contribution value * ((k mod 7) - 3) for schema position k."""
    known = set(LEXICAL_NAMES)
    return [(name, F.col(name) * ((pos % 7) - 3), F.col(name)) for pos, name, _ in schema if name in known]


def top_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = ops.schema_rows(read_table(spark, base_dir, "model_schema"), "v1")
    feats = lexical_features(spark, base_dir)
    reasons = ops.ranked_reasons(stand_in_contributions(feats, schema), 5, "=")
    return feats.select("id", reasons.alias("reasons"))


def top_reasons_brief(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = ops.schema_rows(read_table(spark, base_dir, "model_schema"), "v1")
    feats = labelled_only(ops.lexical_table(_samples(spark, base_dir), ["id", "label"]))
    p = stand_in_probability()
    reasons = ops.ranked_reasons(stand_in_contributions(feats, schema), 3, ": ")
    return feats.select("id", p.alias("probability"), F.when(p > 0.5, reasons).alias("triggered_features"))


# Reference SQL (DuckDB dialect).
SQL_LEXICAL = f"SELECT id, label, {duckdb_lexical_sql('text')} FROM ({SQL_LABELED_SAMPLES})"
LEXICAL_FEATURES_SQL = SQL_LEXICAL
DETECT_BINARY_FEATURES_SQL = (
    "SELECT feature, is_binary FROM (SELECT "
    + ", ".join(f"coalesce(bool_and({n} IN (0, 1)), true) AS {n}" for n in LEXICAL_NAMES)
    + f" FROM ({SQL_LEXICAL})) UNPIVOT (is_binary FOR feature IN ({', '.join(LEXICAL_NAMES)}))"
)
SQL_LEXICAL_LONG = (
    f"SELECT id, label, feature, value FROM ({SQL_LEXICAL}) "
    f"UNPIVOT (value FOR feature IN ({', '.join(LEXICAL_NAMES)}))"
)
ALIGN_FEATURES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (position) position, feature_name, is_categorical
           FROM model_schema WHERE model_version = 'v2' AND feature_name <> 'text'),
l AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({SQL_LEXICAL})),
lx AS (SELECT rid, feature, value FROM l UNPIVOT (value FOR feature IN ({', '.join(LEXICAL_NAMES)})))
SELECT l.id, s.position, s.feature_name, s.is_categorical, CAST(coalesce(lx.value, 0) AS INTEGER) AS value
FROM l CROSS JOIN s LEFT JOIN lx ON lx.rid = l.rid AND lx.feature = s.feature_name
"""
FEATURE_PREVALENCE_BY_LABEL_SQL = f"""
SELECT label, feature, count(*) AS rows, count(*) FILTER (WHERE value > 0) AS nonzero_rows, avg(value) AS mean_value
FROM ({SQL_LEXICAL_LONG}) WHERE label IS NOT NULL GROUP BY label, feature
"""
SQL_STAND_IN_CONTRIB = f"""
WITH s AS (SELECT DISTINCT ON (position) position, feature_name FROM model_schema WHERE model_version = 'v1'),
l AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({SQL_LEXICAL})),
lx AS (SELECT rid, id, label, feature, value FROM l UNPIVOT (value FOR feature IN ({', '.join(LEXICAL_NAMES)}))),
c AS (SELECT lx.*, value * ((s.position % 7) - 3) AS contribution FROM lx JOIN s ON s.feature_name = lx.feature)
"""
TOP_REASONS_SQL = f"""
{SQL_STAND_IN_CONTRIB},
r AS (SELECT rid, list(feature || '=' || CAST(value AS VARCHAR) ORDER BY contribution DESC, feature)
                   FILTER (WHERE contribution > 0) AS reasons FROM c GROUP BY rid)
SELECT l.id, coalesce(r.reasons[1:5], []) AS reasons FROM l LEFT JOIN r ON r.rid = l.rid
"""
TOP_REASONS_BRIEF_SQL = f"""
{SQL_STAND_IN_CONTRIB},
r AS (SELECT rid, list(feature || ': ' || CAST(value AS VARCHAR) ORDER BY contribution DESC, feature)
                   FILTER (WHERE contribution > 0) AS reasons FROM c GROUP BY rid)
SELECT l.id, CAST((l.id % 71) * 7 % 71 + 29 * l.label AS DOUBLE) / 100 AS probability,
       CASE WHEN CAST((l.id % 71) * 7 % 71 + 29 * l.label AS DOUBLE) / 100 > 0.5
            THEN coalesce(r.reasons[1:3], []) END AS triggered_features
FROM l LEFT JOIN r ON r.rid = l.rid WHERE l.label IS NOT NULL
"""
