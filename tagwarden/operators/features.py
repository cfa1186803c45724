"""Feature tables and what is derived from them: binary columns, schema alignment,
prevalence by label and reasons.

The feature set is computed in a single projection of native expressions; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexical import LEXICAL_NAMES, lexical_columns

# A model schema is a small fixed table; more rows than this is not a schema.
MAX_SCHEMA_ROWS = 10_000


def lexical_table(samples: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else [c for c in samples.columns if c != "text"]
    return samples.select(*[F.col(c) for c in keep], *lexical_columns("text"))


def detect_binary_features(features: DataFrame, names: list[str] = LEXICAL_NAMES) -> DataFrame:
    """``feature, is_binary``: true when every value is 0 or 1 (constant columns included)."""
    checks = [
        F.coalesce(F.bool_and(F.col(n).isNotNull() & F.col(n).isin(0, 1)), F.lit(True)).alias(n) for n in names
    ]
    one_row = features.agg(*checks)
    return one_row.unpivot([], names, "feature", "is_binary")


def feature_prevalence(features: DataFrame, names: list[str] = LEXICAL_NAMES, label_col: str = "label") -> DataFrame:
    """Per label and feature: rows, rows where the feature fires, and its mean value."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for n in names:
        aggs += [F.count_if(F.col(n) > 0).alias(f"{n}__nz"), F.avg(F.col(n).cast("double")).alias(f"{n}__mean")]
    per_label = features.groupBy(label_col).agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("feature"),
                    F.col(f"{n}__nz").cast("long").alias("nonzero_rows"),
                    F.col(f"{n}__mean").alias("mean_value"),
                )
                for n in names
            ]
        )
    )
    return per_label.select(F.col(label_col).alias("label"), "_rows", stacked).select(
        "label", "feature", F.col("_rows").alias("rows"), "nonzero_rows", "mean_value"
    )


def schema_rows(model_schema: DataFrame, version: str) -> list[tuple[int, str, bool]]:
    """The (position, feature_name, is_categorical) rows of one model version, bounded in size."""
    rows = (
        model_schema.where(F.col("model_version") == version)
        .select("position", "feature_name", "is_categorical")
        .dropDuplicates(["position"])
        .limit(MAX_SCHEMA_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_SCHEMA_ROWS:
        raise ValueError(f"model schema {version} has more than {MAX_SCHEMA_ROWS} rows")
    return sorted((int(r.position), r.feature_name, bool(r.is_categorical)) for r in rows)


def align_long(features: DataFrame, schema: list[tuple[int, str, bool]], id_col: str = "id") -> DataFrame:
    """One row per text and schema feature (``text`` excluded): lexical value or 0 if unknown."""
    known = set(LEXICAL_NAMES)
    entries = [
        F.struct(
            F.lit(pos).cast("int").alias("position"),
            F.lit(name).alias("feature_name"),
            F.lit(is_cat).alias("is_categorical"),
            (F.col(name) if name in known else F.lit(0)).cast("int").alias("value"),
        )
        for pos, name, is_cat in schema
        if name != "text"
    ]
    if not entries:
        return features.select(id_col).where(F.lit(False)).select(
            id_col,
            F.lit(None).cast("int").alias("position"),
            F.lit(None).cast("string").alias("feature_name"),
            F.lit(None).cast("boolean").alias("is_categorical"),
            F.lit(None).cast("int").alias("value"),
        )
    return features.select(id_col, F.inline(F.array(*entries)))


def align_wide(features: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Columns in the model's order; missing features are 0 and extras are dropped."""
    present = set(features.columns)
    return features.select(
        *[F.col(c) for c in keep], *[(F.col(n) if n in present else F.lit(0)).cast("int").alias(n) for n in names]
    )


def ranked_reasons(
    contributions: list[tuple[str, Column, Column]], limit: int, sep: str
) -> Column:
    """Features with a positive contribution, largest first, ties by name, as ``name{sep}value``.

    ``contributions`` holds (name, contribution, value) per feature.
    """
    items = F.array(
        *[F.struct((-c.cast("double")).alias("neg"), F.lit(n).alias("name"), v.alias("value")) for n, c, v in contributions]
    )
    positive = F.filter(items, lambda s: s["neg"] < 0)
    top = F.slice(F.sort_array(positive), 1, limit)
    return F.transform(top, lambda s: F.concat(s["name"], F.lit(sep), s["value"].cast("string")))
