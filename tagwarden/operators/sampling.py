"""Stratified hold-out and folds that are repeatable for a seed.

Identical rows are first collapsed into one row with a count (partial
aggregation happens before the shuffle, so a row repeated a million times
costs one row downstream).  Distinct rows are ordered within their label by
an md5 key of the seed and the row, and each takes a run of positions as long
as its count.  Positions are computed inside hash-prefix buckets with
broadcast offsets, never in one task per label.  The collapsed rows are
written once to the checkpoint folder, which also cuts their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import checkpointed
from .ranking import expand_counts, hash_bucket, seeded_key, weighted_positions

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
DEFAULT_FOLDS = 5


def collapse_repeats(df: DataFrame, cols: list[str], count_col: str = "rows") -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def _positions(distinct: DataFrame, seed: int, label_col: str, count_col: str) -> DataFrame:
    """Positions of distinct rows within their label.

    The keyed distinct rows are checkpointed to the shared folder once: the
    bucket sizes, the in-bucket ranks and the expansion that follows all read
    them, instead of scanning and collapsing the source again for each.
    """
    # The key covers the text too, so many different texts under one id still
    # spread over many buckets.
    text_key = F.md5(F.col("text"))
    keyed = checkpointed(distinct.withColumn("_text_key", text_key).withColumn("_key", seeded_key(seed, "id", "_text_key")))
    order = [F.col("_key"), F.col("id"), F.col("_text_key"), F.col("text")]
    return weighted_positions(keyed, [label_col], hash_bucket(F.col("_key")), order, count_col).drop(
        "_key", "_text_key"
    )


def split_counts(
    samples: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE, label_col: str = "label"
) -> DataFrame:
    """Distinct ``id, text, label`` rows with ``is_validation`` and ``rows`` (copies on that side).

    Per label with n rows exactly round(test_share * n) rows, halves up, are held out.
    """
    cols = ["id", "text", label_col]
    pos = _positions(collapse_repeats(samples, cols), seed, label_col, "rows")
    held = F.floor(F.lit(float(test_share)) * F.col("group_rows") + F.lit(0.5))
    val = F.greatest(F.lit(0), F.least(F.col("rows"), held - F.col("start")))
    sides = pos.select(
        *cols,
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_validation"), val.alias("n")),
                F.struct(F.lit(False).alias("is_validation"), (F.col("rows") - val).alias("n")),
            )
        ).alias("side"),
    )
    return sides.select(*cols, F.col("side.is_validation").alias("is_validation"), F.col("side.n").alias("rows")).where(
        F.col("rows") > 0
    )


def fold_counts(
    samples: DataFrame, seed: int = DEFAULT_SEED, folds: int = DEFAULT_FOLDS, label_col: str = "label"
) -> DataFrame:
    """Distinct rows with ``fold`` and ``rows``; position p within the label goes to fold p mod k."""
    cols = ["id", "text", label_col]
    pos = _positions(collapse_repeats(samples, cols), seed, label_col, "rows")
    f = F.col("fold")
    first = F.pmod(f - F.col("start"), F.lit(folds))
    n = F.when(first < F.col("rows"), F.floor((F.col("rows") - 1 - first) / folds) + 1).otherwise(0)
    return (
        pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
        .select(*cols, f.cast("int").alias("fold"), n.cast("long").alias("rows"))
        .where(F.col("rows") > 0)
    )


def stratified_split(
    samples: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE
) -> DataFrame:
    """One row per input row: ``id, text, label, is_validation``."""
    return expand_counts(split_counts(samples, seed, test_share), "rows").select(
        "id", "text", "label", "is_validation"
    )


def stratified_folds(samples: DataFrame, seed: int = DEFAULT_SEED, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """One row per input row: ``id, text, label, fold``."""
    return expand_counts(fold_counts(samples, seed, folds), "rows").select("id", "text", "label", "fold")
