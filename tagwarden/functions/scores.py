"""Verdicts and risk tiers from a probability column.

A NaN probability is treated as a missing score, so it never compares as
high or low risk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Threshold the scoring service and the gate use for verdicts.
SERVICE_THRESHOLD = 0.35
# Threshold of the short report form (preview predictions, per-class report).
REPORT_THRESHOLD = 0.5

# Five service tiers, highest first, each with its inclusive lower bound.
RISK_TIERS: list[tuple[str, float]] = [("CRITICAL", 0.8), ("HIGH", 0.6), ("MEDIUM", 0.4), ("LOW", 0.2)]
RISK_FLOOR = "SAFE"

# Three levels of the short report form, highest first, each with its strict lower bound.
COARSE_LEVELS: list[tuple[str, float]] = [("HIGH", 0.7), ("MEDIUM", 0.3)]
COARSE_FLOOR = "LOW"


def known_score(p: Column | str) -> Column:
    p = col_of(p)
    return F.when(~F.isnan(p), p)


def is_xss(p: Column | str, threshold: float = SERVICE_THRESHOLD) -> Column:
    """True when the probability reaches the threshold (inclusive); null without a score."""
    return known_score(p) >= F.lit(float(threshold))


def risk_level(p: Column | str) -> Column:
    p = known_score(p)
    expr = None
    for name, bound in RISK_TIERS:
        expr = (F.when if expr is None else expr.when)(p >= bound, F.lit(name))
    return expr.when(p.isNotNull(), F.lit(RISK_FLOOR))


def risk_level_coarse(p: Column | str) -> Column:
    p = known_score(p)
    expr = None
    for name, bound in COARSE_LEVELS:
        expr = (F.when if expr is None else expr.when)(p > bound, F.lit(name))
    return expr.when(p.isNotNull(), F.lit(COARSE_FLOOR))


def stand_in_probability(id_col: Column | str = "id", label_col: Column | str = "label") -> Column:
    """A fixed test score derived from id and label: ((id * 7) mod 71 + 29 * label) / 100.

    It gives ties and exact boundary values for checking the metrics; it is
    not a detector.  The id is reduced first so that large ids cannot overflow.
    """
    i = col_of(id_col)
    label = F.coalesce(col_of(label_col), F.lit(0))
    return (((i % 71) * 7) % 71 + 29 * label).cast("double") / F.lit(100.0)
