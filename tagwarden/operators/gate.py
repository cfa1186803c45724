"""The message gate: validate, score the whole text, decide, and store what is accepted.

Only ``Text`` is scored, exactly as it will be stored; ``UserName`` never is.
A valid post is rejected when its probability reaches the threshold or when
it has no score, so a failed score never lets a post through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scores import SERVICE_THRESHOLD
from . import detector as det

STATUS_ACCEPTED = 204
STATUS_REJECTED = 400
STATUS_INVALID = 422


def gate_status(reason: Column, probability: Column, threshold: float = SERVICE_THRESHOLD) -> Column:
    return (
        F.when(reason.isNotNull(), F.lit(STATUS_INVALID))
        .when(probability.isNull() | F.isnan(probability) | (probability >= threshold), F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_ACCEPTED))
    )


def decide(detector: det.Detector, validated: DataFrame, threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """Decisions for validated posts (``post_id, received_at, user_name, text, reject_reason``).

    Invalid posts are not scored: their text goes to the model as null.  The
    input columns other than ``reject_reason`` are carried through.
    """
    to_score = validated.withColumn("_score_text", F.when(F.col("reject_reason").isNull(), F.col("text")))
    scored = det.score_frame(detector, to_score, "_score_text")
    p = F.col("probability")
    carried = [c for c in validated.columns if c != "reject_reason"]
    return scored.select(
        *carried,
        F.col("reject_reason").alias("invalid_reason"),
        p.alias("probability"),
        F.when(F.col("reject_reason").isNull(), F.coalesce(p >= threshold, F.lit(True))).alias("is_xss"),
        gate_status(F.col("reject_reason"), p, threshold).alias("status"),
    )


DECISION_COLUMNS = ["post_id", "invalid_reason", "probability", "is_xss", "status"]
