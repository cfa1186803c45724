"""The comment board: validation of posted bodies, ID assignment and the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_whole_json
from ..tables import checkpointed

# Column limits of the board table.
NAME_LIMIT = 25
TEXT_LIMIT = 1000

# Validation reasons, in the order they are tested.
MALFORMED_BODY = "malformed_body"
MISSING_FIELD = "missing_field"
NOT_A_STRING = "not_a_string"
NAME_TOO_LONG = "name_too_long"
TEXT_TOO_LONG = "text_too_long"


def _string_field(v: Column, key: str) -> tuple[Column, Column]:
    """(value as variant, the decoded string or null when it is not a JSON string)."""
    raw = F.try_variant_get(v, f"$.{key}", "variant")
    is_string = F.coalesce(F.schema_of_variant(raw) == "STRING", F.lit(False))
    return raw, F.when(is_string, F.try_variant_get(v, f"$.{key}", "string"))


def body_verdict(body: Column) -> tuple[Column, Column, Column]:
    """(user_name, text, reject_reason) of a JSON body meant as ``{"UserName", "Text"}``.

    Keys match exactly; extra keys are ignored; empty strings are valid.
    """
    v = parse_whole_json(body)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    name_raw, name = _string_field(v, "UserName")
    text_raw, text = _string_field(v, "Text")
    reason = (
        F.when(~is_object, F.lit(MALFORMED_BODY))
        .when(name_raw.isNull() | text_raw.isNull(), F.lit(MISSING_FIELD))
        .when(name.isNull() | text.isNull(), F.lit(NOT_A_STRING))
        .when(F.length(name) > NAME_LIMIT, F.lit(NAME_TOO_LONG))
        .when(F.length(text) > TEXT_LIMIT, F.lit(TEXT_TOO_LONG))
    )
    return name, text, reason


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id; redelivered copies are identical."""
    return posts.dropDuplicates(["post_id"])


def validate_posts(posts: DataFrame, dedupe: bool = True) -> DataFrame:
    """``post_id, received_at, user_name, text, reject_reason`` for every post."""
    src = distinct_posts(posts) if dedupe else posts
    name, text, reason = body_verdict(F.col("body"))
    return src.select(
        "post_id", "received_at", name.alias("user_name"), text.alias("text"), reason.alias("reject_reason")
    )


def assign_board_ids(accepted: DataFrame, start_after: int) -> DataFrame:
    """Board rows (with their post_id) for accepted posts: IDs ``start_after + 1 ..`` in (received_at, post_id) order.

    Posts are dealt out by ranges of that order, so any number of posts may share a moment.  The
    row counts of the partitions, one number each, give every partition its first ID.
    """
    order = ["received_at", "post_id"]
    ranged = checkpointed(accepted.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ranged.withColumn("_place", F.monotonically_increasing_id())
    part = F.shiftright("_place", 33)
    counts = {r.part: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    offsets = [sum(n for p, n in counts.items() if p < k) for k in range(max(counts, default=-1) + 1)]
    first = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), part.cast("int"))
    return placed.select(
        "post_id",
        (F.lit(start_after + 1).cast("bigint") + first + F.col("_place").bitwiseAND((1 << 33) - 1)).alias("ID"),
        F.col("user_name").alias("UserName"),
        F.date_trunc("second", "received_at").alias("Date"),
        F.col("text").alias("Text"),
    )


def feed(board: DataFrame) -> DataFrame:
    """The feed as the board shows it: every message's name, text and date."""
    return board.select("UserName", "Text", "Date")
