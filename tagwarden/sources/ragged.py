"""Repair of ``id,text,label`` CSV lines whose text holds unquoted commas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import parse_int, parse_long, strip_space

# Three fields: before the first comma, everything between, after the last comma.
RAGGED_RECORD = r"(?s)^([^,]*),(.*),([^,]*)$"


def unquote_once(c: Column, quote: str) -> Column:
    """Remove one enclosing pair of ``quote`` when the text has length >= 2."""
    wrapped = (F.length(c) >= 2) & c.startswith(quote) & c.endswith(quote)
    return F.when(wrapped, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def clean_text_field(c: Column) -> Column:
    """Strip Unicode white space, then one pair of ``"``, then one pair of ``'``."""
    return unquote_once(unquote_once(strip_space(c), '"'), "'")


def repair_ragged_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ragged lines into (accepted, rejected) frames.

    Header lines (``line_no`` 1) are skipped and one trailing ``\\r`` removed.
    A line with at least two commas is accepted; others are rejected with
    their raw line.
    """
    body = lines.where(F.col("line_no") != 1).select(
        "line_id", "file_name", "line", F.regexp_replace("line", r"\r$", "").alias("record")
    )
    ok = F.col("record").rlike(RAGGED_RECORD)
    accepted = body.where(ok).select(
        "line_id",
        "file_name",
        parse_long(F.regexp_extract("record", RAGGED_RECORD, 1)).alias("id"),
        clean_text_field(F.regexp_extract("record", RAGGED_RECORD, 2)).alias("text"),
        parse_int(F.regexp_extract("record", RAGGED_RECORD, 3)).alias("label"),
    )
    rejected = body.where(~ok).select("line_id", "file_name", "line")
    return accepted, rejected


def write_semicolon_texts(accepted: DataFrame, path: str) -> None:
    """Write ``id;text;label`` with a header, quoting every field, overwriting."""
    (
        accepted.select("id", "text", "label")
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
