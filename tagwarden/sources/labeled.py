"""Labelled training samples: the export table or a headed CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_binary_label


def labeled_samples(training_texts: DataFrame) -> DataFrame:
    """``id, text, label`` for every row with a text; label is 0, 1 or null.

    Repeated rows stay; the empty text is kept.
    """
    return training_texts.where(F.col("text").isNotNull()).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("text"),
        parse_binary_label("label").alias("label"),
    )


def labelled_only(samples: DataFrame) -> DataFrame:
    """Samples whose label parsed to 0 or 1."""
    return samples.where(F.col("label").isNotNull())


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed UTF-8 CSV export with ``id``, ``text`` and ``label`` columns.

    Quoted fields may hold doubled quotes and newlines, so the file is read
    whole-record (``multiLine``); prefer Parquet for very large exports, since
    such files cannot be split.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("id string, text string, label string")
        .csv(path)
    )
    return labeled_samples(raw.select(F.col("id").try_cast("bigint").alias("id"), "text", "label"))
