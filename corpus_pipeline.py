"""Clean a document corpus and turn it into tokens: python corpus_pipeline.py <folder of tables>.

Each stage takes what the one before it kept.  Documents that are toxic, near copies or hold
benchmark passages go; secrets are masked in the texts that stay; the last stage adds token ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.llm import contamination, secrets, sentencepiece_codec, simhash, toxicity
from tagwarden.llm.queries import training_labels
from tagwarden.llm.store import saved
from tagwarden.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, fitted on the labelled ones among them, does not call toxic."""
    model = toxicity.train(toxicity.labelled_sample(docs, training_labels(spark, sf_dir)))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies; documents without an id stay."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from any benchmark item."""
    rows, finds = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), window_words=10)
    found = rows.join(finds, "row_id", "left_semi").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets masked in its text and n_chars brought up to date."""
    found = docs.withColumn("text", secrets.masked_text(F.col("text"), secrets.train(secrets.labelled_findings(docs))))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids, and whether they decode to its text."""
    encoded = docs.withColumn("encoded", sentencepiece_codec.encode(F.col("text"), sentencepiece_codec.read_model()))
    return encoded.select(*docs.columns, F.col("encoded.ids").alias("token_ids"), "encoded.exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("exact").count().show()
