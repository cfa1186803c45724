"""Corpus queries over the tables ``documents``, ``benchmark``, ``labels`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.llm import (
    contamination,
    licenses,
    ngram_model,
    quality_rules,
    secrets,
    sentencepiece_codec,
    simhash,
    token_files,
    toxicity,
    warc,
)
from tagwarden.llm.store import saved
from tagwarden.tables import read_table


def _remainder(divisor: int):
    """crc32 of the doc_id's decimal text modulo ``divisor``; splits rows into training and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, label) of the two thirds of toxicity labels that a model may learn from."""
    labels = read_table(spark, base_dir, "labels").where(_remainder(3) != 1)
    return labels.select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic is every document, by a model fitted on two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.train(toxicity.labelled_sample(docs, training_labels(spark, base_dir)))
    return docs.select(
        "doc_id",
        F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-identical documents, by fingerprints of three-word shingles within three bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words do."""
    report = contamination.contamination_report(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), window_words=10
    )
    return report.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, where they are, and a digest of what the fixed rules find."""
    docs = read_table(spark, base_dir, "documents")
    network = secrets.train(secrets.labelled_findings(docs))
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), network).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "token")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def sentencepiece_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    encoded = sentencepiece_codec.encode(F.col("text"), sentencepiece_codec.read_model())
    tokens = read_table(spark, base_dir, "documents").select("doc_id", encoded.alias("e"))
    return tokens.select("doc_id", F.size("e.ids").cast("long").alias("n_tokens"), F.col("e.ids").alias("token_ids"), "e.exact")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs proven on the labelled ones of each language."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    counted = saved(quality_rules.text_counts(docs), "text-counts")
    labels = read_table(spark, base_dir, "labels").where("doc_id is not null and quality is not null")
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    judged = quality_rules.apply_cutoffs(counted, quality_rules.choose_cutoffs(counted.join(good, "doc_id")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
    )


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    return warc.read_archives(*warc.archive_pages(read_table(spark, base_dir, "pages")))


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that documents name or quote; the score is the best covered notice's, or 1 for a name."""
    docs = read_table(spark, base_dir, "documents")
    found = docs.select("doc_id", licenses.license_finds(F.col("text")).alias("f")).select("doc_id", "f.*")
    places, names = F.col("phrases")["start"], F.col("phrases")["label"]
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        listed(names).alias("base_labels"), listed(F.concat(names, F.col("spans")["label"])).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("spans")["score"]), F.lit(0.0))).alias("score"),
        "spans",
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is to a model learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce(_remainder(5) == 1, F.lit(False)).alias("held_out"), "text")
    return ngram_model.score_texts(docs, ~F.col("held_out"))


def token_ids_on_disk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of every document to token files, read these back and list what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_files.read_token_files(*token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
