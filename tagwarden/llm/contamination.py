"""Benchmark passages inside documents, by a prefix-filtered join of word shingles.

An item's words are cut into windows.  A window can only occur in a document that has every one
of the window's shingles, so it is enough to look for one: the rarest over the whole corpus.
Where that shingle occurs, its place in the window fixes where the window would have to start;
bounds on the text's length are applied and the words are compared.

Everything is DataFrame expressions.  Documents are read once: a bit table of all item shingles
picks the places worth keeping, with only the words around them.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tagwarden.llm.shingles import shingle_hashes
from tagwarden.llm.store import saved

SHINGLE = 3
#: Bits of the table that tells which shingles occur in items (128 KB).
SIEVE_BITS = 1 << 20
#: Most windows whose table is sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 100_000
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _NOT_WORD), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct (item_id, window_id, words): every run of ``window_words``; a shorter item is one window."""
    words = items.select("item_id", words_of(items["text"]).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1)))
    return (
        words.select("item_id", "all", F.explode(starts).alias("start"))
        .select("item_id", F.slice("all", F.col("start"), window_words).alias("words")).distinct()
        .withColumn("window_id", F.xxhash64("words"))
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """(window_id, words, hash, at) of every shingle of the distinct windows; ``at`` counts from 0."""
    size = F.least(F.size("words"), F.lit(SHINGLE))
    hashes = F.coalesce(*[F.when(size == k, shingle_hashes(F.col("words"), k)) for k in range(1, SHINGLE + 1)])
    return (
        windows.select("window_id", "words").distinct()
        .select("window_id", "words", F.posexplode(hashes).alias("at", "hash")).where("hash is not null")
    )


def _sieve(shingles: DataFrame) -> Column:
    """Array of longs with two bits set for each shingle hash; its size is fixed."""
    bits = shingles.select(F.explode(F.array(*_sieve_places(F.col("hash")))).alias("bit"))
    longs = bits.groupBy(F.shiftright("bit", 6).alias("k")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("v"))
    table = [0] * (SIEVE_BITS // 64)
    for row in longs.collect():
        table[row.k] = row.v
    return F.from_json(F.lit(json.dumps(table)), "array<bigint>")


def _sieve_places(value: Column) -> list[Column]:
    return [F.shiftrightunsigned(value, shift).bitwiseAND(SIEVE_BITS - 1) for shift in (0, 32)]


def _in_sieve(sieve: Column, value: Column) -> Column:
    hits = [F.getbit(F.get(sieve, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(63).cast("int")) == 1 for bit in _sieve_places(value)]
    return hits[0] & hits[1]


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> tuple[DataFrame, DataFrame]:
    """Benchmark items in documents, as (documents, finds).

    ``documents`` has row_id, doc_id and n_words for every row of ``docs`` (doc_id, text); ``finds``
    has row_id, item_id, start and n_words of every place where a window of an item
    (``items``: item_id, text) stands in that row's text, words counted from 0.  Null texts have no words,
    an item without words is never found, and an empty table on either side gives no finds.
    """
    windows = saved(item_windows(items, window_words), "windows")
    shingles = saved(_window_shingles(windows), "shingles")
    sizes = [row[0] for row in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    small = windows.count() <= BROADCAST_WINDOWS
    hinted = F.broadcast if small else lambda df: df

    sieve = _sieve(shingles)
    reach = window_words - 1
    tokenised = docs.select("doc_id", words_of(docs["text"]).alias("words"))
    hashed = tokenised.select("doc_id", "words", *[shingle_hashes(F.col("words"), k).alias(f"h{k}") for k in sizes])

    def places(k: int) -> Column:
        kept = F.filter(
            F.transform(F.col(f"h{k}"), lambda h, i: F.struct(i.alias("place"), h.alias("hash"))),
            lambda p: p["hash"].isNotNull() & _in_sieve(sieve, p["hash"]),
        )
        return F.transform(kept, lambda p: F.struct(
            p["place"].alias("place"), p["hash"].alias("hash"),
            F.greatest(p["place"] - reach, F.lit(0)).alias("first"),
            F.slice("words", F.greatest(p["place"] - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around"),
        ))

    found = F.concat(*[places(k) for k in sizes]) if sizes else F.lit(None).cast(
        "array<struct<place:int,hash:bigint,first:int,around:array<string>>>")
    rows = saved(
        hashed.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.size("words").alias("n_words"), found.alias("found")),
        "places",
    )
    spots = rows.select("row_id", "n_words", F.inline("found"))

    # The prefix of a window is its rarest shingle, counted over all documents.
    counts = spots.groupBy("hash").count().join(hinted(shingles.select("hash").distinct()), "hash", "left_semi")
    rarest = W.partitionBy("window_id").orderBy("count", "hash", "at")
    prefixes = (
        shingles.join(counts, "hash").withColumn("nth", F.row_number().over(rarest)).where("nth = 1")
        .select("window_id", "hash", "at", F.col("words").alias("wanted"))
    )
    start = F.col("place") - F.col("at")
    matches = (
        spots.join(hinted(prefixes), "hash")
        .where((start >= 0) & (start + F.size("wanted") <= F.col("n_words")))
        .where(F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("wanted")) == F.col("wanted"))
        .select("row_id", "window_id", start.alias("start"), F.size("wanted").alias("n_words"))
    )
    finds = matches.join(hinted(windows.select("window_id", "item_id")), "window_id").drop("window_id")
    return rows.select("row_id", "doc_id", "n_words"), finds


def contamination_report(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_hit (words inside finds), items (found item_ids, sorted as text)."""
    rows, finds = find_contamination(docs, items, window_words)
    finds = saved(finds, "finds")
    before = W.partitionBy("row_id").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    end = F.col("start") + F.col("n_words")
    places = finds.groupBy("row_id", "start").agg(F.max("n_words").alias("n_words"))
    covered = places.select("row_id", (end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))).alias("new"))
    hits = covered.groupBy("row_id").agg(F.sum(F.greatest("new", F.lit(0))).alias("n_hit"))
    named = finds.select("row_id", F.col("item_id").cast("string").alias("item")).distinct()
    found = named.groupBy("row_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return (
        rows.join(hits, "row_id", "left").join(found, "row_id", "left")
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
