"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most r bits have a point half-way between them.  So each
fingerprint is sent to every value within r // 2 bits of it, and those that meet are compared.
An odd r leaves one bit over: the fingerprint is cut into blocks, and the search runs once for
each block with that block left out.  Some block holds a differing bit, and outside it at most
r - 1 bits differ, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagwarden.llm.components import connected_components
from tagwarden.llm.store import saved
from tagwarden.llm.text import space_words, values

#: Blocks that a fingerprint is cut into for odd distances; more blocks mean more rows and fewer chance meetings.
BLOCKS = 4


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles (XXH64, seed 42), as an unsigned number."""
    words = space_words(text)
    if not words:
        return 0
    joined, last = b" ".join(words), min(shingle_words, len(words)) - 1
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    spans = zip([0, *ends], ends[last:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], 42) for a, b in spans), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint as a long whose bits are the unsigned value's; null and blank texts get 0."""

    @arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in values(batch)), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return of(text.cast("binary"))


def probe_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(bits to keep, bits to flip) of every key that a fingerprint is sent to."""
    blocks = [range(64 * k // BLOCKS, 64 * (k + 1) // BLOCKS) for k in range(BLOCKS)] if max_distance % 2 else [()]
    keep, flip = [], []
    for left_out in blocks:
        kept = [1 << bit for bit in range(64) if bit not in left_out]
        for size in range(max_distance // 2 + 1):
            for bits in combinations(kept, size):
                keep.append(sum(kept))
                flip.append(sum(bits))
    return np.array(keep, np.uint64), np.array(flip, np.uint64)


def meeting_links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of a key which near ones connect.

    ``keys`` is sorted.  A small group is compared pair by pair.  In a larger one each fingerprint
    found near another leaves the search, so a dense group gives one link for each member, not one
    for each pair.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):
        near = small[step:] & (keys[step:] == keys[:-step])
        a, b = prints[:-step][near], prints[step:][near]
        close = np.bitwise_count(a ^ b) <= max_distance
        yield a[close], b[close]
    for k in np.flatnonzero(sizes > 8):
        rest = prints[starts[k] : starts[k] + sizes[k]]
        frontier = rest[:0]
        while len(rest):
            if not len(frontier):
                frontier, rest = rest[:1], rest[1:]
            node, frontier = frontier[0], frontier[1:]
            close = np.bitwise_count(rest ^ node) <= max_distance
            found, rest = rest[close], rest[~close]
            yield np.full(len(found), node), found
            frontier = np.r_[frontier, found]


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links between the distinct longs of ``prints`` (print) that connect all pairs within the distance."""
    keep, flip = probe_masks(max_distance)

    def probes(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for part in np.array_split(prints, len(prints) * len(keep) // 200_000 + 1):
                keys = (part[None, :] & keep[:, None]) ^ flip[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(part, len(keep)).view(np.int64))], ["key", "print"]
                )

    def meet(batches):
        held = np.zeros((2, 0), np.int64)  # the last key's rows, which the next batch may go on with
        for batch in batches:
            rows = np.c_[held, np.stack([column.to_numpy() for column in batch.columns])]
            if not rows.shape[1]:
                continue
            cut = np.searchsorted(rows[0], rows[0, -1])
            held = rows[:, cut:].copy()
            yield from links(rows[:, :cut])
        yield from links(held)

    def links(rows):
        if rows.shape[1] > 1:
            same = rows[0, 1:] == rows[0, :-1]
            rows = rows[:, np.r_[same, False] | np.r_[False, same]]
            for a, b in meeting_links(rows[0], rows[1].view(np.uint64), max_distance):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (
        prints.select("print").mapInArrow(probes, "key long, print long")
        .repartition("key").sortWithinPartitions("key")
        .mapInArrow(meet, "a long, b long")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of ``docs`` (doc_id long, text string).

    Fingerprints within ``max_distance`` bits are linked; ``component_id`` is the smallest doc_id
    that links reach.  Null and blank texts have fingerprint 0 and are grouped like others; rows
    that share a doc_id each get a row; other columns are ignored.
    """
    rows = saved(docs.select("doc_id", simhash(docs["text"], shingle_words).alias("print")), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(near_links(prints, max_distance)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Saved, so that both sides of the last join are dealt out anew and a common fingerprint can be split.
    of_print = saved(rooted.join(groups, "root").select("print", "component_id"), "groups")
    return rows.join(of_print, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
