"""A bigram language model whose pair counts live in a log-frequency Bloom filter.

Counts are quantised to powers of two, and a pair of level q is entered q times, once for each
level up to its own.  A lookup asks for level 1, 2, ... until the filter says no; a false yes
therefore rarely adds more than one level.  Probabilities are smoothed with a Dirichlet prior:
P(w|v) = (c(vw) + m P(w)) / (c(v) + m).

The filter grows with the corpus, so it is cut into blocks by key, each made and asked by one task.
Texts are read in chunks: a chunk sends every block its different keys, packed and with their
counts, and gets their levels back in the same order.  One message thus brings counts and questions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.llm.store import saved
from tagwarden.llm.text import WordHashes, combine, space_words, values

END = b" "  # no word can be a space
#: Pairs are told apart by the upper bits of their hashes; the filter errs far more often than these meet.
PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)
PROBES = 4
BITS_PER_ENTRY = 8
_STEP, _TURN = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def token_chunks(texts: Iterable[bytes | None], hashes: WordHashes, tokens: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes of words and ends, first place of each text) for runs of texts of about ``tokens`` tokens."""
    parts, starts, size = [], [], 0
    for text in texts:
        parts.append(hashes.of([*space_words(text), END]))
        starts.append(size)
        size += len(parts[-1])
        if size >= tokens:
            yield np.concatenate(parts), np.array(starts)
            parts, starts, size = [], [], 0
    if parts:
        yield np.concatenate(parts), np.array(starts)


def bigrams(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first word follows the end of another."""
    end = np.uint64(WordHashes()[END])
    return combine(np.r_[end, tokens[:-1]], tokens)


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers as compressed bytes, the lowest byte of all numbers first."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    found = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(found.reshape(8, len(found) // 8).T).view("<u8").ravel()


class LogFrequencyFilter:
    """A Bloom filter of keys (unsigned 64-bit) with the magnitudes of their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.frexp(counts.astype(float))[1]
        size = max(int(levels.sum()) * BITS_PER_ENTRY, 64)
        self.bits = np.zeros(1 << (size - 1).bit_length(), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self.places(keys[levels >= level], level):
                self.bits[place] = True

    def places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        """Places of the bits that enter each key at a level."""
        mixed = (keys + np.array([level], np.uint64) * _TURN) * _STEP
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _STEP
        first, step = mixed >> np.uint64(32), mixed | np.uint64(1)
        for k in range(PROBES):
            yield ((first + np.uint64(k) * step) & np.uint64(len(self.bits) - 1)).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key; 0 if it is not held."""
        found = np.zeros(len(keys), np.uint8)
        alive, level = np.arange(len(keys)), 1
        while len(alive) and level < 64:
            held = np.ones(len(alive), bool)
            for place in self.places(keys[alive], level):
                held &= self.bits[place]
            alive = alive[held]
            found[alive] = level
            level += 1
        return found

    @staticmethod
    def counts(levels: np.ndarray) -> np.ndarray:
        """Mean of the counts that share each level."""
        return np.where(levels > 0, (2.0 ** (levels - 1.0) + 2.0**levels - 1) / 2, 0.0)


CHUNKS = "chunk long, tokens long, rows binary, learn binary, starts binary, words binary, places binary"


def _chunks(docs: DataFrame, chunk_tokens: int) -> DataFrame:
    """Rows of ``docs`` (text, learn and others) by the chunk: their words as places in the sorted different word hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        for batch in batches:
            first, others = 0, batch.select(range(2, batch.num_columns))
            for tokens, starts in token_chunks(values(batch.column(0)), hashes, chunk_tokens):
                words, places = np.unique(tokens, return_inverse=True)
                part = others.slice(first, len(starts))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as stream:
                    stream.write_batch(part)
                learn = batch.column(1).slice(first, len(starts)).to_numpy(zero_copy_only=False)
                first, number = first + len(starts), number + 1
                yield pa.RecordBatch.from_pylist([{
                    "chunk": number, "tokens": len(tokens), "rows": zstandard.compress(sink.getvalue()), "learn": packed(learn),
                    "starts": packed(starts), "words": packed(np.diff(words, prepend=np.uint64(0))), "places": packed(places),
                }])

    return saved(docs.mapInArrow(cut, CHUNKS), "chunks")


def _keys(words: np.ndarray, places: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(sorted different keys, place of each token's key among them) of a chunk's words and of its pairs."""
    return [(words, places), np.unique(bigrams(words[places]) & PAIR_BITS, return_inverse=True)]


def _questions(chunks: DataFrame, blocks: int) -> DataFrame:
    """(pair, block, chunk, keys, n): each chunk's keys by block, with their counts in the texts to learn from."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, places = np.cumsum(unpacked(row["words"]), dtype=np.uint64), unpacked(row["places"]).astype(np.int64)
                starts = unpacked(row["starts"]).astype(np.int64)
                learn = np.repeat(unpacked(row["learn"]).astype(float), np.diff(np.r_[starts, len(places)]))
                for pair, (keys, own) in enumerate(_keys(words, places)):
                    counts = np.bincount(own, learn, len(keys)).astype(np.uint64)
                    block = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
                    cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
                    spans = list(zip(cuts, cuts[1:]))
                    yield pa.RecordBatch.from_pydict({
                        "pair": [bool(pair)] * len(spans), "block": block[cuts[:-1]], "chunk": [row["chunk"]] * len(spans),
                        "keys": [packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans],
                        "n": [packed(counts[a:b]) for a, b in spans],
                    })

    return chunks.select("chunk", "learn", "starts", "words", "places").mapInArrow(
        ask, "pair boolean, block long, chunk long, keys binary, n binary"
    )


def _answer(questions: pa.Table) -> pa.Table:
    """The counts of one block of words, or the levels of one block of pairs, for every chunk that asked."""
    asked = [np.cumsum(unpacked(keys), dtype=np.uint64) for keys in questions["keys"].to_pylist()]
    n = np.concatenate([unpacked(counts) for counts in questions["n"].to_pylist()])
    keys, place = np.unique(np.concatenate(asked)[n > 0], return_inverse=True)
    n = np.bincount(place, n[n > 0].astype(float), len(keys)).astype(np.int64)
    pair = questions["pair"][0].as_py()
    if pair:
        found = map(LogFrequencyFilter(keys, n).levels, asked)
    else:
        known, counts = np.r_[keys, np.uint64(0)], np.r_[n, 0]
        at = [np.searchsorted(keys, own) for own in asked]
        found = [np.where(known[k] == own, counts[k], 0) for k, own in zip(at, asked, strict=True)]
    rows = len(asked)
    return pa.table({
        "chunk": questions["chunk"], "pair": questions["pair"], "block": questions["block"], "found": [packed(values) for values in found],
        "distinct": pa.array([0 if pair else len(keys), *[0] * (rows - 1)]), "total": pa.array([0 if pair else int(n.sum()), *[0] * (rows - 1)]),
    })


def score_texts(
    docs: DataFrame, learn: Column, prior: float = 2000.0, chunk_tokens: int = 2_000_000, block_tokens: int = 2_000_000
) -> DataFrame:
    """Every row of ``docs`` (text) with its log10 probabilities by a model learned from the rows where ``learn`` is true.

    Adds n_tokens and n_known (those met in training), train_tokens, base_score and score in place of
    the text; columns of these names are replaced.  ``score`` is the bigram model's.  ``base_score`` uses
    words alone, with exact counts: log10((c + 0.5) / (N + 0.5 (V + 1))).  Null and empty texts have one
    token, their end.  A task holds about ``chunk_tokens`` or ``block_tokens`` tokens at a time.
    """
    added = {"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    kept = [c for c in docs.columns if c.lower() not in (*added, "text")]
    chunks = _chunks(docs.select(F.col("text").cast("binary"), F.coalesce(learn, F.lit(False)), *kept), chunk_tokens)
    blocks = max(1, -(-(chunks.agg(F.sum("tokens")).first()[0] or 0) // block_tokens))
    answers = saved(
        _questions(chunks, blocks).groupBy("pair", "block")
        .applyInArrow(_answer, "chunk long, pair boolean, block long, found binary, distinct long, total long"),
        "answers",
    )
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    norm = total + 0.5 * (distinct + 1)

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        (row,), found = chunk.to_pylist(), {False: [], True: []}
        for answer in answers.sort_by("block").to_pylist():
            found[answer["pair"]].append(unpacked(answer["found"]))
        words, places = np.cumsum(unpacked(row["words"]), dtype=np.uint64), unpacked(row["places"]).astype(np.int64)
        starts = unpacked(row["starts"]).astype(np.int64)
        n_word, n_pair = (np.concatenate(found[pair])[own] for pair, (_, own) in enumerate(_keys(words, places)))
        # A text's words are also the words before its words, its end being first and last, so each word brings its own divisor.
        chance = np.log10(LogFrequencyFilter.counts(n_pair) + prior * (n_word + 0.5) / norm) - np.log10(n_word + prior)
        n_tokens = np.diff(np.r_[starts, len(places)])
        values = {
            "n_tokens": n_tokens, "n_known": np.add.reduceat((n_word > 0).astype(np.int64), starts), "train_tokens": np.full(len(starts), total),
            "base_score": np.add.reduceat(np.log10(n_word + 0.5), starts) - n_tokens * np.log10(norm), "score": np.add.reduceat(chance, starts),
        }
        rows = pa.ipc.open_stream(zstandard.decompress(row["rows"])).read_all()
        for name, kind in added.items():
            rows = rows.append_column(name, pa.array(values[name], kind))
        return rows

    schema = docs.select(*kept, *[F.lit(None).cast("long" if kind == pa.int64() else "double").alias(name) for name, kind in added.items()]).schema
    return chunks.drop("learn", "tokens").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
