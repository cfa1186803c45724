"""Token files: the ids of many documents in a compressed file that answers questions without being unpacked.

A file holds a wavelet matrix.  Its first plane has the highest bit of every id, in text order; each
further plane has the next bit, with the ids sorted stably by the bit before.  Counting ones (rank)
leads from a place in one plane to the place of the same id in the next, and finding the n-th one or
zero (select) leads back.  So any id can be read, counted or found from a few pieces of each plane.
Planes are compressed in pieces of 128 KB, and the index keeps the ones before each piece.

Layout: pieces; index (JSON); its length (8 bytes, little-endian); MAGIC.
"""

from __future__ import annotations

import io
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwarden.llm.store import saved, shared_folder
from tagwarden.llm.warc import open_folder
from tagwarden.operators.ranking import weighted_positions

MAGIC = b"TOKENWM1"
PIECE_BITS = 1 << 20

#: A space that no word follows.  It may belong to a run of white space, where a text can't be cut.
LOOSE_SPACE = re.compile(r" (?!\S)")


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, by a file of the tokenizers library.

    Special tokens in a text are plain text.  Byte-level models never join a word with the space that
    follows it: their texts are cut before spaces, and the ids of parts met before are remembered.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        cut = steps["pre_tokenizer"] or {}
        self.cuts = steps["normalizer"] is None and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True  # a space, in byte-level models
        self.known: dict[str, bytes] = {}
        self.end_ids = lru_cache(maxsize=1000)(self.ids)
        self.limit = limit

    def ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space.  One call for all costs half as much as one for each."""
        (found,) = self.library.encode_batch_fast(["".join([" " + word for word in words])], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        starts = (4 * np.flatnonzero(self.opens[ids])).tolist()
        if len(starts) == len(words):
            packed = ids.tobytes()
            self.known.update(zip(words, [packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)])]))
        else:  # a token of this file holds a space elsewhere than at its start
            self.known.update((word, self.ids(" " + word)) for word in words)

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not self.cuts or LOOSE_SPACE.search(text):
            return self.ids(text)
        known = self.known
        # Ends like these are never joined with the letter or digit before them.
        new = {part: part.rstrip(".,;:!?") for part in set(rest).difference(known)}
        self.learn(list({word if word[-1:].isalnum() else part for part, word in new.items()}.difference(known)))
        # Words with such ends are many and quickly put together, so they are not remembered.
        ended = {part: known[word] + self.end_ids(part[len(word) :]) for part, word in new.items() if part not in known}
        ids = self.ids(first) + b"".join([known.get(part) or ended[part] for part in rest])
        if len(known) > self.limit:
            known.clear()
        return ids


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share the remembered words."""
    return TextEncoder(path)


def write_tokens(out, ids: np.ndarray, documents: pa.Table) -> None:
    """Write ids (unsigned) and a table about their documents to a binary file."""
    planes, pieces, at = [], [], 0
    packer = zstandard.ZstdCompressor(level=1)
    for shift in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
        ones = ids & ids.dtype.type(1 << shift) != 0
        before = 0
        for start in range(0, len(ids), PIECE_BITS):
            piece = ones[start : start + PIECE_BITS]
            packed = packer.compress(np.packbits(piece).tobytes())
            out.write(packed)
            pieces.append((at, len(packed), before))
            at, before = at + len(packed), before + int(piece.sum())
        planes.append({"pieces": pieces, "ones": before})
        pieces = []
        ids = np.concatenate([ids[~ones], ids[ones]])
    table = io.BytesIO()
    with pa.ipc.new_stream(table, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(documents)
    out.write(table.getvalue())
    index = json.dumps({"tokens": len(ids), "planes": planes, "documents": [at, table.tell()]}).encode()
    out.write(index + len(index).to_bytes(8, "little") + MAGIC)


class TokenFile:
    """A token file opened for reading; ``stream`` must be able to seek.

    Places count from 0.  Only ``ids`` reads all pieces.
    """

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, os.SEEK_END)
        tail = self._read(end - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or one cut short")
        size = int.from_bytes(tail[:8], "little")
        index = json.loads(self._read(end - 16 - size, size))
        self.tokens, self.planes = index["tokens"], index["planes"]
        self.documents = pa.ipc.open_stream(self._read(*index["documents"])).read_all()
        self.piece = lru_cache(maxsize=64)(self._piece)

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def _piece(self, plane: int, piece: int) -> np.ndarray:
        at, size, _ = self.planes[plane]["pieces"][piece]
        bits = min(PIECE_BITS, self.tokens - piece * PIECE_BITS)
        return np.unpackbits(np.frombuffer(zstandard.decompress(self._read(at, size)), np.uint8), count=bits).view(bool)

    def _ones_before(self, plane: int, place: int) -> int:
        piece, rest = divmod(place, PIECE_BITS)
        if piece == len(self.planes[plane]["pieces"]):
            return self.planes[plane]["ones"]
        return self.planes[plane]["pieces"][piece][2] + int(np.count_nonzero(self.piece(plane, piece)[:rest]))

    def _next(self, plane: int, place: int, one: bool) -> int:
        """How many ids of the next plane stand before those that follow ``place`` here and have this bit."""
        ones = self._ones_before(plane, place)
        return self.tokens - self.planes[plane]["ones"] + ones if one else place - ones

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        token = 0
        for plane in range(len(self.planes)):
            one = bool(self.piece(plane, place // PIECE_BITS)[place % PIECE_BITS])
            token, place = 2 * token + one, self._next(plane, place, one)
        return token

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where the copies of a token before ``stop`` stand once all bits have sorted the ids."""
        low, high = (0, stop) if 0 <= token < 1 << len(self.planes) else (0, 0)
        for plane in range(len(self.planes)):
            one = bool(token >> (len(self.planes) - 1 - plane) & 1)
            low, high = self._next(plane, low, one), self._next(plane, high, one)
        return low, high

    def count(self, token: int, stop: int | None = None) -> int:
        """How often a token occurs before the place ``stop``, or in the whole file."""
        low, high = self._range(token, self.tokens if stop is None else stop)
        return high - low

    def find(self, token: int, number: int = 0) -> int:
        """The place of the occurrence with this number, from 0 on."""
        low, high = self._range(token, self.tokens)
        if not 0 <= number < high - low:
            raise IndexError(number)
        place = low + number
        for plane in reversed(range(len(self.planes))):
            one = bool(token >> (len(self.planes) - 1 - plane) & 1)
            place = self._select(plane, place - (self.tokens - self.planes[plane]["ones"] if one else 0), one)
        return place

    def _select(self, plane: int, number: int, one: bool) -> int:
        """The place of the one or zero with this number in a plane."""
        before = np.array([ones if one else k * PIECE_BITS - ones for k, (_, _, ones) in enumerate(self.planes[plane]["pieces"])])
        piece = int(np.searchsorted(before, number, "right")) - 1
        return piece * PIECE_BITS + int(np.flatnonzero(self.piece(plane, piece) == one)[number - before[piece]])

    def ids(self) -> np.ndarray:
        """All ids in text order."""
        ids = np.zeros(self.tokens, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            pieces = [self._piece(plane, k) for k in range(len(self.planes[plane]["pieces"]))]
            ones = np.concatenate(pieces) if pieces else np.empty(0, bool)
            zeros = self.tokens - self.planes[plane]["ones"]
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << (len(self.planes) - 1 - plane))
            ids = above
        return ids


def write_token_files(docs: DataFrame, tokenizer: str, end: int = 0, file_tokens: int = 1 << 24) -> tuple[DataFrame, str]:
    """Encode ``docs`` (doc_id, text) into token files in the order of doc_id; (files, folder).

    Every text is followed by the id ``end``; null and empty texts have no other.  Rows without doc_id
    come first; rows with one doc_id all count, in any order.  Other columns are not looked at.  A file
    is closed once it has ``file_tokens`` ids.  ``tokenizer`` is a file that all workers can open.

    ``files`` has the columns path, documents, tokens and start, the number of ids in the files before.
    """
    folder = shared_folder(docs, "tokens")
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("tie")).repartitionByRange("doc_id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root)
        task, encoder, closing = TaskContext.get(), text_encoder(tokenizer), np.array([end], "<u4").tobytes()
        number, size, names, texts = 0, 0, [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            table = pa.table({"doc_id": pa.array(names, pa.int64()), "n_tokens": pa.array([len(t) // 4 for t in texts], pa.int64())})
            texts.clear()
            path = f"{task.taskAttemptId()}-{number}.tokens"
            with store.open_output_stream(f"{root}/{path}") as out:
                write_tokens(out, ids.astype(np.uint16) if ids.max() < 1 << 16 else ids, table)
            return pa.RecordBatch.from_pylist(
                [{"path": path, "range": task.partitionId(), "number": number, "documents": len(names), "tokens": len(ids)}]
            )

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                names.append(name.as_py())
                texts.append(encoder(text.as_py() or "") + closing)
                size += len(texts[-1]) // 4
                if size >= file_tokens:
                    yield close()
                    number, size, names = number + 1, 0, []
        if texts:
            yield close()

    written = rows.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(
        write, "path string, range long, number long, documents long, tokens long"
    )
    files = weighted_positions(saved(written, "token-files"), [], F.col("range"), [F.col("number")], "tokens")
    return files.select("path", "documents", "tokens", "start"), folder


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents: ids before the document's, and its own as little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{path}") as stream:
                    file = TokenFile(stream)
                    ids, ends = file.ids(), np.cumsum(file.documents["n_tokens"].to_numpy())
                first = 0
                while first < len(ends):  # about a million ids at a time, or one document
                    begin = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, begin + (1 << 20), "right")))
                    bounds = np.concatenate([[begin], ends[first:last]])
                    own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                    part = file.documents.slice(first, last - first)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].combine_chunks(), pa.array(start + bounds[:-1]), part["n_tokens"].combine_chunks(), pa.array(own, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = last

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
