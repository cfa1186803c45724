"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message.  It is parsed here and its parts are rebuilt: the
normaliser, the white-space marker, byte fallback, and either the unigram scores or, for BPE
models, the merges that the scores imply.  The result encodes batches with several threads.
``parity_gaps`` compares it with the sentencepiece library.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

MARK = "▁"
#: Piece types and model types of the protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def protobuf_fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """(field number, value) of a protobuf message; nested messages and strings stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        elif kind == 2:
            size = varint()
            at += size
            yield key >> 3, data[at - size : at]
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            at += size
            yield key >> 3, struct.unpack("<d" if kind == 1 else "<f", data[at - size : at])[0]
        else:
            raise ValueError(f"protobuf wire type {kind} is not supported")


@dataclass(frozen=True)
class SentencePieceModel:
    pieces: list[str]
    scores: list[float]
    types: list[int]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for number, value in protobuf_fields(data):
            if number == 1:
                piece = {3: NORMAL, 2: 0.0} | dict(protobuf_fields(value))
                pieces.append((piece[1].decode(), piece[2], piece[3]))
            elif number in (2, 3):
                (trainer if number == 2 else normaliser).update(protobuf_fields(value))
        if trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(24, 0) or not normaliser.get(5, 1):
            raise ValueError("models with white space as suffix or without its marker are not supported")
        return cls(*map(list, zip(*pieces, strict=True)), trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)),
                   normaliser.get(2, b""), bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that form a piece, best score first, as BPE applies them."""
        rank = {piece: k for k, piece in enumerate(self.pieces) if self.types[k] in (NORMAL, USER_DEFINED)}
        found = [
            (-self.scores[k], rank[piece[:cut]], rank[piece[cut:]], piece[:cut], piece[cut:])
            for piece, k in rank.items()
            for cut in range(1, len(piece))
            if piece[:cut] in rank and piece[cut:] in rank
        ]
        return [pair[3:] for pair in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = self.types.index(UNKNOWN)
        if self.kind == BPE:
            vocabulary = {piece: k for k, piece in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self.merges(), unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            model = models.Unigram(list(zip(self.pieces, self.scores, strict=True)), unknown, self.byte_fallback)
        built = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        steps += [normalizers.Prepend(MARK)] if self.dummy_prefix else []
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if not any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            # No piece goes on past the end of a word, so words can be encoded apart, and common ones are remembered.
            built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
        return built

    def plain_tokenizer(self) -> Tokenizer | None:
        """A faster equal of ``tokenizer`` for texts that ``is_plain`` accepts; None if the model has none."""
        general = self.tokenizer()
        if self.charsmap or self.trim_spaces or not self.dummy_prefix or general.pre_tokenizer is None:
            return None
        general.normalizer, general.pre_tokenizer = None, pre_tokenizers.Metaspace(MARK, "always", split=True)
        return general

    def piece_bytes(self) -> list[bytes]:
        """What each id stands for when decoding; white space is still marked."""
        shown = {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        return [shown.get(kind, str.encode)(piece) for piece, kind in zip(self.pieces, self.types, strict=True)]


def read_model(path: str | None = None) -> SentencePieceModel:
    """Parse a model file that the driver can open; by default the folder in TOKENIZER_DIR must hold just one."""
    if path is None:
        folder = os.environ["TOKENIZER_DIR"]
        (name,) = [name for name in os.listdir(folder) if name.endswith(".model")]
        path = os.path.join(folder, name)
    with open(path, "rb") as file:
        return SentencePieceModel.parse(file.read())


def encode(text: Column, model: SentencePieceModel, threads: int = 2) -> Column:
    """struct<ids: array<int>, exact: boolean>: token ids of a text, and whether decoding them gives it back.

    Null and empty texts have no tokens and are exact.  Each task encodes with ``threads`` threads; every
    thread keeps memory of its own.
    """
    kinds = pa.struct([("ids", pa.list_(pa.int32())), ("exact", pa.bool_())])

    @arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        tokenizer, plain, decoder = model.tokenizer(), model.plain_tokenizer(), Decoder(model)

        def encode_all(texts: list[str]) -> list[list[int]]:
            ids: list[list[int]] = [[] for _ in texts]
            for chosen, wanted in ((plain, True), (tokenizer, False)):
                own = [k for k, text in enumerate(texts) if text and (plain is not None and is_plain(text)) == wanted]
                found = chosen.encode_batch_fast([texts[k] for k in own], add_special_tokens=False) if own else []
                for k, encoding in zip(own, found, strict=True):
                    ids[k] = encoding.ids
            return ids

        for batch in batches:
            parts = []
            for texts in slices(batch):
                ids = encode_all(texts)
                exact = [decoder(i) == text for text, i in zip(texts, ids, strict=True)]
                parts.append(pa.StructArray.from_arrays([pa.array(ids, kinds[0].type), pa.array(exact)], fields=list(kinds)))
            yield pa.concat_arrays(parts) if parts else pa.array([], kinds)

    return encoded(text)


def is_plain(text: str) -> bool:
    """Whether all white space of a text stands alone and none leads it."""
    return "  " not in text and not text.startswith(" ") and MARK not in text


def slices(batch: pa.Array, characters: int = 250_000) -> Iterator[list[str]]:
    """The texts of a batch in parts of about ``characters``: encodings take many times the memory of their text."""
    part, size = [], 0
    for text in batch:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


class Decoder:
    """Turns token ids into text."""

    def __init__(self, model: SentencePieceModel):
        self.pieces, self.prefix = model.piece_bytes(), model.dummy_prefix

    def __call__(self, ids: list[int]) -> str:
        text = b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


def decode(ids: Column, model: SentencePieceModel) -> Column:
    """Text of token ids; null and empty arrays give an empty text."""

    @arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            yield pa.array([decoder(row.as_py() or ()) for row in batch], pa.string())

    return texts(ids)


def parity_gaps(text: Column, ids: Column, path: str) -> Column:
    """Whether ``ids`` differ from what the sentencepiece library makes of the text with the model file at ``path``."""
    with open(path, "rb") as file:
        proto = file.read()

    @arrow_udf("boolean")
    def differs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=proto)
        for text, found in batches:
            yield pa.array([library.encode(t or "") != i for t, i in zip(text.to_pylist(), found.to_pylist(), strict=True)])

    return differs(text, ids)
