"""Token files: each question against the plain ids, and documents against the tokenizers library."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tagwarden.llm import token_files
from tagwarden.llm.token_files import TextEncoder, TokenFile, read_token_files, write_token_files, write_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def opened(ids):
    out = io.BytesIO()
    write_tokens(out, ids, pa.table({"doc_id": [1], "n_tokens": [len(ids)]}))
    return TokenFile(out)


@pytest.mark.parametrize("highest", [1, 300, 70_000])
def test_answers_equal_plain_ids(monkeypatch, highest):
    monkeypatch.setattr(token_files, "PIECE_BITS", 64)
    ids = np.random.default_rng(highest).integers(0, highest, 1000, np.uint32)
    file = opened(ids)
    assert np.array_equal(file.ids(), ids)
    assert [file[k] for k in range(0, 1000, 7)] == ids[::7].tolist()
    for token in {int(ids[0]), int(ids[500]), int(ids.max())}:
        places = np.flatnonzero(ids == token)
        assert file.count(token) == len(places)
        assert file.count(token, 500) == np.count_nonzero(places < 500)
        assert [file.find(token, k) for k in range(len(places))] == places.tolist()


def test_ids_that_are_not_there():
    file = opened(np.array([3, 3, 5], np.uint16))
    assert (file.count(4), file.count(900), file.count(-1)) == (0, 0, 0)
    for question in (lambda: file[3], lambda: file[-1], lambda: file.find(4), lambda: file.find(3, 2)):
        with pytest.raises(IndexError):
            question()
    with pytest.raises(ValueError):
        TokenFile(io.BytesIO(b"something else entirely"))


def test_empty_file():
    assert len(opened(np.empty(0, np.uint16)).ids()) == 0


TEXTS = [
    "", None, " ", "  ", "a", " a  b ", "a \n b", "a\n \nb", "Don't  stop now, it's 10 o'clock.", "x" * 50_000, "one two " * 9000,
    "<|endoftext|> is text", "tab\t tab 　wide", "a.b c.\nD e!? f.'s g²: (h), 3.5, i_,", "é́ 🙂 end ", "one two three", "one two three",
]


def test_encoder_equals_library(tokenizer):
    library, encoder = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer, limit=5)
    library.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert np.frombuffer(encoder(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_new_words_of_a_text_are_encoded_together(tokenizer, monkeypatch):
    encoder, asked = TextEncoder(tokenizer), []
    whole, text = encoder.ids, "some words, that (were) never met. Really: never!"
    monkeypatch.setattr(encoder, "ids", lambda t: asked.append(t) or whole(t))
    assert encoder(text) == whole(text) and asked == ["some"]
    other = TextEncoder(tokenizer)
    other.opens[:] = False  # as if no token told where a word starts
    assert other(text) == whole(text)


@pytest.mark.parametrize("file_tokens", [40, 1 << 24])
def test_documents_come_back(spark, tokenizer, file_tokens):
    rows = [(k if k != 3 else None, text, 1.5) for k, text in enumerate(TEXTS)] + [(7, "again", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start double").repartition(5)
    files, folder = write_token_files(docs, tokenizer, end=9, file_tokens=file_tokens)
    found = read_token_files(files, folder).collect()
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    ids = lambda text: np.array([*library.encode(text or "", add_special_tokens=False).ids, 9], "<u4").tobytes()
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in found) == sorted((k or -1, ids(text)) for k, text, _ in rows)
    at = 0
    for row in sorted(found, key=lambda r: r.start):
        assert (row.start, row.n_tokens) == (at, len(row.ids) // 4)
        at += row.n_tokens
    in_order = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert in_order == sorted(in_order, key=lambda k: (k is not None, k))


def test_no_documents(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(*write_token_files(docs, tokenizer)).collect() == []
