import os

import pytest
from pyspark.sql import functions as F

from tagwarden.llm import sentencepiece_codec as codec

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder with a model")
def test_parity_and_round_trip(texts):
    (name,) = [n for n in os.listdir(FOLDER) if n.endswith(".model")]
    rows = [None, "", " ", "  two  spaces ", "a\tb\r\nc\0", "日本語 😀 é", "▁ marked▁", "<s> <0x41>", "naïve word " * 20_000]
    model = codec.read_model(os.path.join(FOLDER, name))
    tokens = texts(rows).withColumn("e", codec.encode(F.col("text"), model))
    gaps = codec.parity_gaps(F.col("text"), F.col("e.ids"), os.path.join(FOLDER, name))
    found = tokens.select(gaps, "e.exact", codec.decode(F.col("e.ids"), model)).collect()
    assert not any(r[0] for r in found)
    # The marker itself decodes to a space.
    assert [r[1] for r in found] == [t is None or "▁" not in t for t in rows]
    assert all(r[2] == (t or "") for r, t in zip(found, rows, strict=True) if r[1])
