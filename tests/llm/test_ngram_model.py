import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagwarden.llm import ngram_model


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


def test_word_scores_equal_brute_force(texts):
    rng = random.Random(4)
    rows = [None, "", "A a É é"] + [" ".join(rng.choices("a b c d e f unseen".split()[: 6 + (k > 40)], k=rng.randrange(80))) for k in range(60)]
    docs = texts(rows)
    counts = Counter(t for row in rows[:40] for t in tokens(row))
    total, norm = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for size in (3, 1_000_000):  # many small chunks and blocks, and one of each
        for r in ngram_model.score_texts(docs, F.col("doc_id") < 40, chunk_tokens=size, block_tokens=size).collect():
            own = tokens(rows[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
            assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / norm) for t in own), rel_tol=1e-9)
    assert ngram_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert ngram_model.score_texts(docs, F.lit(None).cast("boolean")).where(F.col("n_known") > 0).count() == 0


def test_filter_holds_levels():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 2**63, 5000).astype(np.uint64), rng.integers(1, 500, 5000)
    held = ngram_model.LogFrequencyFilter(keys, counts)
    expected = np.floor(np.log2(counts)).astype(int) + 1
    levels = held.levels(keys)
    assert (levels >= expected).all() and (levels == expected).mean() > 0.9
    assert (held.levels(rng.integers(0, 2**63, 5000).astype(np.uint64)) == 0).mean() > 0.9


def test_order_of_words_counts_on_unseen_texts(spark):
    rng, follow = random.Random(2), {w: random.Random(w).sample("abcdefghij", 2) for w in "abcdefghij"}
    rows = []
    for k in range(3000):
        words = [rng.choice("abcdefghij")]
        while len(words) < 40:
            words.append(rng.choice(follow[words[-1]]))
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sums = ngram_model.score_texts(docs, F.expr("doc_id % 5 <> 0")).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.8 * sums[1]


def test_every_pair_counts_at_every_size(texts):
    rng = random.Random(6)
    rows = [None, ""] + [" ".join(rng.choices([f"w{k}" for k in range(60)], k=rng.randrange(1, 60))) for _ in range(50)]
    docs, words, pairs = texts(rows), Counter(), Counter()
    for row in rows[:40]:
        own = tokens(row)
        words.update(own)
        pairs.update(zip([b" ", *own], own))
    norm = sum(words.values()) + 0.5 * (len(words) + 1)
    chance = lambda v, w: math.log10((pairs[v, w] + 5 * (words[w] + 0.5) / norm) / (words[v] + 5))
    exact = {k: sum(chance(v, w) for v, w in zip([b" ", *tokens(row)], tokens(row))) for k, row in enumerate(rows)}
    for size in (40, 300, 1_000_000):  # each pair counts however many blocks there are; levels are off by less than half
        for r in ngram_model.score_texts(docs, F.col("doc_id") < 40, 5.0, size, size).collect():
            assert abs(r.score - exact[r.doc_id]) <= math.log10(1.5) * r.n_tokens, (size, r.doc_id)


def test_other_columns_stay(spark):
    """A column named like an added one is replaced; all others come back as they were, also nested ones."""
    rows = [(1, "a b", [("x", None)], 5.0, "r"), (1, "a b", None, None, None), (None, None, [], 1.0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, nested array<struct<p:string,q:int>>, score double, rare string")
    found = ngram_model.score_texts(docs, F.lit(True))
    assert found.columns == ["doc_id", "nested", "rare", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted(map(str, found.select("doc_id", "nested", "rare").collect())) == sorted(map(str, docs.select("doc_id", "nested", "rare").collect()))
    assert {r.train_tokens for r in found.collect()} == {7}
