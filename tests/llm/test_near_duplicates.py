import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tagwarden.llm.components import connected_components
from tagwarden.llm.simhash import near_duplicate_groups, near_links


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert {n: found.get(n, n) for n in nodes} == roots(nodes, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_all_prints_within_the_distance(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints)[:20]:  # chains, pairs at the limit and just beyond it, and one dense group
        for size in (1, 2, 3, 4):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), size)))
    prints |= {7 ^ sum(1 << b for b in range(8) if k >> b & 1) for k in range(256)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    for distance in (2, 3):
        expected = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        links = [tuple(r) for r in near_links(frame, distance).collect()]
        assert set(links) <= set(expected)
        assert roots(signed, links) == roots(signed, expected)


def test_groups_equal_brute_force(spark, texts):
    base = "one two three four five six seven eight nine ten " * 8
    rows = [None, "", " \n\t", "Word", "word", base, base + "end", base.upper(), "É é", "é é", "very long " * 40_000]
    docs = texts(rows)
    prints = {k: slow_fingerprint(t) for k, t in enumerate(rows)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    found = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {k: (prints[k], root) for k, root in roots(prints, links).items()}
    assert near_duplicate_groups(docs.where(F.lit(False))).count() == 0
