"""Manifests against hash trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tagwarden.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 3]) for k in range(0, len(found[-1]), 3)])
    return found


def way(tree, place):
    steps = []
    for nodes in tree[:-1]:
        run, within = nodes[place - place % 3 :][:3], place % 3
        steps.append(("".join(run[:within]), "".join(run[within + 1 :])))
        place //= 3
    return steps


def expected(rows):
    groups = {}
    for group, position, leaf in rows:
        groups.setdefault(group, []).append((position is not None, position or 0, leaf))
    trees = {group: levels([leaf for *_, leaf in sorted(found)]) for group, found in groups.items()}
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    crown = levels([trees[name][-1][0] for name in names])
    return sorted(
        (leaf, trees[name][-1][0], crown[-1][0], way(trees[name], k) + way(crown, n))
        for n, name in enumerate(names)
        for k, leaf in enumerate(trees[name][0])
    )


def proved(spark, rows):
    """Rows also have columns named like the operator's own, which must not disturb it."""
    records = spark.createDataFrame([(*row, "x", 7) for row in rows], "group string, position int, leaf string, tree string, place int")
    made = manifest.build_manifest(records, F.col("group"), F.col("position"), F.col("leaf"), F.struct("group", "place"))
    found = manifest.proofs(made).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof")))
    return found.withColumn("siblings", manifest.proof_digest(F.col("proof"))).collect()


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {None: 2, "": 3, "b": 4}, {"a": 81, "b": 82, "é": 80}, {"hot": 400, "c": 9, None: 1}],
    ids=["one record", "null and empty names", "around a block", "several blocks"],
)
def test_proofs_equal_plain_trees(spark, sizes):
    rows = [(name, k if k % 7 else None, digest(str(name), str(k % 90))) for name, size in sizes.items() for k in range(size)]
    found = proved(spark, rows)
    assert expected(rows) == sorted((r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found)
    assert all(r.folded == r.root and r.siblings == digest(*[a + b for a, b in r.proof]) for r in found)


def test_no_records(spark):
    assert proved(spark, []) == []


def test_changed_record_leads_elsewhere(spark):
    (record, *_) = proved(spark, [("a", k, digest(str(k))) for k in range(5)])
    other = spark.createDataFrame([(digest("changed"), record.proof)], "leaf string, proof array<struct<before:string,after:string>>")
    assert other.select(manifest.folded(F.col("leaf"), F.col("proof"))).first()[0] != record.root


def test_record_digest_tells_fields_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "é", None), ("-", "é", None), ("", "é", None)], "a string, b string, c int")
    found = [r[0] for r in rows.select(manifest.record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("2:ab1:c1:1"), digest("1:a2:bc1:1"), digest("-2:é-"), digest("1:-2:é-"), digest("0:2:é-")]
