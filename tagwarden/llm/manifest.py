"""Merkle manifests of datasets: a hash tree for each group of records, and one over the groups' roots.

Only every few levels of a tree are written.  A proof needs the levels between them too: they are
worked out again from the written nodes below, block by block, and dropped once the proof has its
siblings.  A block holds the written nodes below one written node, so no task holds a whole tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwarden.llm.store import saved

#: Nodes that are hashed together into one node of the next level.
ARITY = 3
#: Levels from one written level to the next; a block holds at most ARITY ** LEVELS nodes.
LEVELS = 4


@dataclass
class Manifest:
    """The written levels of the groups' trees and of the tree over their roots, lowest first.

    Columns are tree, place and digest; the lowest levels also hold the record of every leaf.
    """

    groups: list[DataFrame]
    crown: list[DataFrame]


def record_digest(*fields: Column) -> Column:
    """Hex SHA-256 of a record's fields: each one's size in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in sized]), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Replace ``position`` by ``place``, the row's number in its tree from 0 on.

    Rows are dealt out by ranges, so a large tree is numbered by many tasks.  Only the first tree of
    a range can have begun in an earlier one: the broadcast offsets are at most one for each range.
    """
    order = ["position", "digest", "tie"]
    ranges = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("tree", *order)
    ranges = saved(ranges.withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"))
    offsets = offsets.select("tree", "range", F.sum("n").over(earlier).alias("offset")).where("offset > 0")
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    numbered = ranges.withColumn("number", number).join(F.broadcast(offsets), ["tree", "range"], "left")
    return numbered.select("tree", (F.col("number") + F.coalesce("offset", F.lit(0))).alias("place"), "digest", "record")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block: its nodes in order, and ``level0`` to the top node's level, worked out from them.

    A tree's only block stops at the level with a single node; other blocks climb all levels.
    """
    size = ARITY**LEVELS
    kept = F.struct("place", "digest", *(["record"] if "record" in nodes.columns else []))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block")).agg(F.collect_list(kept).alias("nodes"))
    ordered = F.array_sort("nodes", lambda a, b: (a["place"] - b["place"]).cast("int"))
    blocks = blocks.withColumn("nodes", ordered).withColumn("level0", F.col("nodes.digest"))
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(_climbs(k), _level_above(below)).otherwise(below))
    return blocks


def _level_above(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * ARITY + 1, ARITY), ""), 256))


def _climbs(level: int) -> Column:
    """Whether a block has a level above this one."""
    whole = (F.col("block") > 0) | (F.size("level0") == ARITY**LEVELS)
    return whole | (F.size(f"level{level}") > 1)


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The written levels above and with ``leaves``, up to the one with a single node for each tree."""
    levels = [saved(leaves, "leaves")]
    while len(levels) == 1 or levels[-1].where("place > 0").take(1):
        tops = _blocks(levels[-1].drop("record")).select("tree", F.col("block").alias("place"), F.col(f"level{LEVELS}")[0].alias("digest"))
        levels.append(saved(tops, "level"))
    return levels


def build_manifest(records: DataFrame, group: Column, position: Column, digest: Column, record: Column) -> Manifest:
    """Hash trees over all records; ``record`` is what the proofs name them by, such as a struct of columns.

    The leaves of a group stand in the order of ``position``, nulls first, then of their digests, and
    equal records each have a leaf.  Groups stand in the order of their names' bytes; null is a group
    of its own and comes first.  No other column of ``records`` is looked at.  Without records there are no trees.
    """
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = records.select(name.alias("tree"), position.alias("position"), digest.alias("digest"), record.alias("record"))
    groups = _grown(_placed(saved(leaves, "digests")))
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("position"), "digest", F.col("tree").alias("record"))
    return Manifest(groups, _grown(_placed(roots)))


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(record, leaf, proof, known) of every leaf, from the (tree, place, proof, known) of the highest nodes."""
    for nodes in reversed(levels[:-1]):
        blocks = _blocks(nodes).join(tops.withColumnRenamed("place", "block"), ["tree", "block"])

        def steps(number: Column) -> Column:
            found = []
            for k in range(LEVELS):
                node = F.floor(number / ARITY**k).cast("int")
                within = node % ARITY
                before = F.slice(f"level{k}", node - within + 1, within)
                after = F.slice(f"level{k}", node + 2, ARITY - 1 - within)
                step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
                found.append(F.when(_climbs(k), step))
            return F.filter(F.array(*found), lambda step: step.isNotNull())

        proofs = F.transform("nodes", lambda node, k: F.struct(node.alias("node"), F.concat(steps(k), F.col("proof")).alias("proof")))
        found = blocks.select("tree", "known", F.explode(proofs).alias("p"))
        tops = found.select("tree", "p.node.*", "p.proof", "known")
    return tops.select("record", F.col("digest").alias("leaf"), "proof", "known")


def proofs(manifest: Manifest) -> DataFrame:
    """(record, leaf, subroot, root, proof) of every record.

    A proof lists, from the leaf up, the digests that stand before and after the node in its run;
    both are empty where a node is hashed alone.  ``subroot`` is the root of the record's group.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = manifest.crown[-1].select("tree", "place", none.alias("proof"), F.col("digest").alias("known"))
    groups = _proved(manifest.crown, root).select(
        F.col("record").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
        F.struct(F.col("leaf").alias("subroot"), F.col("known").alias("root")).alias("known"),
    )
    return _proved(manifest.groups, groups).select("record", "leaf", "known.*", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by a proof; another root than the manifest's means that the record was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
