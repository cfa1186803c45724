"""The trie of shared conversation beginnings.

Equal conversations are collapsed into one weighted sequence first; only sequences go through the
joins that follow.  Sequences that no other one continues are the trie's leaves.  A turn is known by
its digest and a beginning by 128 bits made from its turns' digests and places, so no texts are
shuffled and no conversation is gathered into an array: Spark streams a conversation's turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwarden.llm.store import saved

#: The node without turns.
ROOT = "0" * 32
#: Conversation ids in one piece of a list of ends.
PIECE = 1024


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars) of every beginning of a conversation that has turns."""
    texts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")]
    digest = F.sha2(F.concat(F.length(texts[0]).cast("string"), F.lit(":"), *texts), 256)
    known = turns.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.length(texts[1]).cast("long").alias("chars"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "digest")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = known.withColumn("depth", F.row_number().over(ordered).cast("long"))
    halves = [F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(half), "digest", "depth")).over(so_far)), 16, "0") for half in ("a", "b")]
    nodes = numbered.withColumn("node", F.lower(F.concat(*halves)))
    return nodes.select("conv_id", "depth", "node", F.lag("node", 1, ROOT).over(ordered).alias("parent"), "chars")


def _end_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): hex SHA-256 of the comma-joined conv_ids of each node, in ascending order.

    SHA-256 reads its input in order, so one task hashes a node's whole list; the list reaches it in
    sorted pieces and is never held as a whole.
    """
    piece = F.floor(F.col("conv_id") / PIECE).alias("piece")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    pieces = members.groupBy("node", piece).agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "piece")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            yield _rows(done)
        yield _rows([] if node is None else [(node, digest.hexdigest())])

    return pieces.select("node", "ids").mapInArrow(hashed, "node string, ends_sha256 string")


def _rows(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([p[0] for p in pairs], pa.string()), "ends_sha256": pa.array([p[1] for p in pairs], pa.string())})


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add n_children and parent_conv_id.

    Fewer than 1000 parents have over a thousandth of all nodes as children: those are broadcast,
    and the join on the others meets no hot key.
    """
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"]), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > nodes.count() / 1000
    large = F.broadcast(parents.where(many).drop("n_children"))
    return nodes.join(large, "parent").unionByName(
        nodes.join(large, "parent", "left_anti").join(parents.where(~many).drop("n_children"), "parent", "left")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns stand in the order of ``turn``, nulls first, then of their digests; null
    roles and texts count as empty, repeated rows as repeated turns.  Rows without conv_id are left
    out.  ``conversations`` (conv_id) may name more conversations, which have no turns.  Without any
    conversation there are no rows.  Other columns are not looked at.

    Columns: node and parent (ids of the beginning and the one a turn shorter), conv_id (smallest
    conversation that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes below
    or at this one that nothing continues), saved_tokens (characters that need not be read again if
    every shared turn below or at this node is read once) and ends_sha256 (digest of the ids of the
    conversations that end here).
    """
    beginnings = saved(_beginnings(turns), "beginnings")
    ends = beginnings.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        ends = named.join(ends, "conv_id", "full").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    ends = saved(ends, "ends")

    # Equal conversations become one sequence, whose turns are read from its smallest conversation.
    sequences = saved(ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")
    steps = beginnings.join(sequences.select("conv_id", "weight", F.col("node").alias("last")), "conv_id")
    continued = steps.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    start = sequences.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("chars"), "weight",
    )
    steps = saved(steps.drop("last").unionByName(start).join(leaves, "conv_id", "left"), "steps")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("chars").alias("chars"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("owner"),
    )
    nodes = _with_parents(saved(nodes, "nodes"))
    return (
        nodes.join(_saved_below(steps, nodes), "node").join(_end_digests(ends), "node", "left")
        .select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _saved_below(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, saved_tokens), by leaves: each node's own saving is counted on one leaf's way down only, its owner's."""
    own = nodes.select(F.col("owner").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    ways = steps.where("leaf = 1").select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ways.withColumn("below", F.sum(F.coalesce("own", F.lit(0))).over(below)).groupBy("node").agg(F.sum("below").alias("saved_tokens"))
