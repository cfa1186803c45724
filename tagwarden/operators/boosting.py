"""Gradient-boosted regression trees for the log loss, fitted level by level over binned inputs.

The trees are those of MLlib's booster: the first is fitted to the classes -1 and 1, each further one to what
the log loss of all before it still lacks, and a leaf holds a mean.  Rows are kept in blocks that list only
the inputs with another bin than the usual one.  Most inputs of a text have their usual bin, so a block is
small and is summed up quickly; what the usual bins hold is the rest.  Each tree level is one pass over the
blocks, and only sums for its nodes and bins reach the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows from which the bin edges of the inputs are taken, at least (all, if there are fewer).
EDGE_ROWS = 20_000
# Rows that a task takes at least; smaller tasks would spend their time on being started.
TASK_ROWS = 20_000
# Sums of more tasks than this are added up by tasks before they reach the driver.
DIRECT_SUMS = 32
# Margins build on those of the tree before; so often they are written, which ends that chain.
CHECKPOINT_TREES = 20


@dataclass
class Tree:
    """Nodes as lists; the right child follows the left one, and a leaf has the feature -1.

    Rows whose bin is ``cut`` at most, or whose value is ``threshold`` at most, go left.
    """

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    cover: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add(self, cover: float, total: float) -> int:
        for name, new in (("feature", -1), ("cut", 0), ("threshold", 0.0), ("left", -1), ("gain", 0.0)):
            getattr(self, name).append(new)
        self.value.append(float(total / cover) if cover > 0 else 0.0)
        self.cover.append(float(cover))
        return len(self.feature) - 1


@dataclass
class Block:
    """Some rows: class (-1 or 1), weight and margin of each, and its inputs with an unusual bin.

    ``sizes`` has the number of these inputs for each row, ``codes`` their places in a list of all inputs' bins.
    """

    sizes: np.ndarray
    codes: np.ndarray
    sign: np.ndarray
    weight: np.ndarray
    margin: np.ndarray
    key: tuple[int, int]


def bin_edges(values: np.ndarray, weights: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds between all different values, or between ``bins`` groups of about equal weight."""
    found, place = np.unique(values, return_inverse=True)
    last = np.arange(len(found) - 1)
    if len(found) > bins:
        reached = np.cumsum(np.bincount(place, weights=weights))
        last = np.unique(np.searchsorted(reached, reached[-1] * np.arange(1, bins) / bins))
        last = last[last < len(found) - 1]
    middle = (found[last] + found[last + 1]) / 2
    return np.where(middle < found[last + 1], middle, found[last])  # neighbouring numbers have none between them


def leaves(block: Block, rows: np.ndarray, tree: Tree, usual: np.ndarray, bins: int, depth: int) -> np.ndarray:
    """The node that each row reaches after ``depth`` splits; ``rows`` has the row of each code."""
    feature, cut, left = np.array(tree.feature), np.array(tree.cut), np.array(tree.left)
    first = np.where(feature >= 0, feature * bins, -bins).astype(np.int32)
    by_default = (feature >= 0) & (usual[feature] > cut)
    node, codes = np.zeros(len(block.sign), np.int32), block.codes.astype(np.int32)
    for _ in range(depth):
        right = by_default[node]
        places = codes - first[node][rows]
        asked = np.flatnonzero((places >= 0) & (places < bins) & (feature[node] >= 0)[rows])
        right[rows[asked]] = places[asked] > cut[node[rows[asked]]]
        node = np.where(feature[node] >= 0, left[node] + right, node).astype(np.int32)
    return node


def level_sums(block: Block, tree: Tree, wanted: np.ndarray, number: int, usual: np.ndarray, bins: int, depth: int, seed: int, share: float) -> np.ndarray:
    """For the ``wanted`` nodes, weights and weighted targets: by unusual bin, and of all rows (last column)."""
    rows, width = np.repeat(np.arange(len(block.sizes), dtype=np.int32), block.sizes), len(usual) * bins
    slots = np.full(len(tree.feature), -1)
    slots[wanted] = np.arange(len(wanted))
    slot = slots[leaves(block, rows, tree, usual, bins, depth)]
    slot[np.random.default_rng([seed, number, *block.key]).random(len(slot)) >= share] = -1
    target = block.sign * (4 / (1 + np.exp(2 * block.sign * block.margin)) if number else 1.0)
    there = np.flatnonzero(slot >= 0)
    coded = np.flatnonzero((slot >= 0)[rows])
    of, sums = rows[coded], np.empty((2, len(wanted), width + 1))
    place = slot[of] * width + block.codes[coded]
    for k, amount in enumerate((block.weight, block.weight * target)):
        sums[k, :, :width] = np.bincount(place, amount[of], len(wanted) * width).reshape(len(wanted), width)
        sums[k, :, width] = np.bincount(slot[there], amount[there], len(wanted))
    return sums


def best_splits(sums: np.ndarray, usual: np.ndarray, edges: list[np.ndarray], bins: int) -> list[tuple[float, int, int, np.ndarray] | None]:
    """For each node the split that lowers the variance most: gain, input, cut, and (weight, total) of the left side."""
    inputs = len(usual)
    by_bin, total = sums[:, :, :-1].reshape(2, -1, inputs, bins).copy(), sums[:, :, -1]
    by_bin[:, :, np.arange(inputs), usual] = total[:, :, None] - by_bin.sum(axis=3)
    low = by_bin.cumsum(axis=3)[..., :-1]
    high = total[:, :, None, None] - low
    possible = (low[0] > 0.5) & (high[0] > 0.5) & (np.arange(bins - 1) < np.array([len(e) for e in edges])[:, None])
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (low[1] ** 2 / low[0] + high[1] ** 2 / high[0] - (total[1] ** 2 / total[0])[:, None, None]) / total[0][:, None, None]
    gain = np.where(possible, gain, 0.0).reshape(total.shape[1], -1)
    found = []
    for node, place in enumerate(gain.argmax(axis=1)):
        k, cut = divmod(int(place), bins - 1)
        found.append((float(gain[node, place]), k, cut, low[:, node, k, cut]) if gain[node, place] > 1e-9 else None)
    return found


def pack(rows: DataFrame, edges: list[np.ndarray], usual: np.ndarray, bins: int) -> RDD:
    """The rows (x, sign, weight) as blocks."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, len(usual))
            found = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], axis=1)
            row, k = np.nonzero(found != usual)
            codes = (k * bins + found[row, k]).astype(np.uint16 if len(usual) * bins <= 1 << 16 else np.uint32)
            sizes = np.bincount(row, minlength=len(x)).astype(np.uint16)
            sign, weight = batch.column(1).to_numpy().astype(np.int8), batch.column(2).to_numpy()
            block = Block(sizes, codes, sign, weight, np.zeros(len(x)), (0, 0))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

    def numbered(part: int, packed) -> Iterator[Block]:
        for k, row in enumerate(packed):
            block = pickle.loads(row.block)
            block.key = (part, k)
            yield block

    return rows.mapInArrow(blocks, "block binary").rdd.mapPartitionsWithIndex(numbered)


class Booster:
    """Grows trees for ``rows``; the first counts fully, each further one ``step_size`` times.

    Every tree is fitted to a random ``share`` of the rows, which depends on ``seed`` and the partitions of ``rows``.
    """

    def __init__(
        self, rows: DataFrame, features_col: str, label_col: str, weight_col: str, max_depth: int, step_size: float, share: float, bins: int, seed: int
    ):
        self.max_depth, self.step_size, self.share, self.bins, self.seed = max_depth, step_size, share, bins, seed
        self.trees: list[Tree] = []
        sign, weight = 2 * F.col(label_col).cast("double") - 1, F.col(weight_col).cast("double")
        rows = rows.select(vector_to_array(features_col).alias("x"), sign.alias("sign"), weight.alias("weight"))
        size = rows.count()
        if not size:
            raise ValueError("no rows to fit trees to")
        some = (rows.sample(EDGE_ROWS / size, seed) if size > EDGE_ROWS else rows).toArrow()
        x = some["x"].combine_chunks().flatten().to_numpy().reshape(some.num_rows, -1)
        self.edges = [bin_edges(column, some["weight"].to_numpy(), bins) for column in x.T]
        self.usual = np.array([np.bincount(np.searchsorted(e, column)).argmax() for e, column in zip(self.edges, x.T)])
        blocks = pack(rows, self.edges, self.usual, bins)
        self.blocks = blocks.coalesce(max(1, min(blocks.getNumPartitions(), size // TASK_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)
        self.before: RDD | None = None

    def weight(self, number: int) -> float:
        return self.step_size if number else 1.0

    def grow(self, count: int) -> None:
        """Add ``count`` trees."""
        for _ in range(count):
            tree = self._next_tree()
            before, self.before = self.before, self.blocks
            if before is not None:
                before.unpersist()
            self.blocks = with_tree(self.blocks, tree, self.weight(len(self.trees)), self.usual, self.bins, self.max_depth)
            self.trees.append(tree)
            if len(self.trees) % CHECKPOINT_TREES == 0:
                self.blocks.checkpoint()

    def close(self) -> None:
        for blocks in (self.before, self.blocks):
            if blocks is not None:
                blocks.unpersist()

    def _sums(self, tree: Tree, wanted: list[int], depth: int) -> np.ndarray:
        nodes, settings = np.array(wanted), (len(self.trees), self.usual, self.bins, depth, self.seed, self.share)

        def add_up(part: Iterator[Block]) -> Iterator[np.ndarray]:
            total = None
            for block in part:
                sums = level_sums(block, tree, nodes, *settings)
                total = sums if total is None else total + sums
            if total is not None:
                yield total

        return self.blocks.mapPartitions(add_up).treeReduce(np.add, 1 if self.blocks.getNumPartitions() <= DIRECT_SUMS else 2)

    def _next_tree(self) -> Tree:
        tree, root = Tree(), Tree()
        root.add(1, 0)
        level = {0: self._sums(root, [0], 0)[:, 0]}
        tree.add(*level[0][:, -1])
        for depth in range(1, self.max_depth + 1):
            pairs = []
            for node, split in zip(level, best_splits(np.stack(list(level.values()), axis=1), self.usual, self.edges, self.bins)):
                if split:
                    tree.gain[node], tree.feature[node], tree.cut[node], low = split
                    tree.threshold[node] = float(self.edges[tree.feature[node]][tree.cut[node]])
                    high = level[node][:, -1] - low
                    tree.left[node] = tree.add(*low)
                    tree.add(*high)
                    pairs.append((node, tree.left[node] + int(high[0] < low[0])))
            if not pairs or depth == self.max_depth:
                break
            # Only the smaller child of a node is summed up; the other one has the rest.
            sums, above, level = self._sums(tree, [small for _, small in pairs], depth), level, {}
            for k, (node, small) in enumerate(pairs):
                level[small] = sums[:, k]
                level[2 * tree.left[node] + 1 - small] = above[node] - sums[:, k]
        return tree


def with_tree(blocks: RDD, tree: Tree, weight: float, usual: np.ndarray, bins: int, depth: int) -> RDD:
    """The blocks with one more tree in their margins."""
    value = np.array(tree.value)

    def judged(block: Block) -> Block:
        rows = np.repeat(np.arange(len(block.sizes), dtype=np.int32), block.sizes)
        return replace(block, margin=block.margin + weight * value[leaves(block, rows, tree, usual, bins, depth)])

    return blocks.map(judged).persist(StorageLevel.MEMORY_AND_DISK)
