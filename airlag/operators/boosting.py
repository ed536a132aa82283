"""Gradient boosting for large training sets, using one Spark job per tree.

Rows are binned once and cached as columnar blocks. In each pass, tasks build histograms of the
residuals by tree node and bin, and splits are chosen from those histograms. Training is pipelined:
each tree grows one level behind the previous one. A tree's last splits and leaf values therefore use
residuals from all earlier trees, while its root uses those from all but the last `depth - 1`.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Histograms double in size with each level; any deeper and they would be larger than the input rows.
MAX_DEPTH = 8

_BLOCK_TYPES = {
    "bins": np.uint8,
    "label": np.float32,
    "weight": np.float32,
    "draw": np.uint32,
}
_QUANTILES_PER_PARTITION = 4 * BINS + 1
# The mean weight is scaled to this value. Summing integers makes the result independent of order.
_FIXED_POINT_SCALE = 1 << 20
_MAX_EXACT_FLOAT_INT = 1 << 53
_MAX_BATCHED_LEVELS = 3
# Histogram subtraction pays off once a node holds this share of rows. A strided sample picks the node.
_DOMINANT_BIN_SHARE = 0.3
_DOMINANT_BIN_SAMPLE_STRIDE = 97
_TREES_PER_CACHE = 10
_TREES_PER_CHECKPOINT = 150
_MAX_DIRECT_REDUCE_TASKS = 64
_SCORED_AT_ONCE = 50_000

Block = dict[str, np.ndarray]


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Uses log loss on 0/1 labels if `classify` is set, otherwise squared error."""

    classify: bool
    trees: int
    depth: int
    learning_rate: float
    subsample: float
    feature_share: float
    min_leaf_rows: int
    seed: int


@dataclass
class Tree:
    """A decision tree. Each level maps its split nodes to a feature and the last bin that goes left.

    Node n has children 2n and 2n + 1; an unsplit node sends all its rows to the left child.
    Once the tree is finished, `totals` holds each leaf's row count, weight and weighted residual.
    """

    number: int
    weight: float
    levels: list[dict[int, tuple[int, int]]] = field(default_factory=list)
    totals: np.ndarray | None = None

    def nodes_of(
        self,
        bins: np.ndarray,
        split_cache: dict[tuple[int, int], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return each row's node below the last level. Trees applied to the same rows can share `split_cache`.

        Row sets are stored as bitmaps, so each level takes only a few operations on short arrays.
        """
        num_rows = bins.shape[1]
        split_cache = {} if split_cache is None else split_cache
        nodes = np.zeros(num_rows, np.uint8)
        node_masks = np.full((1, (num_rows + 7) // 8), 255, np.uint8)
        for splits in self.levels:
            child_masks = np.zeros((2 * len(node_masks), node_masks.shape[1]), np.uint8)
            left, right = child_masks[::2], child_masks[1::2]
            for node, split in splits.items():
                if split not in split_cache:
                    split_cache[split] = np.packbits(
                        bins[split[0]] > np.uint8(split[1])
                    )
                right[node] = split_cache[split]
            right &= node_masks
            np.bitwise_xor(node_masks, right, out=left)
            nodes += nodes
            nodes += np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
            node_masks = child_masks
        return nodes


def _feature_columns(rows: pa.Table) -> np.ndarray:
    return (
        rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T
    )


def _assign_bins(columns: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(list(map(np.searchsorted, bin_edges, columns)), np.uint8)


def _compute_bin_edges(examples: DataFrame) -> list[np.ndarray]:
    """Compute roughly equal-frequency bin edges for each feature from per-partition quantiles."""

    def compute_partition_quantiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            columns = np.sort(_feature_columns(pa.Table.from_batches(batch_list)))
            ranks = np.linspace(
                0, columns.shape[1] - 1, _QUANTILES_PER_PARTITION
            ).astype(int)
            yield pa.record_batch({"features": columns[:, ranks].T.tolist()})

    bin_edges = []
    for samples in _feature_columns(
        examples.mapInArrow(
            compute_partition_quantiles, "features array<double>"
        ).toArrow()
    ):
        values = np.unique(samples)
        lower_indices = np.arange(len(values) - 1)
        if len(values) > BINS:
            quantiles = np.quantile(samples, np.arange(1, BINS) / BINS, method="lower")
            lower_indices = np.unique(
                np.searchsorted(values, quantiles).clip(max=lower_indices[-1])
            )
        bin_edges.append((values[lower_indices] + values[lower_indices + 1]) / 2)
    return bin_edges


def _build_blocks(examples: DataFrame, bin_edges: Sequence[np.ndarray]) -> RDD:
    """Bin the rows and repartition them evenly across cores, in blocks the size of an input partition."""
    num_tasks = min(
        examples.rdd.getNumPartitions(),
        examples.sparkSession.sparkContext.defaultParallelism,
    )

    def bin_and_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            bins = _assign_bins(_feature_columns(table), bin_edges).T
            columns = {
                "bins": bins,
                **{
                    name: table[name].to_numpy() for name in ("label", "weight", "draw")
                },
            }
            for task in range(min(num_tasks, len(table))):
                shard = {
                    name: [columns[name][task::num_tasks].astype(dtype).tobytes()]
                    for name, dtype in _BLOCK_TYPES.items()
                }
                yield pa.record_batch({"task": pa.array([task], pa.int32()), **shard})

    def assemble_blocks(shards: Iterator[Row]) -> Iterator[Block]:
        while chunk := list(islice(shards, num_tasks)):
            block = {
                name: np.frombuffer(b"".join(row[name] for row in chunk), dtype)
                for name, dtype in _BLOCK_TYPES.items()
            }
            bins = np.ascontiguousarray(block["bins"].reshape(-1, len(bin_edges)).T)
            yield block | {"bins": bins, "margin": np.zeros_like(block["label"])}

    weight = F.greatest(
        F.rint(
            F.col("weight")
            * (_FIXED_POINT_SCALE / examples.agg(F.avg("weight")).first()[0])
        ),
        F.lit(1.0),
    )
    schema = ", ".join(["task int", *(f"{name} binary" for name in _BLOCK_TYPES)])
    shards_df = examples.withColumn("weight", weight).mapInArrow(bin_and_shard, schema)
    return shards_df.repartitionById(num_tasks, "task").rdd.mapPartitions(
        assemble_blocks
    )


def _update_margins(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with the predictions of the finished `trees` added to its margins."""
    margin, split_cache = block["margin"].copy(), {}
    for tree in trees:
        _, weight, residual = tree.totals
        leaf_values = (tree.weight * residual / weight.clip(1)).astype(margin.dtype)
        margin += leaf_values.take(tree.nodes_of(block["bins"], split_cache))
    return block | {"margin": margin}


def _residuals(block: Block, classify: bool, first: bool) -> np.ndarray:
    """Return the labels for the first tree and the negative loss gradient for later trees, as in Spark ML."""
    label = 2 * block["label"] - 1 if classify else block["label"]
    if first:
        return label
    return 2 * (label - (np.tanh(block["margin"]) if classify else block["margin"]))


def chance(seed: int, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_ids])


def row_random_values(tree: Tree, block: Block, seed: int) -> np.ndarray:
    """Return a reproducible random 32-bit value per row for this tree."""
    multiplier, increment = (
        chance(seed, tree.number).integers(2**32, size=2, dtype=np.uint32) | 1
    )
    return block["draw"] * multiplier + increment


def _batch_trees(growing: Sequence[Tree]) -> list[list[Tree]]:
    """Group trees into histogram batches, deepest first. Only shallow trees have few enough nodes to share one."""
    shallow = [tree for tree in growing if len(tree.levels) < _MAX_BATCHED_LEVELS]
    return [[tree] for tree in growing[: len(growing) - len(shallow)]] + (
        [shallow] if shallow else []
    )


def _row_count_unit(block: Block) -> float:
    """Return a power of two above the block's total weight. Adding it to each weight packs a row count into sums."""
    return 2.0 ** math.frexp(block["weight"].sum(dtype=float))[1]


def _split_for_exact_sums(block: Block) -> Iterator[Block]:
    """Split the block until each chunk's row count and total weight fit exactly in a single float."""
    num_rows = len(block["weight"])
    if (num_rows + 1) * _row_count_unit(block) <= _MAX_EXACT_FLOAT_INT:
        yield block
        return
    for half in (slice(num_rows // 2), slice(num_rows // 2, None)):
        yield from _split_for_exact_sums(
            {name: column[..., half] for name, column in block.items()}
        )


def _node_sums(
    nodes: np.ndarray, count: int, pairs: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum `values` by node, feature and bin, for `count` nodes and the features in `pairs`."""
    # Reuse one joint histogram buffer for all pairs so it stays in the CPU cache.
    joint = np.empty((count, BINS, BINS), complex)
    sums = np.empty((count, len(pairs), 2, BINS), complex)
    offsets = nodes * np.min_scalar_type(joint.size).type(BINS**2)
    flat_indices = np.empty(len(nodes), np.intp)
    ones = np.ones(BINS, complex)
    for pair_index, pair in enumerate(pairs):
        joint.fill(0)
        np.add.at(joint.reshape(-1), np.add(offsets, pair, out=flat_indices), values)
        sums[:, pair_index, 0], sums[:, pair_index, 1] = joint @ ones, ones @ joint
    return sums.reshape(count, -1, BINS)


def _block_histograms(
    block: Block, plan: Boosting, features: np.ndarray, growing: Sequence[Tree]
) -> np.ndarray:
    """Compute one block's contribution to `_compute_histograms`.

    Features are aggregated in pairs using joint histograms, which halves the work per row. Likewise,
    each batch of trees is aggregated once over its node combinations. Count, weight and residual are
    packed into one complex number. Rows outside a tree's subsample go to an extra, final node.
    All batches have the same total, so after the first a dominant node is derived by subtraction.
    """
    bins = block["bins"]
    weight = block["weight"]
    count_unit = _row_count_unit(block)
    values = np.empty(len(weight), complex)
    values.real = weight.astype(float) + count_unit
    values.imag = np.rint(
        weight * _residuals(block, plan.classify, growing[0].number == 0)
    )
    pairs = bins[features[::2]].astype(np.uint16) * BINS
    pairs[: len(features) // 2] += bins[features[1::2]]

    tree_histograms, total = [], None
    for batch in reversed(_batch_trees(growing)):
        sizes = [(1 << len(tree.levels)) + 1 for tree in batch]
        nodes = np.zeros(len(weight), np.uint8)
        for tree, size in zip(batch, sizes):
            out_of_bag = row_random_values(tree, block, plan.seed) >= int(
                plan.subsample * 2**32
            )
            nodes = nodes * size + np.maximum(
                tree.nodes_of(bins), out_of_bag * np.uint8(size - 1)
            )
        dominant_node = int(np.bincount(nodes[::_DOMINANT_BIN_SAMPLE_STRIDE]).argmax())
        in_other_node = nodes != dominant_node
        if total is None or np.count_nonzero(in_other_node) > (
            1 - _DOMINANT_BIN_SHARE
        ) * len(nodes):
            sums = _node_sums(nodes, math.prod(sizes), pairs, values)
            total = sums.sum(axis=0)
        else:
            indices = np.flatnonzero(in_other_node)
            sums = _node_sums(
                nodes.take(indices),
                math.prod(sizes),
                pairs.take(indices, axis=1),
                values.take(indices),
            )
            sums[dominant_node] = total - sums.sum(axis=0)
        joint, axes = sums.reshape(*sizes, -1, BINS), range(len(sizes))
        tree_histograms[:0] = [
            joint.sum(axis=tuple(other for other in axes if other != axis))[:-1]
            for axis in axes
        ]
    sums = np.concatenate(tree_histograms)[:, : len(features)]
    counts = np.floor(sums.real / count_unit)
    return np.stack([counts, sums.real - counts * count_unit, sums.imag])


def _compute_histograms(
    blocks: Iterable[Block],
    plan: Boosting,
    features: int,
    recent: Sequence[Tree],
    growing: Sequence[Tree],
    implied: Sequence[int] = (),
) -> Iterator[np.ndarray]:
    """Yield row count, weight and weighted residual by open node in `growing`, feature and bin (0 if `implied`)."""
    direct_features = np.setdiff1d(np.arange(features), implied)
    num_nodes = sum(1 << len(tree.levels) for tree in growing)
    chunks = (
        chunk
        for block in blocks
        for chunk in _split_for_exact_sums(_update_margins(block, recent))
    )
    histograms = np.zeros((3, num_nodes, features, BINS))
    histograms[:, :, direct_features] = sum(
        _block_histograms(chunk, plan, direct_features, growing) for chunk in chunks
    )
    yield histograms


def _bin_cooccurrence(blocks: Iterable[Block], features: int) -> Iterator[np.ndarray]:
    """Yield a mask of the bin combinations that occur in at least one row, for every pair of features."""
    cooccurrence = np.zeros((features, features, BINS**2), bool)
    for block in blocks:
        for feature_a, offsets in enumerate(block["bins"].astype(np.intp) * BINS):
            for feature_b in range(feature_a, features):
                cooccurrence[feature_a, feature_b][
                    offsets + block["bins"][feature_b]
                ] = True
    cooccurrence = cooccurrence.reshape(features, features, BINS, BINS)
    yield cooccurrence | cooccurrence.transpose(1, 0, 3, 2)


def _implied_features(blocks: RDD, features: int) -> dict[int, tuple[int, np.ndarray]]:
    """Find features whose bin is functionally dependent on another feature's, such as season on month.

    Each maps to its finest-grained source feature and the matrix that derives its histogram from the source's.
    """
    cooccurrence = blocks.mapPartitions(
        partial(_bin_cooccurrence, features=features)
    ).reduce(np.logical_or)
    determines = cooccurrence.sum(axis=3).max(axis=2) == 1
    bins_used = cooccurrence[:, 0].any(axis=2).sum(axis=1)
    sources = (determines * bins_used[:, None]).argmax(axis=0).tolist()
    return {
        feature: (source, cooccurrence[source, feature])
        for feature, source in enumerate(sources)
        if source != feature
    }


def explained_sum_of_squares(totals: np.ndarray) -> np.ndarray:
    """Return the part of a node's sum of squared residuals that is explained by its mean."""
    return totals[2] ** 2 / np.maximum(totals[1], 1)


def add_level(
    tree: Tree,
    sums: np.ndarray,
    depth: int,
    min_leaf_rows: int,
    feature_mask: np.ndarray | bool = True,
) -> None:
    """Split each open node to maximize variance reduction, using only the features in its `feature_mask`."""
    num_nodes = sums.shape[1]
    left = sums.cumsum(axis=3)
    parent = left[:, :, :1, -1:]
    right = parent - left
    is_valid = feature_mask & (np.minimum(left[0], right[0]) >= min_leaf_rows)
    gains = np.where(
        is_valid,
        explained_sum_of_squares(left)
        + explained_sum_of_squares(right)
        - explained_sum_of_squares(parent),
        0,
    )

    splits, totals = {}, np.zeros((3, 2 * num_nodes))
    totals[:, ::2] = parent[:, :, 0, 0]
    for node in range(num_nodes):
        feature, split_bin = divmod(int(gains[node].argmax()), BINS)
        if gains[node, feature, split_bin] > 0 and (
            not tree.levels or node // 2 in tree.levels[-1]
        ):
            splits[node] = feature, split_bin
            totals[:, 2 * node], totals[:, 2 * node + 1] = (
                left[:, node, feature, split_bin],
                right[:, node, feature, split_bin],
            )
    tree.levels.append(splits)
    if len(tree.levels) == depth:
        tree.totals = totals


def _cache_blocks(blocks: RDD, checkpoint: bool) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if checkpoint:
        blocks.checkpoint()
    blocks.count()
    return blocks


def bin_examples(examples: DataFrame) -> tuple[RDD, list[np.ndarray]]:
    """Return cached blocks of binned examples and each feature's bin edges. The caller must unpersist the blocks."""
    bin_edges = _compute_bin_edges(examples)
    return _cache_blocks(_build_blocks(examples, bin_edges), checkpoint=True), bin_edges


def sum_arrays(sums: RDD) -> np.ndarray:
    return sums.treeReduce(
        np.add, 1 if sums.getNumPartitions() <= _MAX_DIRECT_REDUCE_TASKS else 2
    )


def fit_boosted_trees(
    examples: DataFrame, plan: Boosting, overlap: bool = True
) -> tuple[list[Tree], list[np.ndarray]]:
    """Fit gradient-boosted trees on all `examples` and return them with each feature's bin edges.

    The examples must be materialized in similarly distributed partitions that fit in task memory.
    Each row has a `label`, a `weight`, a `features` array and a random 32-bit `draw` used for per-tree
    subsampling. Without `overlap`, trees are trained sequentially, using one job per level.
    """
    if not 1 <= plan.depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be within 1-{MAX_DEPTH}, not {plan.depth}")
    rates = (plan.learning_rate, plan.subsample, plan.feature_share)
    if min(plan.trees, plan.min_leaf_rows) < 1 or not all(
        0 < rate <= 1 for rate in rates
    ):
        raise ValueError(
            f"counts must be positive, and rates and shares above 0 and at most 1, unlike in {plan}"
        )
    blocks, bin_edges = bin_examples(examples)
    finished, recent, growing = [], [], []
    try:
        implied = _implied_features(blocks, len(bin_edges))
        histogram_fn = partial(
            _compute_histograms,
            plan=plan,
            features=len(bin_edges),
            implied=list(implied),
        )
        while len(finished) < plan.trees:
            if len(recent) == _TREES_PER_CACHE:
                stale_blocks, checkpoint = (
                    blocks,
                    len(finished) % _TREES_PER_CHECKPOINT == 0,
                )
                blocks, recent = (
                    _cache_blocks(
                        blocks.map(partial(_update_margins, trees=recent)), checkpoint
                    ),
                    [],
                )
                stale_blocks.unpersist()
            tree_index = len(finished) + len(growing)
            # The first tree has full weight and changes every residual, so it is not pipelined.
            if tree_index < plan.trees and (not growing or overlap and finished):
                growing.append(
                    Tree(tree_index, plan.learning_rate if tree_index else 1.0)
                )
            histograms = sum_arrays(
                blocks.mapPartitions(
                    partial(histogram_fn, recent=recent, growing=growing)
                )
            )
            for feature, (source, bin_mapping) in implied.items():
                histograms[:, :, feature] = histograms[:, :, source] @ bin_mapping
            for tree in growing:
                num_nodes = 1 << len(tree.levels)
                tree_histograms, histograms = np.split(histograms, [num_nodes], axis=1)
                feature_ranks = (
                    chance(plan.seed, tree.number, num_nodes)
                    .random((num_nodes, len(bin_edges), 1))
                    .argsort(axis=1)
                )
                add_level(
                    tree,
                    tree_histograms,
                    plan.depth,
                    plan.min_leaf_rows,
                    feature_ranks < np.ceil(plan.feature_share * len(bin_edges)),
                )
            if growing[0].totals is not None:
                finished.append(growing.pop(0))
                recent.append(finished[-1])
    finally:
        blocks.unpersist()
    return finished, bin_edges


def predict_margins(
    trees: Sequence[Tree], bin_edges: Sequence[np.ndarray], features: Column
) -> Column:
    """Return the weighted sum of leaf values for each feature array, scoring one block at a time."""

    def score_block(chunks: Sequence[pa.Array]) -> pa.Array:
        columns = _feature_columns(pa.table({"features": pa.chunked_array(chunks)}))
        block = {
            "bins": _assign_bins(columns, bin_edges),
            "margin": np.zeros(columns.shape[1]),
        }
        return pa.array(_update_margins(block, trees)["margin"])

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for vectors in filter(len, batches):
            buffer.append(vectors)
            if sum(map(len, buffer)) >= _SCORED_AT_ONCE:
                yield score_block(buffer)
                buffer = []
        if buffer:
            yield score_block(buffer)

    return score_batches(features)
