"""Near-duplicate detection with SimHash, using a range join on the popcounts of fingerprint segments.

Each fingerprint maps to a point with one coordinate per segment: that segment's popcount. Flipping
one bit moves the point by one step, so Manhattan distance is a lower bound on Hamming distance.

The range join uses several grids. Boundaries between adjacent coordinate values are assigned colours
round-robin, and each grid omits the boundaries of `max_distance` colours. A path of that many steps
crosses at most that many colours, so its endpoints share a cell in some grid. Pairs within a cell are
filtered by Manhattan distance, then verified by the Hamming distance of their fingerprints.
"""

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airlag.functions.arithmetic import total
from airlag.llm.components import DisjointSets, connected_components
from airlag.llm.relational import salted_join_groups, deduplicate_by_id, stored
from airlag.llm.tasks import as_bytes, map_batches, map_shards
from airlag.operators.lookup import join_lookup

BITS = 64
HASH_SEED = 42
_SHARD_ROWS = 100_000
# A chunk of this size has few enough words for the per-bit vote counts to fit in 16 bits.
_CHUNK_BYTES = 1 << 16
_WHITE_SPACE_OR_END = re.compile(rb"\s|$")


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, one chunk of text at a time."""
    start, words, word_count = 0, [], 0
    while start < len(text):
        end = _WHITE_SPACE_OR_END.search(text, start + _CHUNK_BYTES).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        start = end
        word_count = word_count + len(chunk_words)
    if 0 < word_count < shingle_words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of the text's word shingles, with A-Z lowercased.

    A text with fewer than `shingle_words` words forms a single shingle; a text with no words hashes to zero.
    """
    votes = np.zeros(BITS, np.int64)
    for hashes in _shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, treating null text as empty."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        simhashes = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "fingerprint": simhashes}

    return map_batches(
        as_bytes(docs), fingerprint_batch, "doc_id long, fingerprint long", "text"
    )


def popcount_point(simhash: Column, segments: int) -> Column:
    """Replace each segment of the fingerprint with its popcount, encoded in unary.

    Each bit then indicates which side of a grid boundary the point is on, and the Hamming distance
    between two encoded points equals their Manhattan distance.
    """
    width = BITS // segments

    def encode_coordinate(shift: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(simhash, shift).bitwiseAND((1 << width) - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1, shift
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(encode_coordinate, range(0, BITS, width)),
    )


def grid_masks(colours: int, max_distance: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the boundaries that the grid keeps."""
    colour_combinations = combinations(range(colours), max_distance)
    masks = [
        sum(1 << bit for bit in range(BITS) if bit % colours not in omitted)
        for omitted in colour_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_tiles(shard: pa.Table, max_distance: int) -> dict:
    """Compare the points within each tile, and return at most one edge per point instead of every matching pair."""
    shard = shard.sort_by("tile")
    tiles, points, simhashes = (
        shard[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    nodes, node_indices = np.unique(shard["node"].to_numpy(), return_inverse=True)
    tile_ends = np.searchsorted(tiles.view(np.int64), tiles.view(np.int64), "right")
    disjoint_sets = DisjointSets(len(nodes))
    rows, offset = np.arange(len(tiles)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(simhashes[candidates] ^ simhashes[candidates + offset])
            <= max_distance
        ]
        disjoint_sets.merge(node_indices[verified], node_indices[verified + offset])
        offset += 1
    roots = nodes[disjoint_sets.roots(np.arange(len(nodes)))]
    return {"node": nodes[roots != nodes], "other": roots[roots != nodes]}


def _grid_links(
    nodes: DataFrame, max_distance: int, segments: int, colours: int, cell_rows: int
) -> DataFrame:
    """Return enough edges between the `node`s of distinct fingerprints to connect all pairs within `max_distance`."""
    masks = grid_masks(colours, max_distance)
    cell_ids = [
        F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(mask))
        for grid_id, mask in enumerate(masks)
    ]
    points = nodes.select(
        "node",
        "fingerprint",
        popcount_point(F.col("fingerprint"), segments).alias("point"),
    )
    points = stored(points, "popcount-points")
    cells = points.withColumn("cell", F.explode(F.array(*cell_ids)))

    # Split each oversized cell into blocks, and compare every pair of blocks in a separate tile.
    hot_cells = cells.groupBy("cell").count().filter(F.col("count") > cell_rows)
    hot_cells = stored(
        hot_cells.withColumn("parts", F.ceil(F.col("count") / cell_rows)),
        "crowded-cells",
    )
    num_blocks = F.coalesce("parts", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    tiles = (
        join_lookup(cells, hot_cells.drop("count"), ["cell"], spread_by="fingerprint")
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *points.columns,
            F.xxhash64(
                "cell", F.least(block_id, "met"), F.greatest(block_id, "met")
            ).alias("tile"),
        )
    )
    num_rows = (
        points.count() * len(masks)
        + hot_cells.agg(total(F.col("count") * (F.col("parts") - 1))).first()[0]
    )
    find_edges = partial(_link_tiles, max_distance=max_distance)
    return map_shards(
        tiles,
        find_edges,
        "node long, other long",
        "tile",
        max(math.ceil(num_rows / _SHARD_ROWS), 1),
    )


def fingerprint_components(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    segments: int = 32,
    colours: int = 6,
    cell_rows: int = 2048,
) -> DataFrame:
    """Add `component_id`: the smallest `doc_id` reachable over edges of Hamming distance at most `max_distance`.

    The other arguments only affect performance. More `colours` produce more grids with smaller cells,
    which helps on larger corpora. Cells with more than `cell_rows` points are split across tasks.
    """
    if segments < 2 or BITS % segments or not 0 <= max_distance < colours:
        raise ValueError(
            "segments must divide 64 into two or more, and colours must exceed max_distance"
        )
    fingerprints_df = stored(
        fingerprints_df.select("doc_id", "fingerprint"), "fingerprints"
    )
    nodes = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("group_size")
    )
    nodes = stored(nodes, "distinct-fingerprints")
    components = connected_components(
        _grid_links(nodes, max_distance, segments, colours, cell_rows)
    )
    node_components = nodes.join(components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "node")
    )
    doc_components = salted_join_groups(
        fingerprints_df,
        stored(node_components, "fingerprint-classes"),
        "fingerprint",
        F.col("doc_id"),
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **grid_options: int
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` per document; `grid_options` are passed to `fingerprint_components`.

    Null and blank texts have a fingerprint of zero and are matched like any other. A bit with tied votes is
    zero. Rows with a null id are dropped, rows are deduplicated by id, and empty input produces empty output.
    """
    fingerprints_df = fingerprints(
        deduplicate_by_id(docs.select("doc_id", "text")), shingle_words
    )
    return fingerprint_components(fingerprints_df, max_distance, **grid_options)
