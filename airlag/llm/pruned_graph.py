"""Build and search a single shard's proximity graph, following Vamana (Subramanya et al., 2019).

Operations are vectorized, with one matrix row per node or query. Matrices of node ids use the
node count as a sentinel for empty slots.
"""

from dataclasses import dataclass

import numpy as np

ENTRY_NODES = 128
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class GraphSettings:
    """Graph build settings: maximum out-`degree`, candidate search width `build_beam` and pruning factor `alpha`."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2
    seed: int = 42


def rescale_to_float32(vectors: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Return float32 copies, centred and scaled identically so that squared distances do not underflow or overflow."""
    centre = np.median(vectors, axis=0)
    scale = np.median(np.abs(vectors - centre).max(axis=1)) or 1.0
    return [
        np.clip((matrix - centre) / scale, -1e15, 1e15).astype(np.float32)
        for matrix in (vectors, *others)
    ]


def _distinct(nodes: np.ndarray, sentinel: int) -> np.ndarray:
    """Sort and deduplicate the nodes in each row, right-padding with `sentinel`."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = sentinel
    return np.sort(nodes, axis=1)


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest nodes found for each query, and all nodes expanded during its search.

    Each beam entry packs the squared distance, node id and an "expanded" bit into one integer, so a
    single sort merges new nodes into the beam.
    """
    sentinel = len(points)
    empty_entry = (int(np.float32(np.inf).view(np.int32)) << 32) | (sentinel << 1) | 1
    edges = np.vstack([edges, np.full(edges.shape[1], sentinel, edges.dtype)])
    beams = np.full((len(queries), beam_width), empty_entry)
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = True
    active, expanded = np.arange(len(queries)), []
    candidates = np.tile(np.arange(min(ENTRY_NODES, sentinel)), (len(queries), 1))
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        rows = np.repeat(active, is_new.sum(axis=1))
        nodes = candidates[is_new]
        visited[rows, nodes] = True
        diffs = points.take(nodes, axis=0) - queries.take(rows, axis=0)
        entries = np.full(candidates.shape, empty_entry)
        entries[is_new] = (
            np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64) << 32
        ) | (nodes << 1)
        beam = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam_width]

        slots = np.argsort((beam & 1).astype(bool), axis=1, kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        selected = np.take_along_axis(beam, slots, axis=1)
        np.put_along_axis(beam, slots, selected | 1, axis=1)
        beams[active] = beam
        frontier = np.full((len(queries), slots.shape[1]), sentinel)
        frontier[active] = np.where(
            selected & 1, sentinel, (selected & 0xFFFFFFFF) >> 1
        )
        expanded.append(frontier)
        active = np.flatnonzero(frontier[:, 0] < sentinel)
        candidates = np.sort(
            edges[frontier[active]].reshape(
                len(active), frontier.shape[1] * edges.shape[1]
            ),
            axis=1,
        )
    return (beams & 0xFFFFFFFF) >> 1, np.hstack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
) -> np.ndarray:
    """Select up to `degree` neighbours for each node.

    Repeatedly keep the nearest candidate and drop those at least `alpha` times closer to it than to the node.
    """
    sentinel = len(points)
    rows = np.arange(len(nodes))
    candidates = _distinct(
        np.where(candidates == nodes[:, None], sentinel, candidates), sentinel
    )
    candidates = candidates[:, : (candidates < sentinel).sum(axis=1).max(initial=1)]
    diffs = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    sq_dists = np.einsum("ijk,ijk->ij", diffs, diffs)
    remaining_sq_dists = np.where(candidates < sentinel, sq_dists, np.inf)
    neighbours = np.full((len(nodes), degree), sentinel, np.int32)
    for slot in range(degree):
        nearest = remaining_sq_dists.argmin(axis=1)
        has_candidate = np.isfinite(remaining_sq_dists[rows, nearest])
        if not has_candidate.any():
            break
        neighbours[has_candidate, slot] = candidates[rows, nearest][has_candidate]
        sq_dists_to_nearest = (
            sq_dists
            + sq_dists[rows, nearest, None]
            - 2 * (diffs @ diffs[rows, nearest, :, None])[:, :, 0]
        )
        remaining_sq_dists[alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
        remaining_sq_dists[rows, nearest] = np.inf
    return neighbours


def _prune_rows(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
) -> None:
    edges[nodes] = len(points)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        edges[nodes[batch], :degree] = robust_prune(
            points, nodes[batch], candidates[batch], alpha, degree
        )


def _add_back_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, alpha: float, degree: int
) -> None:
    """Add reverse edges from the batch's neighbours. Rows have spare capacity and are pruned only on overflow."""
    sentinel, capacity = len(points), edges.shape[1]
    sources, slots = np.nonzero(edges[batch] < sentinel)
    destinations = edges[batch[sources], slots]
    order = np.argsort(destinations, kind="stable")
    nodes, offsets, counts = np.unique(
        destinations[order], return_index=True, return_counts=True
    )
    incoming = np.full((len(nodes), counts.max(initial=0)), sentinel, np.int32)
    rows = np.repeat(np.arange(len(nodes)), counts)
    incoming[rows, np.arange(len(rows)) - offsets[rows]] = batch[sources[order]]
    merged = _distinct(np.hstack([edges[nodes], incoming]), sentinel)
    edges[nodes] = merged[:, :capacity]
    has_overflow = (merged[:, capacity:] < sentinel).any(axis=1)
    _prune_rows(points, edges, nodes[has_overflow], merged[has_overflow], alpha, degree)


def insertion_order(points: np.ndarray, seed: int) -> np.ndarray:
    """Return point indices with the medoid first and the rest shuffled. The first few are the search entry points."""
    medoid = np.einsum("ij,ij->i", points, points).argmin()
    others = np.delete(np.arange(len(points)), medoid)
    return np.append(medoid, np.random.default_rng(seed).permutation(others))


def build_edges(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build out-edges for points already in `insertion_order`, using a strict pruning pass and then a relaxed one."""
    num_nodes, degree = len(points), settings.degree
    edges = np.full((num_nodes, degree + degree // 2), num_nodes, np.int32)
    for alpha in (1.0, settings.alpha):
        start = 0
        while start < num_nodes:
            # Nodes in the same batch cannot use each other's new edges, so start with small batches.
            batch = np.arange(
                start, min(start + min(max(start, ENTRY_NODES), _BATCH_SIZE), num_nodes)
            )
            _, expanded = beam_search(points, edges, points[batch], settings.build_beam)
            _prune_rows(
                points, edges, batch, np.hstack([expanded, edges[batch]]), alpha, degree
            )
            _add_back_edges(points, edges, batch, alpha, degree)
            start += len(batch)
    overfull_nodes = np.flatnonzero((edges[:, degree:] < num_nodes).any(axis=1))
    _prune_rows(
        points, edges, overfull_nodes, edges[overfull_nodes], settings.alpha, degree
    )
    return edges[:, :degree]
