"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

Based on Malkov and Yashunin (2018), but inserts and searches run in batches of hundreds so that
NumPy can vectorize them. Vectors arrive in random order, so snapshots of the graph over the first
1/16, 1/256 and so on of them serve as the upper layers.

Near-identical vectors would fill one another's neighbour lists and trap a search. A vector very
close to an existing node is therefore not inserted. It becomes a *follower* of that node, its
*leader*, and is retrieved through it.
"""

from dataclasses import dataclass

import numpy as np

FOLLOWER_COSINE_THRESHOLD = 0.98
MAX_DEGREE = 32

_LINKS_PER_INSERT = MAX_DEGREE // 2
_LAYER_RATIO = 16
_EF_CONSTRUCTION = 32
_EF_UPPER_LAYERS = 4
_INSERT_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_NO_NODE = -1
_SENTINEL_COSINE = np.float32(-2)

SearchResult = tuple[np.ndarray, np.ndarray]


def _select_top_k(nodes: np.ndarray, cosines: np.ndarray, count: int) -> SearchResult:
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


@dataclass
class SmallWorld:
    """An HNSW index: vectors, their leaders, and per-layer neighbour lists, bottom layer first."""

    vectors: np.ndarray
    leaders: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build an index from one or more float32 unit vectors, which must be in random order."""
        base_layer = np.full((len(vectors), MAX_DEGREE), _NO_NODE, np.int32)
        graph = cls(vectors, np.arange(len(vectors)), [base_layer])
        layer_sizes = {len(vectors) // _LAYER_RATIO**level for level in range(8)}
        start = 1
        while start < len(vectors):
            if start in layer_sizes:
                graph.layers.insert(1, base_layer[:start].copy())
            stop = min(
                2 * start,
                start + _INSERT_BATCH_SIZE,
                *(n for n in layer_sizes if n > start),
            )
            graph._insert(np.arange(start, stop))
            start = stop
        return graph

    def search(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> SearchResult:
        """Return each query's ``beam`` approximate nearest neighbours and cosine similarities.

        Missing results are padded with node -1 and similarity -2. ``hints`` optionally gives one
        extra bottom-layer entry point per query.
        """
        entries = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers[1:]):
            entries, _ = self._search_layer(layer, queries, entries, _EF_UPPER_LAYERS)
        if hints is not None:
            entries = np.column_stack(
                [hints, np.where(entries == hints[:, None], _NO_NODE, entries)]
            )
        return self._search_layer(self.layers[0], queries, entries[:, :beam], beam)

    def search_wider(
        self, query: np.ndarray, nodes: np.ndarray, thresholds: np.ndarray, beam: int
    ) -> np.ndarray:
        """Search from ``nodes`` for nodes whose similarity to ``query`` meets their own threshold.

        The beam width grows by two for each match, so matches never saturate the beam.
        """
        visited, expanded = np.zeros((2, len(self.vectors) + 1), bool)
        visited[nodes] = visited[_NO_NODE] = True
        cosines = self.vectors[nodes] @ query
        while True:
            is_match = cosines >= thresholds[nodes]
            width = min(len(nodes), beam + 2 * is_match.sum())
            nearest = nodes[np.argpartition(-cosines, width - 1)[:width]]
            if expanded[nearest].all():
                return nodes[is_match]
            is_candidate = np.zeros_like(visited)
            is_candidate[self.layers[0][nearest[~expanded[nearest]]]] = True
            new_nodes = np.flatnonzero(is_candidate & ~visited)
            expanded[nearest] = visited[new_nodes] = True
            nodes = np.append(nodes, new_nodes)
            cosines = np.append(cosines, self.vectors[new_nodes] @ query)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, _SENTINEL_COSINE, cosines)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> SearchResult:
        """Beam-search one layer, expanding each query's best unexpanded nodes until none remain."""
        nodes = np.pad(
            entries, ((0, 0), (0, beam - entries.shape[1])), constant_values=_NO_NODE
        )
        cosines = self._cosines(queries, nodes)
        frontier = cosines.copy()
        # Tag visited nodes with their candidate slot to deduplicate candidates within a step.
        # The last column absorbs _NO_NODE padding.
        visited = np.zeros((len(queries), len(layer) + 1), np.uint8)
        np.put_along_axis(visited, nodes, 1, 1)
        visited[:, _NO_NODE] = 1
        step_size = min(_EXPANDED_PER_STEP, max(1, beam // 4))
        slots = np.arange(1, step_size * MAX_DEGREE + 1, dtype=np.uint8)
        while len(active := np.flatnonzero(frontier.max(axis=1) > _SENTINEL_COSINE)):
            rows = active[:, None]
            to_expand = np.argpartition(-frontier[active], step_size - 1, axis=1)[
                :, :step_size
            ]
            frontier[rows, to_expand] = _SENTINEL_COSINE
            candidates = layer[nodes[rows, to_expand]].reshape(len(active), -1)
            is_new = visited[rows, candidates] == 0
            visited[rows, candidates] = slots
            candidates = np.where(
                is_new & (visited[rows, candidates] == slots), candidates, _NO_NODE
            )
            new_cosines = self._cosines(queries[active], candidates)
            top_k = np.argpartition(
                -np.hstack([cosines[active], new_cosines]), beam - 1, axis=1
            )[:, :beam]
            for state, update in (
                (nodes, candidates),
                (cosines, new_cosines),
                (frontier, new_cosines),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], update]), top_k, 1
                )
        return nodes, cosines

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, count: int
    ) -> SearchResult:
        """Select the top neighbours, pruning any closer to a selected one than to the base node."""
        nodes, cosines = _select_top_k(nodes, cosines, MAX_DEGREE + _LINKS_PER_INSERT)
        vectors = self.vectors.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        selected = cosines > _SENTINEL_COSINE
        for rank in range(nodes.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, [rank]] & dominates[:, rank, rank + 1 :]
            )
        return _select_top_k(
            np.where(selected, nodes, _NO_NODE),
            np.where(selected, cosines, _SENTINEL_COSINE),
            count,
        )

    def _insert(self, batch: np.ndarray) -> None:
        nodes, cosines = _select_top_k(
            *self.search(self.vectors[batch], _EF_CONSTRUCTION), _EF_CONSTRUCTION
        )
        pairwise = self.vectors[batch] @ self.vectors[batch].T
        pairwise[np.triu_indices(len(batch))] = _SENTINEL_COSINE
        is_leader = cosines[:, 0] < FOLLOWER_COSINE_THRESHOLD
        self.leaders[batch[~is_leader]] = nodes[~is_leader, 0]
        for row in np.flatnonzero(
            is_leader & (pairwise.max(axis=1) >= FOLLOWER_COSINE_THRESHOLD)
        ):
            if len(
                close_leaders := batch[
                    is_leader & (pairwise[row] >= FOLLOWER_COSINE_THRESHOLD)
                ]
            ):
                is_leader[row], self.leaders[batch[row]] = False, close_leaders[0]
        new_nodes = batch[is_leader]
        nodes = np.hstack([nodes[is_leader], np.tile(new_nodes, (len(new_nodes), 1))])
        cosines = np.hstack(
            [cosines[is_leader], pairwise[np.ix_(is_leader, is_leader)]]
        )
        neighbours, cosines = self._diverse(nodes, cosines, _LINKS_PER_INSERT)
        self.layers[0][new_nodes, :_LINKS_PER_INSERT] = neighbours
        rows, slots = np.nonzero(neighbours != _NO_NODE)
        self._link_back(neighbours[rows, slots], new_nodes[rows], cosines[rows, slots])

    def _link_back(
        self, targets: np.ndarray, sources: np.ndarray, cosines: np.ndarray
    ) -> None:
        """Add reverse edges and prune neighbour lists that exceed ``MAX_DEGREE``."""
        order = np.lexsort((-cosines, targets))
        nodes, offsets, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        adjacency = np.pad(
            self.layers[0][nodes],
            ((0, 0), (0, _LINKS_PER_INSERT)),
            constant_values=_NO_NODE,
        )
        slot = (
            (adjacency != _NO_NODE).sum(axis=1)[row]
            + np.arange(len(order))
            - offsets[row]
        )
        in_bounds = slot < adjacency.shape[1]
        adjacency[row[in_bounds], slot[in_bounds]] = sources[order][in_bounds]
        overflows = adjacency[:, MAX_DEGREE] != _NO_NODE
        similarities = self._cosines(
            self.vectors[nodes[overflows]], adjacency[overflows]
        )
        adjacency[overflows, :MAX_DEGREE], _ = self._diverse(
            adjacency[overflows], similarities, MAX_DEGREE
        )
        self.layers[0][nodes] = adjacency[:, :MAX_DEGREE]
