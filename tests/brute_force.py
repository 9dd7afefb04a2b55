"""Single-machine reference implementations that operate on lists of ``(src, dst, is_friend)``."""

from collections import Counter, defaultdict
from itertools import accumulate, count
from statistics import fmean

import numpy as np


def signed_pairs(edges):
    pairs = {}
    for src, dst, is_friend in edges:
        if src != dst:
            pairs[src, dst] = pairs.get((src, dst), True) and bool(is_friend)
    return pairs


def signed_links(edges):
    return signed_pairs(
        (min(src, dst), max(src, dst), sign) for src, dst, sign in edges
    )


def friend_arcs(edges):
    return {(src, dst) for src, dst, is_friend in edges if is_friend and src != dst}


def all_vertices(vertices, edges):
    return {*vertices, *(vertex for src, dst, _ in edges for vertex in (src, dst))}


def successors(arcs):
    adjacency = defaultdict(set)
    for src, dst in arcs:
        adjacency[src].add(dst)
    return dict(adjacency)


def neighbours(links):
    return successors([*links, *((b, a) for a, b in links)])


def bfs_distances(source, adjacency):
    """Return the hop distance from ``source`` to each reachable vertex, in BFS order."""
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def strong_components(vertices, arcs):
    """Return the vertex set of each strongly connected component, using Kosaraju's algorithm."""
    out_adj = successors(arcs)
    in_adj = successors((dst, src) for src, dst in arcs)
    postorder, visited = [], set()
    for root in vertices:
        stack = [] if root in visited else [(root, iter(out_adj.get(root, ())))]
        visited.add(root)
        while stack:
            neighbour = next(
                (vertex for vertex in stack[-1][1] if vertex not in visited), None
            )
            if neighbour is None:
                postorder.append(stack.pop()[0])
            else:
                visited.add(neighbour)
                stack.append((neighbour, iter(out_adj.get(neighbour, ()))))
    components, assigned = [], set()
    for root in reversed(postorder):
        if root not in assigned:
            members = [root]
            assigned.add(root)
            for vertex in members:
                discovered = in_adj.get(vertex, set()) - assigned
                assigned |= discovered
                members.extend(discovered)
            components.append(set(members))
    return components


def component_rows(components):
    labelled = [(min(members), members) for members in components]
    return [
        (vertex, label, len(members))
        for label, members in labelled
        for vertex in members
    ]


def component_balance(edges):
    links = signed_links(edges)
    adjacency = neighbours(links)
    rows, side = [], {}
    for root in sorted(adjacency):
        if root in side:
            continue
        side[root], members = False, [root]
        for u in members:
            for v in adjacency[u]:
                if v not in side:
                    side[v] = side[u] == links[min(u, v), max(u, v)]
                    members.append(v)
        signs = {(a, b): links[a, b] for a in members for b in adjacency[a] if a < b}
        balanced = all(
            (side[a] == side[b]) == is_friend for (a, b), is_friend in signs.items()
        )
        side_size = sum(side[u] for u in members)
        minority_size = min(side_size, len(members) - side_size) if balanced else None
        rows.append(
            (
                root,
                len(members),
                len(signs),
                len(signs) - sum(signs.values()),
                balanced,
                minority_size,
            )
        )
    return rows


def signed_rank(vertices, pairs, damping=0.85):
    """Return ``(id, trust, distrust)`` rows, using power iteration on the signed random walk."""
    ids = sorted(vertices)
    index_of = {vertex: index for index, vertex in enumerate(ids)}
    src, dst = (
        np.array([index_of[pair[end]] for pair in pairs], dtype=int) for end in (0, 1)
    )
    is_friend = np.array(list(pairs.values()), dtype=bool)
    edge_prob = damping / np.bincount(src, minlength=len(ids))[src]
    trust, distrust = np.full(len(ids), 1 / len(ids)), np.zeros(len(ids))
    for _ in range(300):
        trust, distrust = (
            np.bincount(
                dst, edge_prob * np.where(is_friend, same[src], opposite[src]), len(ids)
            )
            for same, opposite in ((trust, distrust), (distrust, trust))
        )
        trust = trust + (1 - trust.sum() - distrust.sum()) / len(ids)
    return list(zip(ids, trust.tolist(), distrust.tolist()))


def hubs_and_authorities(arcs, iterations):
    hub = {vertex: 1.0 for arc in arcs for vertex in arc}
    for _ in range(iterations):
        authority = dict.fromkeys(hub, 0.0)
        for src, dst in arcs:
            authority[dst] += hub[src]
        hub = dict.fromkeys(hub, 0.0)
        for src, dst in arcs:
            hub[src] += authority[dst]
        for scores in (hub, authority):
            total = sum(scores.values())
            scores.update({vertex: score / total for vertex, score in scores.items()})
    return [(vertex, hub[vertex], authority[vertex]) for vertex in hub]


def fairness_and_goodness(pairs):
    """Return ``(fairness, goodness)`` for each vertex, after enough iterations to converge."""
    outgoing = defaultdict(dict)
    incoming = defaultdict(dict)
    for (src, dst), is_friend in pairs.items():
        outgoing[src][dst] = incoming[dst][src] = 1 if is_friend else -1
    fairness = dict.fromkeys(outgoing, 1.0)
    goodness = {}
    for _ in range(50):
        for v, signs in incoming.items():
            goodness[v] = fmean(fairness[u] * sign for u, sign in signs.items())
        for v, signs in outgoing.items():
            fairness[v] = (
                1 - fmean(abs(sign - goodness[u]) for u, sign in signs.items()) / 2
            )
    return {v: (fairness.get(v), goodness.get(v)) for v in {*outgoing, *incoming}}


def core_numbers(adjacency):
    """Compute the k-core decomposition by repeatedly removing the lowest-degree vertices."""
    degrees = {vertex: len(adjacent) for vertex, adjacent in adjacency.items()}
    cores, k = {}, 0
    while degrees:
        k = max(k, min(degrees.values()))
        for vertex in [vertex for vertex, degree in degrees.items() if degree <= k]:
            cores[vertex] = k
            del degrees[vertex]
            for neighbour in adjacency[vertex]:
                if neighbour in degrees:
                    degrees[neighbour] -= 1
    return cores


def modularity(links, community):
    n_internal = sum(community[a] == community[b] for a, b in links)
    volumes = Counter(community[vertex] for link in links for vertex in link)
    return n_internal / len(links) - sum(
        (volume / 2 / len(links)) ** 2 for volume in volumes.values()
    )


def betweenness(adjacency):
    """Compute betweenness with Brandes' algorithm, normalized by the number of ordered pairs."""
    totals = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        hops = bfs_distances(source, adjacency)
        predecessors = {
            v: [u for u in adjacency[v] if hops[u] == hops[v] - 1] for v in hops
        }
        n_paths = {}
        for vertex in hops:
            n_paths[vertex] = sum(n_paths[pred] for pred in predecessors[vertex]) or 1
        dependency = dict.fromkeys(hops, 0.0)
        for vertex in list(hops)[:0:-1]:
            totals[vertex] += dependency[vertex]
            for pred in predecessors[vertex]:
                dependency[pred] += (
                    n_paths[pred] / n_paths[vertex] * (1 + dependency[vertex])
                )
    return {
        vertex: total / (len(adjacency) * (len(adjacency) - 1))
        for vertex, total in totals.items()
    }


def count_pairs_within_hops(adjacency, max_hops):
    hop_counts = Counter(
        hops
        for source in adjacency
        for hops in bfs_distances(source, adjacency).values()
    )
    return list(accumulate(hop_counts[hops] for hops in range(1, max_hops + 1)))


def two_hop_reach(vertex, adjacency):
    one_hop = adjacency.get(vertex, set())
    return len(
        one_hop.union(*(adjacency[neighbour] for neighbour in one_hop)) - {vertex}
    )


def triangles_by_foe_links(links):
    adjacency = neighbours(links)
    return Counter(
        3 - links[a, b] - links[a, c] - links[b, c]
        for a, b in links
        for c in adjacency[a] & adjacency[b]
        if c > b
    )


def roc_auc(predictions):
    """Compute ROC AUC from ``(label, score)`` pairs, counting ties as one half."""
    predictions = list(predictions)
    negatives = np.sort([score for label, score in predictions if not label])
    positives = [score for label, score in predictions if label]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def cut_vertices(edges):
    """Return ``(id, pieces, cut_off)`` per cut vertex, found by removing each vertex in turn."""
    adjacency = neighbours(signed_links(edges))
    rows = []
    for removed in adjacency:
        visited, sizes = {removed}, []
        for start in adjacency[removed]:
            component = [] if start in visited else [start]
            visited.add(start)
            for vertex in component:
                component += adjacency[vertex] - visited
                visited |= adjacency[vertex]
            sizes += [len(component)] if component else []
        if len(sizes) > 1:
            rows.append((removed, len(sizes), sum(sizes) - max(sizes)))
    return rows


def harmonic_closeness(vertex, adjacency):
    return sum(1 / hops for hops in bfs_distances(vertex, adjacency).values() if hops)


def truss_numbers(edges):
    """Return ``(id_a, id_b, triangles, truss_number)`` rows from a k-truss decomposition."""
    adjacency = neighbours(signed_links(edges))
    triangles = {
        (a, b): len(adjacency[a] & adjacency[b]) for a, b in signed_links(edges)
    }
    remaining, rows = set(triangles), []
    for k in count(2):
        while pruned := {
            (a, b) for a, b in remaining if len(adjacency[a] & adjacency[b]) <= k - 2
        }:
            remaining -= pruned
            for a, b in pruned:
                adjacency[a].remove(b)
                adjacency[b].remove(a)
                rows.append((a, b, triangles[a, b], k))
        if not remaining:
            return rows


def kruskal(sorted_links):
    """Return the spanning forest of pre-sorted rows whose first two fields are the endpoints."""
    trees, forest = {}, []
    for a, b, *attrs in sorted_links:
        smaller, larger = sorted(
            (trees.setdefault(a, [a]), trees.setdefault(b, [b])), key=len
        )
        if smaller is not larger:
            larger += smaller
            trees.update(dict.fromkeys(smaller, larger))
            forest.append((a, b, *attrs))
    return forest


def earliest_arrivals(origin, contacts):
    """Return each vertex's earliest arrival from ``origin`` as ``{id: (time, change_id)}``.

    Scans the ``(time, change_id, src, dst)`` contacts once, in sorted order.
    """
    arrivals = {}
    for time, change_id, *endpoints in sorted(contacts):
        for sender, receiver in (endpoints, endpoints[::-1]):
            if receiver != origin and (
                sender == origin or arrivals.get(sender, [time])[0] < time
            ):
                arrivals.setdefault(receiver, (time, change_id))
    return arrivals


def bow_tie(vertices, arcs):
    """Map each vertex to its region in the bow-tie decomposition."""

    def find_reachable(sources, adjacency):
        return bfs_distances(None, {**adjacency, None: sources}).keys() - {None}

    out_adj = successors(arcs)
    in_adj = successors((dst, src) for src, dst in arcs)
    components = strong_components(vertices, arcs)
    core = min(
        components, key=lambda members: (-len(members), min(members)), default=set()
    )
    in_set = find_reachable(core, in_adj) - core
    out_set = find_reachable(core, out_adj) - core
    from_in = find_reachable(in_set, out_adj)
    to_out = find_reachable(out_set, in_adj)
    regions = {
        "core": core,
        "in": in_set,
        "out": out_set,
        "tube": from_in & to_out,
        "tendril": from_in | to_out,
        "attached": find_reachable(core, neighbours(arcs)),
        "apart": vertices,
    }
    return {v: next(name for name in regions if v in regions[name]) for v in vertices}
