"""Iterative graph jobs: connected components, ranking, k-cores, distances and communities."""

from pyspark.sql import DataFrame, SparkSession

from valence.algorithms import (
    arrivals,
    biconnectivity,
    bow_tie,
    camps,
    colouring,
    communities,
    components,
    cores,
    distances,
    forests,
    influence,
    mutual_scores,
    ranks,
    strong_components,
    trusses,
)
from valence.graph import foe_edges, friend_edges
from valence.sources.tables import read_changes, read_edges, read_graph, read_table

_LINK_ENDS = {"src": "id_a", "dst": "id_b"}


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, ignoring edge direction and sign.

    Returns every ``id`` in the vertex list or edges, its ``component`` (the smallest id in the
    component) and the ``component_size``.
    """
    return components.connected_components(read_graph(spark, data_dir))


def strong_friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the friend graph.

    Returns every ``id`` in the vertex list or edges, its ``component`` (the smallest id in the
    component) and the ``component_size``, which is 1 for a vertex that is not on a cycle.
    """
    graph = read_graph(spark, data_dir)
    return strong_components.strongly_connected_components(
        graph, friend_edges(graph.edges)
    )


def component_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each connected component for structural balance.

    A component is balanced if it splits into two camps with friend edges within each camp and foe
    edges between them. Returns ``vertex_count, link_count, foe_links, is_balanced`` for each
    ``component`` with at least one edge and, if it is balanced, the size of the ``smaller_camp``.
    """
    return components.balance_by_component(read_edges(spark, data_dir))


def friend_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over friend edges.

    Returns every ``id`` in the vertex list or edges with its ``score``. The damping factor is 0.85
    and the scores sum to 1.
    """
    graph = read_graph(spark, data_dir)
    return ranks.pagerank(graph, edges=friend_edges(graph.edges))


def signed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trust and distrust scores with signed PageRank.

    The random walk flips its sign at each foe edge. Returns every ``id`` with the stationary
    probability of visiting it with a positive sign (``trust``) and a negative sign (``distrust``).
    """
    return ranks.signed_pagerank(read_graph(spark, data_dir))


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores over friend edges.

    Returns ``id, hub, authority`` after ten iterations for every endpoint of a friend edge.
    Each score column sums to 1.
    """
    friend_edges_df = friend_edges(read_edges(spark, data_dir))
    return mutual_scores.hubs_and_authorities(friend_edges_df, iterations=10)


def fairness_goodness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's fairness (reliability as a rater) and goodness (rating by fair raters).

    Returns ``id``, ``fairness`` in [0, 1] and ``goodness`` in [-1, 1]. Fairness is null for a
    vertex with no outgoing edges, and goodness is null for one with no incoming edges.
    """
    return mutual_scores.fairness_and_goodness(read_edges(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition, which separates the dense core from the periphery.

    Returns ``id, neighbours, core_number``. The core number is the largest k for which the vertex
    remains after repeatedly removing all vertices with fewer than k neighbours.
    """
    return cores.core_decomposition(read_graph(spark, data_dir))


def watched_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path hop counts from each watched vertex to every reachable vertex.

    Returns ``watched_id, id, hops``, following directed friend edges with no depth limit. Each
    watched vertex reaches itself in 0 hops.
    """
    watched_df = read_table(spark, data_dir, "watched_vertices")
    distances_df = distances.hop_distances(
        watched_df, friend_edges(read_edges(spark, data_dir))
    )
    return distances_df.withColumnRenamed("origin", "watched_id")


def two_camp_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the vertices into two camps with few frustrated edges.

    Returns every ``id`` with a neighbour, its ``camp`` (0 or 1), its ``link_count``, and its
    ``frustrated_links``: friend edges to the other camp and foe edges within its own.
    """
    return camps.two_camps(read_edges(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the friend graph.

    Returns every ``id`` with a neighbour in the friend graph, its ``community`` (the smallest id in
    the community) and the ``community_size``. The result is deterministic.
    """
    return communities.find_communities(friend_edges(read_edges(spark, data_dir)))


def cut_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articulation points: vertices whose removal disconnects their component.

    Returns each such ``id``, the number of resulting components (``pieces``), and the number of
    vertices ``cut_off`` from the largest of them. Direction and sign are ignored.
    """
    return biconnectivity.articulation_points(read_edges(spark, data_dir))


def bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridges: edges whose removal disconnects their component.

    Returns ``id_a, id_b`` (smaller id first) and ``cut_off``, the number of vertices on the
    smaller side. Direction and sign are ignored.
    """
    return biconnectivity.bridges(read_edges(spark, data_dir)).withColumnsRenamed(
        _LINK_ENDS
    )


def friend_bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bow-tie decomposition of the friend graph.

    Returns every ``id`` in the vertex list or edges and its ``region``: ``core`` (the largest
    strongly connected component), ``in`` (reaches the core), ``out`` (reachable from the core),
    ``tube`` (on a path from in to out), ``tendril`` (only reachable from in or only reaches out),
    ``attached`` (connected to the core in any other way) or ``apart`` (disconnected from it).
    """
    graph = read_graph(spark, data_dir)
    return bow_tie.bow_tie(graph, friend_edges(graph.edges))


def link_truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-truss decomposition, which separates edges in cohesive groups from weak ties.

    Returns ``id_a, id_b`` (smaller id first), the edge's ``triangles`` and its ``truss_number``:
    the largest k for which it is in a subgraph where every edge lies in at least k - 2 triangles.
    """
    return trusses.truss_decomposition(read_edges(spark, data_dir)).withColumnsRenamed(
        _LINK_ENDS
    )


def earliest_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earliest arrival times from each watched vertex over temporal paths in the feed.

    Each friend or foe event is an undirected contact at its event time, and timestamps must
    strictly increase along a path. Returns ``watched_id``, each reachable ``id``, and the
    ``arrived_at`` and ``change_id`` of the event that reaches it first.
    """
    watched_df = read_table(spark, data_dir, "watched_vertices")
    arrivals_df = arrivals.earliest_arrivals(watched_df, read_changes(spark, data_dir))
    return arrivals_df.withColumnRenamed("origin", "watched_id")


def friendship_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum spanning forest of the friend graph.

    Returns ``id_a, id_b`` (smaller id first) and the edge weight ``strength``, which is the number
    of mutual friends. Ties are broken by the smaller ids.
    """
    friend_edges_df = friend_edges(read_edges(spark, data_dir))
    return forests.backbone(friend_edges_df).withColumnsRenamed(_LINK_ENDS)


def foe_free_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily colour the foe graph to form a small number of groups with no internal foe edges.

    Returns every ``id`` in the vertex list or edges, its ``group_id`` and its ``foe_count``, which
    ignores edge direction. Each vertex is in the first group that contains none of its foes.
    """
    graph = read_graph(spark, data_dir)
    groups_df = colouring.greedy_colouring(graph, foe_edges(graph.edges))
    return groups_df.toDF("id", "group_id", "foe_count")


def influence_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 seed vertices for influence maximization.

    A vertex with d friends is activated by each of them with probability 1 / d. Returns each seed's
    1-based ``position``, its ``id``, and ``estimated_reach``: the expected number of vertices
    activated by this seed and the earlier ones, accurate to within 5%.
    """
    return influence.most_influential(
        friend_edges(read_edges(spark, data_dir)), count=20
    )
