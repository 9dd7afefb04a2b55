"""Cut-preserving reduction of a graph made up mostly of large biconnected components and leaves.

Randomly sampled seed links propagate labels to nearby vertices, and the highest-degree seed takes
precedence. Vertices with the same label form a *district*, so every large part of the graph gets
its own seed. The seed's endpoints, the *poles*, have different colours, and all other vertices are
coloured at random. Each pole then runs a breadth-first search through the district's vertices of
its own colour. A vertex adjacent to both regions lies on a cycle with the seed link, as does any
vertex with two such neighbours. These vertices are *inside*: they share a biconnected component,
so the links among them can be replaced by one link to each pole.

Leaves are then merged into their neighbour's weight, and a district's inside vertices with no other
remaining link are *hidden*: collapsed into one of them, the proxy. Anything missed by the sampling
or the fixed number of steps stays in the graph.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.algorithms.blocks import EdgeBlocks, Superstep
from valence.graph import endpoints
from valence.operators.lookup import prefilter_by_keys
from valence.operators.skew import HotKeys
from valence.operators.views import symmetrize, distinct_links, to_undirected
from valence.scratch import ScratchTable

_MAX_DISTRICTS = 4096
_COMPETING_STEPS = 7
_REACHING_STEPS = 6
_CLOSING_STEPS = 4
_NORTH, _SOUTH = 1, 2


def _select_seed_vertices(
    edges: DataFrame, count: int, degrees: DataFrame
) -> DataFrame:
    """Return ``id, district, colour`` for the endpoints of a sample of disjoint links.

    Links with higher-degree endpoints get higher district numbers.
    """
    sampled = edges.filter(
        F.xxhash64("src", "dst") % ceil(count / _MAX_DISTRICTS) == 0
    ).distinct()
    for endpoint in ("src", "dst"):
        sampled = degrees.toDF(endpoint, f"{endpoint}_degree").join(
            F.broadcast(sampled), endpoint
        )
    degree_order = [
        func("src_degree", "dst_degree").desc() for func in (F.least, F.greatest)
    ]
    pole_colours = {}
    for link in (
        sampled.orderBy(*degree_order, "src", "dst").limit(_MAX_DISTRICTS).collect()
    ):
        if link.src not in pole_colours and link.dst not in pole_colours:
            pole_colours |= {link.src: _NORTH, link.dst: _SOUTH}
    districts = [
        (len(pole_colours) + 1 - index) // 2 for index in range(len(pole_colours))
    ]
    columns = [
        pa.array(values, pa.int64())
        for values in ([*pole_colours], districts, [*pole_colours.values()])
    ]
    return edges.sparkSession.createDataFrame(
        pa.table(columns, ["id", "district", "colour"])
    )


def _steps() -> list[Superstep]:
    """Build the supersteps that assign each vertex its role.

    The initial state is the outgoing label, district, seed district, colour and a degree-one flag.
    The first ``width`` values of a state are sent as messages, and the rest stay local.
    """

    def build_step(combine, update, width=1):
        def receive(messages, local_state):
            return np.vstack(update(*combine(*np.split(messages, 2)), *local_state))

        return Superstep(
            lambda state: np.split(state, [width]),
            receive,
            combine=combine,
            both_ways=True,
        )

    def propagate_districts(incoming, district, *rest):
        return incoming * (incoming > district), np.maximum(incoming, district), *rest

    def finalise_districts(incoming, district, seed_district, colour, has_degree_one):
        # A vertex still receiving a higher label stays unassigned, so no link joins two districts.
        district = district * (incoming <= district)
        is_pole = (district > 0) & (district == seed_district)
        pole_colour = is_pole * colour
        return (
            pole_colour,
            pole_colour,
            colour * (district > 0),
            district,
            is_pole,
            has_degree_one & ~is_pole,
        )

    def propagate_colours(incoming, seen, colour, *rest):
        return incoming & colour & ~seen, incoming | seen, colour, *rest

    def mark_inside(incoming, seen, colour, district, is_pole, is_pendant):
        inside = is_pole | (((incoming | seen) == _NORTH | _SOUTH) & (district > 0))
        return inside, inside, np.zeros_like(inside), district, is_pole, is_pendant

    def expand_inside(incoming, inside, inside_neighbours, district, *rest):
        inside_neighbours = (inside_neighbours + incoming) * (1 - inside)
        newly_inside = (inside_neighbours > 1) & (district > 0)
        return newly_inside, inside | newly_inside, inside_neighbours, district, *rest

    def finalise_inside(*state):
        _, inside, _, district, is_pole, is_pendant = expand_inside(*state)
        return (
            1 - (inside | is_pendant),
            is_pendant,
            district * inside,
            is_pole,
            is_pendant,
        )

    def assign_roles(
        outside_neighbours, pendant_neighbours, district, is_pole, is_pendant
    ):
        # A component that consists of a single link is left unchanged.
        is_leaf = is_pendant & (pendant_neighbours == 0)
        leaf_count = pendant_neighbours * (1 - is_pendant)
        hidden = (district > 0) & (outside_neighbours == 0) & (is_pole == 0)
        return district, is_pole, hidden, is_leaf, 1 + leaf_count

    return [
        *[build_step(np.maximum, propagate_districts)] * _COMPETING_STEPS,
        build_step(np.maximum, finalise_districts),
        *[build_step(np.bitwise_or, propagate_colours)] * _REACHING_STEPS,
        build_step(np.bitwise_or, mark_inside),
        *[build_step(np.add, expand_inside)] * (_CLOSING_STEPS - 1),
        build_step(np.add, finalise_inside),
        build_step(np.add, assign_roles, 2),
    ]


def _roles(blocks: EdgeBlocks, degrees: DataFrame, poles: DataFrame) -> ScratchTable:
    """Return ``id, district, is_pole, hidden, is_leaf, weight`` for each vertex.

    ``weight`` counts the vertex and its leaves. ``district`` is 0 unless the vertex is inside.
    """
    seed_district = F.coalesce("district", F.lit(0))
    random_colour = F.when(F.xxhash64(F.lit("colour"), "id") > 0, _NORTH).otherwise(
        _SOUTH
    )
    values = enumerate(
        [
            seed_district,
            seed_district,
            seed_district,
            F.coalesce("colour", random_colour),
            F.col("degree") == 1,
        ]
    )
    initial_state = degrees.join(F.broadcast(poles), "id", "left").select(
        "id", *(value.cast("long").alias(f"v{n}") for n, value in values)
    )
    flag_columns = ["is_pole", "hidden", "is_leaf"]
    roles = blocks.spread(
        [initial_state], _steps(), ["district", *flag_columns, "weight"]
    )
    roles = roles.withColumns({name: F.col(name) > 0 for name in flag_columns})
    return ScratchTable(roles, "roles", outside=F.expr("count_if(district = 0)"))


class Skeleton:
    """The reduced graph of ``count`` edges with ``src < dst``. Use it as a context manager.

    At least one edge is required.

    Attributes:
        links: ``src, dst`` of the reduced graph, deduplicated even if the input is not.
        weights: ``id, weight`` of its vertices that represent more than one original vertex.
        proxies: Per ``district`` with hidden vertices, the ``id`` of their proxy and ``behind``,
            the number of vertices it represents excluding itself and its own leaves.
    """

    def __init__(self, edges: DataFrame, count: int):
        with EdgeBlocks(edges, count, endpoints(edges), 2) as blocks:
            degree_counts = blocks.degrees().selectExpr(
                "id", "in_degree + out_degree AS degree"
            )
            with ScratchTable(
                degree_counts, "degrees", peak=F.max("degree")
            ) as degrees_table:
                degrees = degrees_table.read_in(edges.sparkSession)
                self._hubs = HotKeys.by_load(
                    degrees, "degree", at_most=degrees_table.metrics["peak"]
                )
                self._stored = _roles(
                    blocks, degrees, _select_seed_vertices(edges, count, degrees)
                )
        self._roles = self._stored.read_in(edges.sparkSession)

        outside = self._roles.filter("district = 0")
        outside_count = self._stored.metrics["outside"]
        outside = outside.selectExpr("id AS src", "IF(is_leaf, id, NULL) AS leaf")
        candidate_links = prefilter_by_keys(
            symmetrize(edges), outside.select("src"), outside_count
        ).distinct()
        outer_links = to_undirected(
            self._hubs.join(candidate_links, outside, "src")
        ).groupBy("src", "dst")
        self._outer = ScratchTable(
            outer_links.agg(F.max("leaf").alias("leaf")), "outer-links"
        )

        collapsed_weight = F.expr("sum(weight) - min_by(weight, id) AS behind")
        hidden = self._roles.filter("hidden").groupBy("district")
        self._proxies = ScratchTable(
            hidden.agg(F.min("id").alias("id"), collapsed_weight), "proxies"
        )
        self.proxies = F.broadcast(self._proxies.rows)

        retained = self._roles.join(self.proxies.drop("district"), "id", "left")
        retained = retained.filter("NOT hidden OR behind IS NOT NULL")
        poles = self._roles.filter("is_pole").selectExpr("district", "id AS dst")
        pole_links = retained.selectExpr("district", "id AS src").join(
            F.broadcast(poles), "district"
        )
        non_leaf_links = self._outer.rows.filter("leaf IS NULL").drop("leaf")
        self.links = non_leaf_links.union(distinct_links(pole_links))
        weights = retained.selectExpr("id", "weight + coalesce(behind, 0) AS weight")
        self.weights = weights.filter("weight > 1")

    def __enter__(self) -> "Skeleton":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in (self._stored, self._outer, self._proxies):
            table.discard()

    def leaves(self, sizes: DataFrame) -> DataFrame:
        """Return each leaf (``child``) with its neighbour (``top``) and their component ``size``.

        ``sizes`` holds the component ``size`` for every ``id`` of the reduced graph.
        """
        proxy_sizes = sizes.join(self.proxies, "id").selectExpr(
            "district", "size AS around_proxy"
        )
        parents = self._roles.filter("weight > 1").join(sizes, "id", "left")
        # The centre of a star component has no remaining links, so fall back to its weight.
        size = F.coalesce("size", "around_proxy", "weight")
        parents = parents.join(F.broadcast(proxy_sizes), "district", "left").select(
            "id", size
        )
        leaf_links = self._outer.rows.filter("leaf IS NOT NULL").selectExpr(
            "IF(leaf = src, dst, src) AS top", "leaf AS child"
        )
        return self._hubs.join(leaf_links, parents.toDF("top", "size"), "top")
