"""Small test datasets. All rows, including the malformed lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from valence.sources.tables import SCHEMAS, table_path

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
START_TIME = datetime(2025, 3, 8, tzinfo=UTC)

# Covers a parallel edge, a self-loop, a sink, single-sign sources, isolated vertices and a tie.
SMALL_VERTICES = [1, 2, 3, 4, 5, 6, 7, 8]
SMALL_EDGES = [
    (1, 2, True),
    (1, 2, True),
    (1, 3, True),
    (1, 4, False),
    (2, 1, True),
    (2, 3, False),
    (2, 4, False),
    (3, 3, True),
    (5, 1, False),
    (5, 4, False),
    (6, 4, True),
]

# Maps each raw line to its parsed value or its rejection reason.
EDGE_LINES = {
    "1 2 +1": (1, 2, True),
    "1,2,+1": (1, 2, True),
    "1\t2\t-1": (1, 2, False),
    "1,2\t+1": (1, 2, True),
    "1 2 1": (1, 2, False),
    "1 2 ＋1": (1, 2, False),
    "1 2 +1 99": (1, 2, True),
    "1 2 +1 ": (1, 2, True),
    "1 2  +1": (1, 2, False),
    "1,2,,,,x": (1, 2, False),
    "+1 -2 +1": (1, -2, True),
    f"{'0' * 40}7 {LARGEST_ID} +1": (7, LARGEST_ID, True),
    f"{SMALLEST_ID} 2 +1 {'word ' * 2000}": (SMALLEST_ID, 2, True),
    "% note": "comment",
    "%1 2 +1": "comment",
    "": "too_few_tokens",
    "   ": "too_few_tokens",
    "1 2": "too_few_tokens",
    "1 2 ": "too_few_tokens",
    "1,2,,\t,": "too_few_tokens",
    "1;2;+1": "too_few_tokens",
    "1 2 +1": "too_few_tokens",
    " % x": "bad_id",
    "1  2 +1": "bad_id",
    "1, 2, +1": "bad_id",
    "a 2 +1": "bad_id",
    "1.0 2 +1": "bad_id",
    "١ 2 +1": "bad_id",
    "1  2 +1": "bad_id",
    f"{LARGEST_ID + 1} 2 +1": "bad_id",
}
VERTEX_LINES = {
    "7": 7,
    "+7": 7,
    "007": 7,
    "-0": 0,
    "1": 1,
    "2": 2,
    str(LARGEST_ID): LARGEST_ID,
    str(SMALLEST_ID): SMALLEST_ID,
    **dict.fromkeys(
        [" 7 ", "7\t", "7\u0085", "7.0", "7L", "1e3", "% note", "", "+", "1,2"]
    ),
    str(SMALLEST_ID - 1): None,
}
FILE_NAMES = ["crawl.txt", "a b+c%41=é.txt", "_hidden", ".dot", "007", "plain.gz"]

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
            for index, (name, type_name) in enumerate(fields)
        }
    )


def write_tables(data_dir, tables):
    """Write all tables to ``data_dir`` as Parquet; tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_change(change_id, src, dst, mark, offset_seconds, delay=1):
    """Build a change feed row.

    The change occurs ``offset_seconds`` after :data:`START_TIME` and is received ``delay``
    seconds later.
    """
    changed_at = START_TIME + timedelta(seconds=offset_seconds)
    return change_id, src, dst, mark, changed_at, changed_at + timedelta(seconds=delay)


def _edge_case_edges(rng, vertices):
    hub, broker = vertices[:2]
    signs = [True] * 6 + [False, False, None]
    edges = [(*rng.choices(vertices, k=2), rng.choice(signs)) for _ in range(330)]
    edges += [(vertex, hub, rng.choice(signs)) for vertex in vertices for _ in range(2)]
    edges += [(hub, vertex, True) for vertex in vertices[::2]]
    edges += [(broker, vertex, True) for vertex in vertices[::3]]
    edges += [(vertex, broker, True) for vertex in vertices[::2]]
    edges += [(vertices[5], vertices[6], True)] * 150
    similar_sources = (200, 201, 202)
    edges += [
        (src, foe, False) for src in similar_sources for foe in vertices[: src - 196]
    ]
    edges += [
        (src, friend, True)
        for src in similar_sources
        for friend in vertices[9 : src - 184]
    ]
    edges += [(a, b, True) for a, b in pairwise([vertices[7], *range(300, 312)])]
    edges += [(a, b, True) for a, b in pairwise([*range(400, 409), 400, 410, 411, 410])]
    edges += [(a, b, (a + b) % 2 == 0) for a, b in combinations(range(500, 505), 2)]
    edges += [(600, 601, True), (601, 602, True), (602, 600, None), (700, 700, True)]
    rng.shuffle(edges)
    return edges


def _edge_case_changes(rng, vertices, edges):
    marks = ["friend", "foe", "remove"] * 5 + ["foe", "Foe", " foe", "", None]
    pairs = [edge[:2] for edge in edges[:60]] + [
        rng.choices(vertices, k=2) for _ in range(40)
    ]
    pairs += [(vertices[5], vertices[6]), (vertices[6], vertices[5])] * 25 + [
        (999, None),
        (3, 3),
    ]
    day = 86_400
    random_events = [
        (
            *rng.choice(pairs),
            rng.choice(marks),
            rng.choice([0, 1, 23, 24, 90]) * day + rng.randrange(-8, 8) * 900,
            rng.choice([-5, 1, 3_600, 3_600.000001, 40 * day]),
        )
        for _ in range(260)
    ]
    burst_events = [
        (vertices[index], vertices[0], "foe", 300 * index, 1) for index in range(9)
    ]
    boundary_events = [
        (20, 21, "foe", 0.5, 60 * day),
        *(
            (21, 20, "foe", seconds, 1)
            for seconds in (0.5, 1.4, day + 0.5, day + 0.500001)
        ),
        (22, 23, "friend", 0, 1),
        (22, 24, "friend", 1_800, 80 * day),
        (22, 25, "foe", 3_600, 1),
        (22, 26, "foe", 5_400.000001, 1),
        (22, 27, "foe", -START_TIME.timestamp() - 0.5, START_TIME.timestamp()),
    ]
    events = random_events + burst_events + boundary_events
    changes = [
        make_change(index * 37 % 1_000, *event) for index, event in enumerate(events)
    ]
    return changes + changes[::7] + changes[:1] * 20


def edge_case_tables():
    """Build tables that cover edge cases.

    Includes hubs, duplicates, nulls, extreme IDs, disconnected components, a path, a cycle and
    boundary timestamps.
    """
    rng = random.Random(5)
    vertices = [*range(1, 68), 0, -4, LARGEST_ID, SMALLEST_ID]
    edges = _edge_case_edges(rng, vertices)
    candidates = [
        (rng.choice(vertices), rng.choice([*vertices, 1, 1, 9_999])) for _ in range(90)
    ]
    candidates += [(5, 1)] * 30 + [(1, 5), (4, 4), (9_999, 9_999)]
    lines = [(name, line) for name in FILE_NAMES for line in EDGE_LINES] + [
        ("blank", "")
    ]
    line_items = [
        (1, 2, "R"),
        (1, 2, "N"),
        (1, None, "A"),
        (2, 2, None),
        (9, 1, "r"),
        (3, 9, "A"),
    ]
    return {
        "vertex_list": [
            (v,) for v in [*vertices[:3], *vertices[4:], 1, 1, 700, 800, 801]
        ],
        "signed_edges": edges,
        "edge_changes": _edge_case_changes(rng, vertices, edges),
        "vertex_lines": list(enumerate(VERTEX_LINES)),
        "edge_lines": [(index, *line) for index, line in enumerate(lines)],
        "vertex_labels": [
            (v, rng.choice([True, False, None])) for v in [*vertices * 2, 9_999]
        ],
        "candidate_pairs": [(index, *pair) for index, pair in enumerate(candidates)],
        "watched_vertices": [
            (1,),
            (1,),
            (2,),
            (300,),
            (400,),
            (700,),
            (SMALLEST_ID,),
            (9_999,),
        ],
        "orders": [(key,) for key in range(1, 6)],
        "lineitem": line_items,
    }


def self_loop_tables():
    """Build tables with vertices, only self-loop edges and no valid changes."""
    return {
        "vertex_list": [(1,), (2,), (5,)],
        "signed_edges": [(1, 1, True), (9, 9, True)],
        "edge_changes": [make_change(1, 1, None, "foe", 0)],
        "vertex_lines": [(1, "1")],
        "edge_lines": [(1, "crawl.txt", "% nothing here")],
        "vertex_labels": [(1, True)],
        "candidate_pairs": [(1, 1, 2)],
        "watched_vertices": [(1,)],
        "orders": [(1,)],
    }


def topology_tables():
    """Build tables of disjoint subgraphs with varied topologies.

    Includes cycles, paths, trees, cliques, a ladder, a bow tie and sparse random graphs.
    """
    rng = random.Random(8)
    subgraphs = [
        pairwise([*range(9), 0]),
        pairwise([0, 1, 2, 3, 0, 4, 5, 0, 6, 7, 8, 6]),
        pairwise(range(18)),
        [(vertex, (vertex - 1) // 2) for vertex in range(1, 200)],
        [
            *combinations(range(7), 2),
            *pairwise(range(6, 11)),
            *combinations(range(10, 15), 2),
        ],
        [*pairwise(range(8)), *pairwise(range(8, 16)), *zip(range(8), range(8, 16))],
        [(0, 1), *((hub, vertex) for hub in (0, 1) for vertex in range(2, 40))],
        [
            *pairwise([*range(14), 0]),
            (20, 0),
            (3, 21),
            (20, 22),
            (22, 21),
            (20, 23),
            (24, 23),
        ],
        *(
            [rng.sample(range(size), 2) for _ in range(size + 2)]
            for size in range(3, 40)
        ),
    ]
    edges = [
        (1_000 * index + a, 1_000 * index + b, index in (4, 7) or rng.random() < 0.5)
        for index, links in enumerate(subgraphs)
        for a, b in links
    ]
    reverse_edges = [(b, a, True) for a, b in combinations(range(4_000, 4_007), 2)]
    return {
        "vertex_list": [edge[:1] for edge in edges],
        "signed_edges": edges + reverse_edges,
    }
