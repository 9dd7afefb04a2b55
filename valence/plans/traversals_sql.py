"""DuckDB SQL reference queries for the traversals that can be written as recursive CTEs."""

from valence.plans.shared_sql import CHANGES, SIMPLE_GRAPHS

WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {SIMPLE_GRAPHS},
everyone AS (SELECT id FROM vertex_list UNION SELECT unnest([src, dst]) FROM edges),
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM everyone
    UNION ALL
    SELECT n.other, min(s.component)
    FROM smallest s
    JOIN neighbours n ON n.id = s.id
    JOIN recurring.smallest known ON known.id = n.other
    WHERE s.component < known.component GROUP BY n.other)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest"""

WATCHED_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {SIMPLE_GRAPHS},
reached(watched_id, id, hops) USING KEY (watched_id, id) AS (
    SELECT DISTINCT id, id, 0 FROM watched_vertices
    UNION ALL
    SELECT DISTINCT r.watched_id, a.dst, r.hops + 1
    FROM reached r
    JOIN friend_arcs a ON a.src = r.id
    ANTI JOIN recurring.reached known ON known.watched_id = r.watched_id AND known.id = a.dst)
SELECT watched_id, id, hops FROM reached"""

EARLIEST_ARRIVAL_TIMES_SQL = f"""
WITH RECURSIVE {CHANGES},
contacts AS (
    SELECT unnest([src, dst]) AS giver, unnest([dst, src]) AS id, utc, change_id
    FROM changes WHERE mark <> 'remove' AND src <> dst),
chain_ends AS (
    SELECT giver AS watched_id, id, utc, change_id
    FROM contacts WHERE giver IN (SELECT id FROM watched_vertices)
    UNION
    SELECT e.watched_id, c.id, c.utc, c.change_id
    FROM (SELECT watched_id, id, min(utc) AS utc FROM chain_ends GROUP BY ALL) e
    JOIN contacts c ON c.giver = e.id AND c.utc > e.utc)
SELECT watched_id, id, utc AS arrived_at, change_id FROM chain_ends WHERE id <> watched_id
QUALIFY row_number() OVER (PARTITION BY watched_id, id ORDER BY utc, change_id) = 1"""

# Each iteration removes edges with too little triangle support for the current truss level.
# The level never decreases.
LINK_TRUSS_NUMBERS_SQL = f"""
WITH RECURSIVE {SIMPLE_GRAPHS},
sides AS MATERIALIZED (
    SELECT [a, b, c] AS triangle, unnest([a, a, b]) AS a, unnest([b, c, c]) AS b FROM triangles),
peeling AS (
    SELECT a, b, count(triangle) AS total, count(triangle) AS support, 2::BIGINT AS level
    FROM links LEFT JOIN sides USING (a, b) GROUP BY a, b
    UNION ALL (
        WITH kept AS (FROM peeling WHERE support > level - 2),
        intact AS (
            FROM sides SEMI JOIN kept USING (a, b)
            QUALIFY count(*) OVER (PARTITION BY triangle) = 3)
        SELECT a, b, total, count(triangle), greatest(level, min(count(triangle)) OVER () + 2)
        FROM kept LEFT JOIN intact USING (a, b) GROUP BY a, b, total, level))
SELECT a AS id_a, b AS id_b, total AS triangles, level AS truss_number
FROM peeling WHERE support <= level - 2"""
