"""DuckDB SQL reference queries for the graph structure jobs."""

from valence.plans.shared_sql import EDGES, SIMPLE_GRAPHS, STORED_GRAPH, VERTICES

DEGREE_ASSORTATIVITY_SQL = f"""
WITH {EDGES},
counts AS (
    SELECT id, count(*) FILTER (NOT outgoing) AS "in", count(*) FILTER (outgoing) AS "out"
    FROM (SELECT src AS id, true AS outgoing FROM edges UNION ALL SELECT dst, false FROM edges)
    GROUP BY id),
degrees AS (
    SELECT id, 'in' AS kind, "in" AS degree FROM counts
    UNION ALL SELECT id, 'out', "out" FROM counts)
SELECT if(is_friend, 'friend', 'foe') AS sign, s.kind AS src_kind, d.kind AS dst_kind,
       count(*) AS edge_count,
       if(min(s.degree) < max(s.degree) AND min(d.degree) < max(d.degree),
          corr(s.degree, d.degree), NULL) AS correlation
FROM edges JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst
GROUP BY 1, 2, 3"""

RICH_CLUB_CURVE_SQL = f"""
WITH {SIMPLE_GRAPHS},
friend_links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_arcs),
degrees AS (
    SELECT id, count(*) AS degree FROM (SELECT unnest([a, b]) AS id FROM friend_links) GROUP BY id),
link_degrees AS (
    SELECT x.degree AS one, y.degree AS other, count(*) AS n
    FROM friend_links JOIN degrees x ON x.id = a JOIN degrees y ON y.id = b GROUP BY ALL),
clubs AS (
    SELECT min_degree,
           (SELECT count(*) FROM degrees WHERE degree >= min_degree) AS club_vertices,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM link_degrees
            WHERE one >= min_degree AND other >= min_degree) AS club_links
    FROM (SELECT DISTINCT degree AS min_degree FROM degrees))
SELECT *, 2 * club_links / nullif(club_vertices * (club_vertices - 1), 0) AS density FROM clubs"""

FRIENDSHIP_PARADOX_SQL = f"""
WITH {SIMPLE_GRAPHS},
friends AS (SELECT src AS id, dst AS other FROM friend_arcs UNION SELECT dst, src FROM friend_arcs),
degrees AS (SELECT id AS other, count(*) AS degree FROM friends GROUP BY id),
members AS (
    SELECT count(*) AS own, sum(degree) AS theirs
    FROM friends JOIN degrees USING (other) GROUP BY id)
SELECT (2 ** floor(log2(own)))::BIGINT AS band_low, count(*) AS vertex_count,
       avg(own) AS mean_degree, avg(theirs / own) AS mean_neighbour_degree,
       avg((theirs > own * own)::INT) AS outdone_share
FROM members GROUP BY 1"""

HUB_REMOVAL_DISTRIBUTION_SQL = f"""
WITH {STORED_GRAPH},
removed AS (
    SELECT id FROM profile
    QUALIFY row_number() OVER (ORDER BY total_degree DESC, id) <= ceil(count(*) OVER () / 100)),
ends AS (
    SELECT unnest([src, dst]) AS id, 1 AS edge FROM edges
    WHERE src NOT IN (FROM removed) AND dst NOT IN (FROM removed)),
recounted AS (
    SELECT id, count(edge) AS degree
    FROM (FROM vertices EXCEPT FROM removed) LEFT JOIN ends USING (id) GROUP BY id)
SELECT degree, count(*) AS vertex_count, count(*) / sum(count(*)) OVER () AS probability
FROM recounted GROUP BY degree"""

SIGN_RECIPROCITY_SQL = f"""
WITH {SIMPLE_GRAPHS},
named AS (SELECT src, dst, if(is_friend, 'friend', 'foe') AS sign FROM pairs)
SELECT p.sign, coalesce(r.sign, 'none') AS answer, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY p.sign) AS share
FROM named p LEFT JOIN named r ON r.src = p.dst AND r.dst = p.src
GROUP BY p.sign, r.sign"""

SIGNED_TRIANGLE_CENSUS_SQL = f"""
WITH {SIMPLE_GRAPHS},
classes AS (
    SELECT *, (SELECT count(*) FROM triangles WHERE foes = foe_links) AS triangle_count,
           (SELECT avg(foe) FROM links) AS p
    FROM (VALUES (0, 1), (1, 3), (2, 3), (3, 1)) AS t(foe_links, ways))
SELECT foe_links, triangle_count, foe_links IN (0, 2) AS is_balanced,
       triangle_count / nullif(sum(triangle_count) OVER (), 0) AS share,
       ways * p ** foe_links * (1 - p) ** (3 - foe_links) AS expected_share
FROM classes"""

VERTEX_CLUSTERING_SQL = f"""
WITH {VERTICES}, {SIMPLE_GRAPHS},
corners AS (SELECT unnest([a, b, c]) AS id, foes FROM triangles),
counted AS (
    SELECT id,
           (SELECT count(*) FROM neighbours n WHERE n.id = v.id) AS neighbours,
           (SELECT count(*) FROM corners c WHERE c.id = v.id) AS triangles,
           (SELECT count(*) FROM corners c WHERE c.id = v.id AND foes IN (0, 2))
               AS balanced_triangles
    FROM vertices v)
SELECT *, 2 * triangles / nullif(neighbours * (neighbours - 1), 0) AS clustering FROM counted"""

FOE_SHARE_BY_EMBEDDEDNESS_SQL = f"""
WITH {SIMPLE_GRAPHS},
sides AS (
    SELECT a, b, c AS corner FROM triangles
    UNION ALL SELECT a, c, b FROM triangles
    UNION ALL SELECT b, c, a FROM triangles),
embedded AS (
    SELECT a, b, foe, count(corner) AS common_neighbours
    FROM links LEFT JOIN sides USING (a, b) GROUP BY ALL)
SELECT common_neighbours, count(*) AS link_count, sum(foe)::BIGINT AS foe_links,
       avg(foe) AS foe_share
FROM embedded GROUP BY common_neighbours"""

TWO_STEP_SIGN_RULES_SQL = f"""
WITH {SIMPLE_GRAPHS}
SELECT if(x.is_friend, 'friend', 'foe') AS first_sign,
       if(y.is_friend, 'friend', 'foe') AS second_sign,
       count(*) AS path_count,
       count(*) FILTER (z.is_friend) AS closed_friend,
       count(*) FILTER (NOT z.is_friend) AS closed_foe
FROM pairs x
JOIN pairs y ON y.src = x.dst AND y.dst <> x.src
LEFT JOIN pairs z ON z.src = x.src AND z.dst = y.dst
GROUP BY 1, 2"""

BALANCE_VERSUS_STATUS_SQL = f"""
WITH {SIMPLE_GRAPHS},
signed AS (SELECT *, if(is_friend, 'friend', 'foe') AS sign, if(is_friend, 1, -1) AS up FROM pairs),
legs AS (
    SELECT src, dst, sign, 'along' AS direction, up FROM signed
    UNION ALL SELECT dst, src, sign, 'against', -up FROM signed)
SELECT x.sign AS first_sign, x.direction AS first_direction,
       y.sign AS second_sign, y.direction AS second_direction,
       if(x.sign = y.sign, 'friend', 'foe') AS balance_expects,
       CASE x.up + y.up WHEN 2 THEN 'friend' WHEN -2 THEN 'foe' END AS status_expects,
       count(*) AS triad_count, avg(p.is_friend::INT) AS friend_share
FROM pairs p JOIN legs x ON x.src = p.src JOIN legs y ON y.src = x.dst AND y.dst = p.dst
GROUP BY ALL"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {SIMPLE_GRAPHS},
candidates AS (
    SELECT x.src, y.dst, count(*) AS mutual_friends
    FROM friend_arcs x JOIN friend_arcs y ON y.src = x.dst AND y.dst <> x.src GROUP BY ALL)
SELECT src AS id,
       (row_number() OVER (PARTITION BY src ORDER BY mutual_friends DESC, dst))::INT AS position,
       dst AS suggested_id, mutual_friends
FROM candidates ANTI JOIN edges USING (src, dst)
QUALIFY position <= 5"""

SHARED_FOE_PAIRS_SQL = f"""
WITH {EDGES},
lists AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS size
    FROM (SELECT DISTINCT src, dst FROM edges WHERE NOT is_friend AND src <> dst)
    QUALIFY size >= 3)
SELECT x.src AS id_a, y.src AS id_b, count(*) AS shared_foes,
       count(*) / (x.size + y.size - count(*)) AS jaccard
FROM lists x JOIN lists y ON x.dst = y.dst AND x.src < y.src
GROUP BY x.src, y.src, x.size, y.size HAVING shared_foes >= 3 AND jaccard >= 0.5"""

CANDIDATE_PAIR_SCORES_SQL = f"""
WITH {SIMPLE_GRAPHS},
degrees AS (SELECT id, count(*) AS degree FROM neighbours GROUP BY id),
known AS MATERIALIZED (
    SELECT pair_id, s.degree + d.degree AS degree_sum,
           if(s.degree < d.degree, src, dst) AS lesser, if(s.degree < d.degree, dst, src) AS greater
    FROM candidate_pairs JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst
    WHERE src <> dst),
walked AS MATERIALIZED (SELECT known.*, other FROM known JOIN neighbours ON id = lesser),
scores AS (
    SELECT pair_id, count(*) AS common, count(*) / (degree_sum - count(*)) AS overlap,
           sum(1 / ln(degree)) AS rarity
    FROM walked w
    JOIN neighbours n ON n.id = w.greater AND n.other = w.other
    JOIN degrees ON degrees.id = w.other
    GROUP BY pair_id, degree_sum)
SELECT pair_id,
       if(src = dst, NULL, coalesce(common, 0)) AS common_neighbours,
       if(src = dst, NULL, coalesce(overlap, 0)) AS jaccard,
       if(src = dst, NULL, coalesce(rarity, 0)) AS adamic_adar
FROM candidate_pairs LEFT JOIN scores USING (pair_id)"""

WATCHED_EGO_NETWORKS_SQL = f"""
WITH {SIMPLE_GRAPHS},
watched AS (SELECT DISTINCT id FROM watched_vertices),
spokes AS (FROM neighbours SEMI JOIN watched USING (id)),
onward AS MATERIALIZED (
    SELECT s.id, n.id AS via, n.other, n.foe FROM spokes s JOIN neighbours n ON n.id = s.other),
inner_links AS (FROM onward SEMI JOIN spokes USING (id, other) WHERE via < other),
outer_ring AS (SELECT id, other FROM onward WHERE id <> other EXCEPT SELECT id, other FROM spokes)
SELECT id,
       (SELECT count(*) FROM spokes t WHERE t.id = w.id) AS neighbours,
       (SELECT count(*) FROM spokes t WHERE t.id = w.id AND foe = 1) AS foe_neighbours,
       (SELECT count(*) FROM inner_links t WHERE t.id = w.id AND foe = 0) AS inner_friend_links,
       (SELECT count(*) FROM inner_links t WHERE t.id = w.id AND foe = 1) AS inner_foe_links,
       (SELECT count(*) FROM outer_ring t WHERE t.id = w.id) AS second_ring
FROM watched w"""
