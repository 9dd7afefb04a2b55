"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

EDGES = """
edges AS (SELECT src, dst, coalesce(is_friend, false) AS is_friend FROM signed_edges)"""

VERTICES = """
vertices AS (SELECT DISTINCT id FROM vertex_list)"""

# Requires the "vertices" and "edges" CTEs.
DEGREES = """
given AS (
    SELECT src AS id,
           count(*) FILTER (is_friend) AS friends, count(*) FILTER (NOT is_friend) AS foes
    FROM edges GROUP BY src),
received AS (
    SELECT dst AS id,
           count(*) FILTER (is_friend) AS friends, count(*) FILTER (NOT is_friend) AS foes
    FROM edges GROUP BY dst),
profile AS (
    SELECT id,
           coalesce(g.friends, 0) AS friend_out, coalesce(g.foes, 0) AS foe_out,
           coalesce(r.friends, 0) AS friend_in, coalesce(r.foes, 0) AS foe_in,
           friend_in + foe_in AS in_degree, friend_out + foe_out AS out_degree,
           in_degree + out_degree AS total_degree
    FROM vertices LEFT JOIN given g USING (id) LEFT JOIN received r USING (id)),
degrees AS (
    SELECT id, 'in' AS kind, in_degree AS degree FROM profile
    UNION ALL SELECT id, 'out', out_degree FROM profile
    UNION ALL SELECT id, 'total', total_degree FROM profile
    UNION ALL SELECT id, 'friend_out', friend_out FROM profile
    UNION ALL SELECT id, 'foe_out', foe_out FROM profile),
distribution AS (
    SELECT kind, degree, count(*) AS vertex_count,
           count(*) / (SELECT count(*) FROM vertices) AS probability
    FROM degrees GROUP BY kind, degree),
source_counts AS (
    SELECT if(is_friend, 'friend', 'foe') AS sign, src AS id, count(*) AS edge_count
    FROM edges GROUP BY ALL)"""

STORED_GRAPH = f"{VERTICES}, {EDGES}, {DEGREES}"

SIMPLE_GRAPHS = f"""{EDGES},
pairs AS (
    SELECT src, dst, bool_and(is_friend) AS is_friend FROM edges WHERE src <> dst GROUP BY ALL),
friend_arcs AS (SELECT DISTINCT src, dst FROM edges WHERE is_friend AND src <> dst),
links AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, (NOT bool_and(is_friend))::INT AS foe
    FROM edges WHERE src <> dst GROUP BY 1, 2),
neighbours AS (SELECT a AS id, b AS other, foe FROM links UNION ALL SELECT b, a, foe FROM links),
triangles AS (
    SELECT x.a, x.b, y.b AS c, x.foe + y.foe + z.foe AS foes
    FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b)"""

PARSED_LINES = r"""
parsed_vertices AS (
    SELECT *, if(regexp_full_match(line, '[+-]?[0-9]+'), try_cast(line AS BIGINT), NULL) AS id
    FROM vertex_lines),
split_edges AS (SELECT *, regexp_split_to_array(line, '[ \t,]') AS t FROM edge_lines),
parsed_edges AS (
    SELECT line_id, file_name, line, t[3] AS sign_token,
           if(regexp_full_match(t[1], '[+-]?[0-9]+'), try_cast(t[1] AS BIGINT), NULL) AS src,
           if(regexp_full_match(t[2], '[+-]?[0-9]+'), try_cast(t[2] AS BIGINT), NULL) AS dst,
           CASE WHEN starts_with(line, '%') THEN 'comment'
                WHEN coalesce(array_to_string(t[3:], ''), '') = '' THEN 'too_few_tokens'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
                ELSE 'loaded' END AS outcome
    FROM split_edges)"""

CHANGES = """
changes AS (
    SELECT DISTINCT *, timezone('UTC', changed_at) AS utc FROM edge_changes
    WHERE dst IS NOT NULL AND mark IN ('friend', 'foe', 'remove')),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY utc DESC, change_id DESC) = 1)"""
