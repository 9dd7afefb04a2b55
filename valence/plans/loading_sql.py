"""DuckDB reference queries for the loading jobs."""

from valence.plans.shared_sql import EDGES, PARSED_LINES, STORED_GRAPH, VERTICES

LOAD_VERTEX_FILE_SQL = f"""
WITH {PARSED_LINES}
SELECT DISTINCT id FROM parsed_vertices WHERE id IS NOT NULL"""

LOAD_EDGE_FILE_SQL = f"""
WITH {PARSED_LINES}
SELECT src, dst, sign_token = '+1' AS is_friend FROM parsed_edges WHERE outcome = 'loaded'"""

REJECTED_INPUT_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT 'vertex_lines' AS source, line_id, line, 'bad_id' AS reason
FROM parsed_vertices WHERE id IS NULL
UNION ALL
SELECT 'edge_lines', line_id, line, outcome
FROM parsed_edges WHERE outcome NOT IN ('comment', 'loaded')"""

SIGN_TOKEN_AUDIT_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name, sign_token, count(*) AS line_count,
       sign_token = '+1' AS is_friend, sign_token IN ('+1', '-1') AS is_standard
FROM parsed_edges WHERE outcome = 'loaded' GROUP BY file_name, sign_token"""

CRAWL_FILE_OVERLAP_SQL = f"""
WITH {PARSED_LINES},
loaded AS (
    SELECT file_name, concat_ws(' ', src, dst, sign_token = '+1') AS edge
    FROM parsed_edges WHERE outcome = 'loaded'),
spread AS (SELECT edge, count(DISTINCT file_name) AS files FROM loaded GROUP BY edge)
SELECT file_name, count(*) AS edge_count, count(DISTINCT edge) AS distinct_edges,
       count(DISTINCT edge) FILTER (files > 1) AS shared_edges
FROM loaded JOIN spread USING (edge) GROUP BY file_name"""

ASSEMBLE_GRAPH_SQL = f"""
WITH {VERTICES},
unlisted AS (
    (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges) EXCEPT FROM vertices)
SELECT (SELECT count(*) FROM vertices) AS vertex_count,
       (SELECT count(*) FROM (SELECT id FROM vertex_list GROUP BY id HAVING count(*) > 1))
           AS repeated_ids,
       count(*) AS edge_count,
       count(*) FILTER (is_friend IS NULL) AS null_signs,
       count(*) FILTER (src = dst) AS self_loops,
       count(*) - count(DISTINCT (src, dst)) AS parallel_edges,
       count(*) FILTER (src IN (FROM unlisted) OR dst IN (FROM unlisted)) AS dangling_edges,
       (SELECT count(*) FROM unlisted) AS unlisted_vertices
FROM signed_edges"""

COMPLETE_VERTEX_LIST_SQL = """
SELECT id, id NOT IN (SELECT id FROM vertex_list) AS added
FROM (SELECT id FROM vertex_list
      UNION SELECT src FROM signed_edges
      UNION SELECT dst FROM signed_edges)"""

EXPORT_GRAPH_FILES_SQL = f"""
WITH {VERTICES}, {EDGES}
SELECT 'vertices' AS file_kind, id::VARCHAR AS line FROM vertices
UNION ALL SELECT 'edges', concat_ws(' ', src, dst, if(is_friend, '+1', '-1')) FROM edges"""

SIGNED_SUBGRAPHS_SQL = f"""
WITH {STORED_GRAPH}
SELECT 'friend' AS sign, count(*) AS vertex_count,
       (SELECT count(*) FROM edges WHERE is_friend) AS edge_count,
       count(*) FILTER (friend_in + friend_out = 0) AS isolated_count
FROM profile
UNION ALL
SELECT 'foe', count(*), (SELECT count(*) FROM edges WHERE NOT is_friend),
       count(*) FILTER (foe_in + foe_out = 0)
FROM profile"""

COLLAPSE_PARALLEL_EDGES_SQL = f"""
WITH {EDGES}
SELECT src, dst, count(*) FILTER (is_friend) AS friend_rows,
       count(*) FILTER (NOT is_friend) AS foe_rows, count(DISTINCT is_friend) = 2 AS conflicting
FROM edges WHERE src <> dst GROUP BY src, dst"""

RENUMBER_GRAPH_SQL = f"""
WITH {EDGES},
everyone AS (SELECT id FROM vertex_list UNION SELECT unnest([src, dst]) FROM edges),
indexes AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS index FROM everyone)
SELECT row_number() OVER (ORDER BY s.index, d.index, is_friend) - 1 AS position,
       s.index AS src_index, d.index AS dst_index, is_friend
FROM edges JOIN indexes s ON s.id = src JOIN indexes d ON d.id = dst"""
