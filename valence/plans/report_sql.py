"""DuckDB reference queries for the network report and its parts."""

from valence.plans.shared_sql import DEGREES, PARSED_LINES, STORED_GRAPH

_TOP_SOURCE_PER_SIGN = """
SELECT * FROM source_counts
QUALIFY row_number() OVER (PARTITION BY sign ORDER BY edge_count DESC, id) = 1"""

_REPORT_LINES = f"""
SELECT CASE kind WHEN 'total' THEN 'degree_dist'
                 WHEN 'friend_out' THEN 'out-degree_friend_dist'
                 WHEN 'foe_out' THEN 'out-degree_foe_dist'
                 ELSE kind || '-degree_dist' END AS result,
       degree::VARCHAR AS label, probability AS value
FROM distribution
UNION ALL SELECT 'avg_degree', 'Average degree', avg(total_degree) FROM profile HAVING count(*) > 0
UNION ALL SELECT 'max_degree', 'Maximum Degree', max(total_degree) FROM profile HAVING count(*) > 0
UNION ALL SELECT 'vertex_max_' || sign, id::VARCHAR, edge_count FROM ({_TOP_SOURCE_PER_SIGN})
UNION ALL SELECT 'avg_ratio', '0', avg(friends / foes) FROM given
          WHERE friends > 0 AND foes > 0 HAVING count(*) > 0"""

NETWORK_REPORT_SQL = f"""
WITH {PARSED_LINES},
vertices AS (SELECT DISTINCT id FROM parsed_vertices WHERE id IS NOT NULL),
edges AS (
    SELECT src, dst, sign_token = '+1' AS is_friend FROM parsed_edges WHERE outcome = 'loaded'),
{DEGREES}
{_REPORT_LINES}"""

STORED_GRAPH_REPORT_SQL = f"WITH {STORED_GRAPH} {_REPORT_LINES}"

TOTAL_DEGREE_DISTRIBUTION_SQL = f"""
WITH {STORED_GRAPH}
SELECT degree, probability FROM distribution WHERE kind = 'total'"""

IN_OUT_DEGREE_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH}
SELECT kind, degree, probability FROM distribution WHERE kind IN ('in', 'out')"""

SIGNED_OUT_DEGREE_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH}
SELECT replace(kind, '_out', '') AS sign, degree, probability
FROM distribution WHERE kind IN ('friend_out', 'foe_out')"""

DISTRIBUTION_PLOT_SERIES_SQL = f"""
WITH {STORED_GRAPH}
SELECT kind, degree, probability, log10(probability) AS log10_probability
FROM distribution
JOIN (VALUES ('in', 500), ('out', 420), ('friend_out', 401), ('foe_out', 250)) AS t(kind, largest)
    USING (kind)
WHERE degree <= largest"""

AVERAGE_AND_MAX_DEGREE_SQL = f"""
SELECT label, value FROM ({STORED_GRAPH_REPORT_SQL}) WHERE result IN ('avg_degree', 'max_degree')"""

MOST_FRIENDS_AND_FOES_SQL = f"WITH {STORED_GRAPH} {_TOP_SOURCE_PER_SIGN}"

AVERAGE_FRIEND_FOE_RATIO_SQL = f"""
WITH {STORED_GRAPH}
SELECT count(*) AS mixed_sources, avg(friends / foes) AS avg_ratio
FROM given WHERE friends > 0 AND foes > 0 HAVING count(*) > 0"""
