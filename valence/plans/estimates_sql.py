"""DuckDB reference query for the only approximate job whose result happens to be exact."""

from valence.plans.shared_sql import SIMPLE_GRAPHS

APPROX_SIMILAR_FRIEND_LISTS_SQL = f"""
WITH {SIMPLE_GRAPHS},
lists AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM friend_arcs QUALIFY size >= 5)
SELECT x.src AS id_a, y.src AS id_b, count(*) / (x.size + y.size - count(*)) AS jaccard
FROM lists x JOIN lists y ON x.dst = y.dst AND x.src < y.src
GROUP BY x.src, y.src, x.size, y.size HAVING 10 * count(*) >= 7 * (x.size + y.size - count(*))"""
