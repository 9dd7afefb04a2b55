"""DuckDB reference queries for the degree jobs."""

from valence.plans.shared_sql import DEGREES, STORED_GRAPH

VERTEX_DEGREE_PROFILE_SQL = f"""
WITH {STORED_GRAPH}
SELECT id, in_degree, out_degree, total_degree, friend_out, foe_out FROM profile"""

EDGES_PER_SOURCE_SQL = (
    f"WITH {STORED_GRAPH} SELECT sign, id, edge_count FROM source_counts"
)

FRIEND_FOE_RATIOS_SQL = f"""
WITH {STORED_GRAPH}
SELECT id, friends, foes, friends / foes AS ratio FROM given WHERE friends > 0 AND foes > 0"""

VERTEX_SIGN_CLASSES_SQL = f"""
WITH {STORED_GRAPH}
SELECT CASE WHEN total_degree = 0 THEN 'isolated'
            WHEN out_degree = 0 THEN 'target_only'
            WHEN foe_out = 0 THEN 'friend_only'
            WHEN friend_out = 0 THEN 'foe_only'
            ELSE 'mixed' END AS sign_class,
       count(*) AS vertex_count, count(*) / (SELECT count(*) FROM vertices) AS share
FROM profile GROUP BY 1"""

RATIO_BY_ACTIVITY_BAND_SQL = f"""
WITH {STORED_GRAPH}
SELECT (2 ** floor(log2(friends + foes)))::BIGINT AS band_low, count(*) AS source_count,
       count(ratio) AS mixed_sources, sum(foes) / sum(friends + foes) AS foe_share,
       avg(ratio) AS avg_ratio, median(ratio) AS median_ratio
FROM (SELECT *, if(friends > 0 AND foes > 0, friends / foes, NULL) AS ratio FROM given)
GROUP BY 1"""

TOP_VERTICES_BY_DEGREE_SQL = f"""
WITH {STORED_GRAPH}
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY degree DESC, id))::INT AS position,
       id, degree
FROM (FROM degrees
      UNION ALL SELECT id, 'friend_in', friend_in FROM profile
      UNION ALL SELECT id, 'foe_in', foe_in FROM profile)
WHERE degree > 0 QUALIFY position <= 100"""

VERTEX_REPUTATION_RANKS_SQL = f"""
WITH {STORED_GRAPH},
scores AS (
    SELECT id, count(DISTINCT src) FILTER (is_friend) AS fans,
           count(DISTINCT src) FILTER (NOT is_friend) AS critics, fans - critics AS score
    FROM vertices LEFT JOIN (FROM edges WHERE src <> dst) ON dst = id GROUP BY id)
SELECT *, rank() OVER (ORDER BY score DESC) AS score_rank,
       cume_dist() OVER (ORDER BY score) AS percentile
FROM scores"""

SIGNED_IN_DEGREE_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH}
SELECT sign, degree, count(*) AS vertex_count,
       count(*) / (SELECT count(*) FROM vertices) AS probability
FROM (SELECT 'friend' AS sign, friend_in AS degree FROM profile
      UNION ALL SELECT 'foe', foe_in FROM profile)
GROUP BY sign, degree"""

DEGREE_TAIL_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH},
totals AS (SELECT kind, count(*) AS n, sum(degree) AS ends FROM degrees GROUP BY kind)
SELECT d.kind, d.degree, sum(t.vertex_count)::BIGINT AS tail_vertices,
       sum(t.vertex_count) / n AS tail_probability,
       sum(t.vertex_count * t.degree) / nullif(ends, 0) AS tail_edge_share
FROM distribution d
JOIN distribution t ON t.kind = d.kind AND t.degree >= d.degree
JOIN totals ON totals.kind = d.kind
GROUP BY d.kind, d.degree, n, ends"""

LOG_BINNED_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH},
binned AS (
    SELECT kind, if(degree = 0, 0, 2 ** floor(log2(greatest(degree, 1))))::BIGINT AS bin_low,
           greatest(2 * bin_low - 1, 0) AS bin_high
    FROM degrees)
SELECT kind, bin_low, bin_high, count(*) AS vertex_count,
       count(*) / (SELECT count(*) FROM vertices) / (bin_high - bin_low + 1) AS density
FROM binned GROUP BY kind, bin_low, bin_high"""

DEGREE_SPIKES_SQL = f"""
WITH {STORED_GRAPH},
compared AS (
    SELECT kind, degree, vertex_count,
           (SELECT coalesce(sum(vertex_count), 0) FROM distribution n
            WHERE n.kind = d.kind AND abs(n.degree - d.degree) BETWEEN 1 AND 5
           ) / 10 AS expected_count
    FROM distribution d WHERE degree > 5)
SELECT *, vertex_count >= 2 * expected_count
          AND vertex_count - expected_count >= 5 * sqrt(expected_count + 1) AS is_spike
FROM compared"""

JOINT_DEGREE_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH}
SELECT pairing, first_degree, second_degree, count(*) AS vertex_count,
       count(*) / (SELECT count(*) FROM vertices) AS probability,
       count(*) / sum(count(*)) OVER (PARTITION BY pairing, first_degree) AS conditional_probability
FROM (SELECT 'in_out' AS pairing, in_degree AS first_degree, out_degree AS second_degree
      FROM profile
      UNION ALL SELECT 'friend_foe', friend_out, foe_out FROM profile)
GROUP BY pairing, first_degree, second_degree"""

DEGREE_SUMMARY_STATISTICS_SQL = f"""
WITH {STORED_GRAPH},
ordered AS (
    SELECT *, 1000 * row_number() OVER (PARTITION BY kind ORDER BY degree) AS reached,
           count(*) OVER (PARTITION BY kind) AS n
    FROM degrees)
SELECT kind, avg(degree) AS mean_degree, stddev_pop(degree) AS stddev_degree,
       min(degree) FILTER (reached >= 500 * n) AS p50,
       min(degree) FILTER (reached >= 900 * n) AS p90,
       min(degree) FILTER (reached >= 990 * n) AS p99,
       min(degree) FILTER (reached >= 999 * n) AS p999,
       max(degree) AS max_degree
FROM ordered GROUP BY kind"""

DEGREE_INEQUALITY_SQL = f"""
WITH {STORED_GRAPH},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY degree DESC) AS place,
           count(*) OVER (PARTITION BY kind) AS n
    FROM degrees),
totals AS (
    SELECT kind, count(*) AS n, nullif(sum(degree), 0) AS ends,
           sum(degree) FILTER (place <= ceil(ordered.n / 100)) AS top_ends
    FROM ordered GROUP BY kind),
differences AS (
    SELECT kind, sum(x.vertex_count * y.vertex_count * abs(x.degree - y.degree)) AS difference
    FROM distribution x JOIN distribution y USING (kind) GROUP BY kind),
entropies AS (
    SELECT kind, sum(probability * ln(1 / probability)) AS entropy FROM distribution GROUP BY kind)
SELECT kind, difference / (2 * n * ends) AS gini, top_ends / ends AS top_percent_share, entropy
FROM totals JOIN differences USING (kind) JOIN entropies USING (kind)"""

POWER_LAW_FIT_SQL = f"""
WITH {STORED_GRAPH},
tails AS (
    SELECT m.kind, m.degree, count(*) AS different, sum(t.vertex_count)::BIGINT AS n,
           1 + n / sum(t.vertex_count * ln(t.degree / (m.degree - 0.5::DOUBLE))) AS alpha
    FROM (FROM distribution WHERE degree > 0) m
    JOIN distribution t ON t.kind = m.kind AND t.degree >= m.degree
    GROUP BY m.kind, m.degree),
fits AS (
    SELECT m.kind, m.degree AS min_degree, m.n AS tail_vertices, m.alpha,
           max(abs(t.n / m.n - ((t.degree - 0.5::DOUBLE) / (m.degree - 0.5)) ** (1 - m.alpha)))
               AS ks_distance
    FROM tails m JOIN tails t ON t.kind = m.kind AND t.degree >= m.degree
    WHERE m.n >= 50 AND m.different >= 5 GROUP BY ALL)
SELECT * FROM fits
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY ks_distance, min_degree) = 1"""

MAPPED_TABLE_DISTRIBUTIONS_SQL = f"""
WITH vertices AS (SELECT o_orderkey AS id FROM orders),
edges AS (
    SELECT l_orderkey AS src, l_partkey AS dst, coalesce(l_returnflag, 'R') <> 'R' AS is_friend
    FROM lineitem WHERE l_partkey IS NOT NULL),
{DEGREES}
SELECT kind, degree, probability FROM distribution"""
