"""DuckDB reference queries for the change feed batch jobs."""

from valence.plans.shared_sql import CHANGES, DEGREES, EDGES, STORED_GRAPH, VERTICES

MERGE_EDGE_CHANGES_SQL = f"""
WITH {CHANGES}
SELECT src, dst, mark = 'friend' AS is_friend, utc AS changed_at
FROM last_changes WHERE mark <> 'remove'
UNION ALL
SELECT src, dst, coalesce(is_friend, false), NULL
FROM signed_edges ANTI JOIN last_changes USING (src, dst)"""

_MERGED_GRAPH = f"{VERTICES}, edges AS ({MERGE_EDGE_CHANGES_SQL}), {DEGREES}"

INCREMENTAL_DEGREE_REFRESH_SQL = f"""
WITH {_MERGED_GRAPH}
SELECT id, in_degree, friend_out, foe_out, total_degree FROM profile"""

_MARK_INTERVALS = f"""{CHANGES},
turns AS (
    SELECT * FROM changes
    QUALIFY mark IS DISTINCT FROM lag(mark) OVER (PARTITION BY src, dst ORDER BY utc, change_id)),
spells AS (
    SELECT *, lead(utc) OVER pair AS ended, lead(mark, 1, 'none') OVER pair AS next_mark
    FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY utc, change_id))"""

RELATION_HISTORY_SQL = f"""
WITH {_MARK_INTERVALS}
SELECT change_id, src, dst, mark = 'friend' AS is_friend, utc AS valid_from, ended AS valid_to
FROM spells WHERE mark <> 'remove'"""

MARK_TRANSITIONS_SQL = f"""
WITH {_MARK_INTERVALS}
SELECT mark, next_mark, count(*) AS change_count,
       avg(epoch_us(ended) - epoch_us(utc)) / 1e6 AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY mark) AS share
FROM spells GROUP BY mark, next_mark"""

FEED_LATENESS_PROFILE_SQL = """
WITH delays AS (
    SELECT change_id, (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay
    FROM edge_changes),
bands AS (
    SELECT if(delay < 1, 0, 2 ** floor(log2(greatest(delay, 1))))::BIGINT AS delay_low,
           count(DISTINCT change_id) AS change_count, count(*) - change_count AS redeliveries
    FROM delays GROUP BY 1)
SELECT *, sum(change_count) OVER (ORDER BY delay_low DESC) / sum(change_count) OVER () AS tail_share
FROM bands"""

MONTHLY_NETWORK_SNAPSHOTS_SQL = f"""
WITH {VERTICES}, {EDGES}, {CHANGES},
months AS (SELECT DISTINCT date_trunc('month', utc)::DATE AS month_start FROM changes),
deciding AS (
    SELECT month_start, src, dst, mark
    FROM months JOIN changes ON utc < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, src, dst ORDER BY utc DESC, change_id DESC) = 1),
graphs AS (
    SELECT month_start, src, dst, mark = 'friend' AS is_friend FROM deciding WHERE mark <> 'remove'
    UNION ALL
    SELECT * FROM (FROM months, edges) ANTI JOIN deciding USING (month_start, src, dst)),
degrees AS (
    SELECT month_start, id, count(edge) AS degree
    FROM (FROM months, vertices)
    LEFT JOIN (SELECT month_start, unnest([src, dst]) AS id, 1 AS edge FROM graphs)
        USING (month_start, id)
    GROUP BY ALL),
given AS (
    SELECT month_start, src, count(*) FILTER (is_friend) AS friends,
           count(*) FILTER (NOT is_friend) AS foes
    FROM graphs GROUP BY ALL),
edge_figures AS (
    SELECT month_start, sum(friends) AS friends, sum(foes) AS foes,
           avg(friends / foes) FILTER (friends > 0 AND foes > 0) AS avg_ratio
    FROM given GROUP BY month_start),
degree_figures AS (
    SELECT month_start, avg(degree) AS avg_degree, max(degree) AS max_degree
    FROM degrees GROUP BY month_start)
SELECT month_start, coalesce(friends, 0)::BIGINT AS friend_edges,
       coalesce(foes, 0)::BIGINT AS foe_edges, avg_degree, max_degree, avg_ratio
FROM months
LEFT JOIN edge_figures USING (month_start)
LEFT JOIN degree_figures USING (month_start)"""

DEGREE_DISTRIBUTION_DRIFT_SQL = f"""
WITH earlier AS (WITH {STORED_GRAPH} SELECT id, kind, degree AS was FROM degrees),
later AS (WITH {_MERGED_GRAPH} SELECT id, kind, degree AS now FROM degrees),
steps AS (
    SELECT kind, was AS degree, 1 AS step FROM earlier UNION ALL SELECT kind, now, -1 FROM later),
gaps AS (
    SELECT kind, max(abs(gap)) AS gap
    FROM (SELECT kind, sum(step) OVER (PARTITION BY kind ORDER BY degree) AS gap FROM steps)
    GROUP BY kind)
SELECT kind, avg(was) AS mean_before, avg(now) AS mean_after,
       count(*) FILTER (was <> now) AS changed_vertices, gap / count(*) AS ks_distance
FROM earlier JOIN later USING (id, kind) JOIN gaps USING (kind) GROUP BY kind, gap"""

PREFERENTIAL_ATTACHMENT_CURVE_SQL = f"""
WITH {STORED_GRAPH}, {CHANGES},
gains AS (
    SELECT dst AS id, mark FROM changes ANTI JOIN edges USING (src, dst) WHERE mark <> 'remove'
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY utc, change_id) = 1)
SELECT if(in_degree = 0, 0, 2 ** floor(log2(greatest(in_degree, 1))))::BIGINT AS band_low,
       count(DISTINCT id) AS vertex_count,
       count(*) FILTER (mark = 'friend') AS friend_gains,
       count(*) FILTER (mark = 'foe') AS foe_gains,
       count(mark) / count(DISTINCT id) AS gains_per_vertex
FROM profile LEFT JOIN gains USING (id) GROUP BY 1"""
