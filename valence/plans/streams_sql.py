"""DuckDB SQL reference queries for the final output of the streaming jobs."""

from valence.plans.shared_sql import CHANGES, PARSED_LINES, STORED_GRAPH

STREAM_EDGE_FILE_INGEST_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name,
       count(*) FILTER (outcome = 'comment') AS comment_lines,
       count(*) FILTER (outcome = 'loaded' AND sign_token = '+1') AS friend_edges,
       count(*) FILTER (outcome = 'loaded' AND sign_token <> '+1') AS foe_edges,
       count(*) FILTER (outcome NOT IN ('comment', 'loaded')) AS rejected_lines
FROM parsed_edges GROUP BY file_name"""

STREAM_DEGREE_DISTRIBUTIONS_SQL = f"""
WITH {STORED_GRAPH}
SELECT kind, degree, probability FROM distribution"""

STREAM_FRIEND_FOE_RATIOS_SQL = f"""
WITH {CHANGES}
SELECT src AS id, count(*) FILTER (mark = 'friend') AS friends,
       count(*) FILTER (mark = 'foe') AS foes, nullif(friends, 0) / nullif(foes, 0) AS ratio
FROM last_changes WHERE mark <> 'remove' GROUP BY src"""

STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {CHANGES}
SELECT date_trunc('hour', utc) AS hour_start,
       count(*) FILTER (mark = 'friend') AS friend_marks,
       count(*) FILTER (mark = 'foe') AS foe_marks,
       count(*) FILTER (mark = 'remove') AS removals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_changes
FROM changes GROUP BY 1"""

STREAM_DAILY_LEADERS_SQL = f"""
WITH {CHANGES}
SELECT * FROM (
    SELECT utc::DATE AS change_date, mark, src AS id, count(DISTINCT dst) AS target_count
    FROM changes WHERE mark <> 'remove' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY change_date, mark ORDER BY target_count DESC, id) = 1"""

STREAM_FOE_BURSTS_SQL = f"""
WITH {CHANGES}
SELECT dst, time_bucket(INTERVAL 15 MINUTE, utc) - to_minutes(back) AS window_start,
       count(DISTINCT src) AS source_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM changes WHERE mark = 'foe' AND src <> dst)
GROUP BY 1, 2 HAVING source_count >= 5"""

STREAM_MARKING_SESSIONS_SQL = f"""
WITH {CHANGES},
paused AS (
    SELECT *, utc > lag(utc) OVER (PARTITION BY src ORDER BY utc) + INTERVAL 30 MINUTE AS pause
    FROM changes),
numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY src ORDER BY utc) AS sitting FROM paused)
SELECT src, min(utc) AS first_at, max(utc) AS last_at, count(*) AS change_count,
       count(*) FILTER (mark = 'foe') AS foe_marks
FROM numbered GROUP BY src, sitting"""

STREAM_FOE_RETALIATION_SQL = f"""
WITH {CHANGES},
foe_marks AS (FROM changes WHERE mark = 'foe' AND src <> dst)
SELECT c.change_id, a.change_id AS answer_id, c.src, c.dst,
       (epoch_us(a.utc) - epoch_us(c.utc)) // 1000000 AS delay_seconds
FROM foe_marks c JOIN foe_marks a ON a.src = c.dst AND a.dst = c.src
WHERE a.utc > c.utc AND a.utc <= c.utc + INTERVAL 24 HOUR"""

STREAM_CHANGE_SCREENING_SQL = """
SELECT DISTINCT change_id,
       CASE WHEN dst IS NULL THEN 'no_target'
            WHEN coalesce(mark, '') NOT IN ('friend', 'foe', 'remove') THEN 'bad_mark'
            WHEN src NOT IN (FROM vertex_list) OR dst NOT IN (FROM vertex_list)
                THEN 'unlisted_vertex'
            ELSE 'accepted' END AS verdict
FROM edge_changes"""
