-- The number of open sessions can only reach a new high at a start or at the top of an hour.
WITH moments AS (
    SELECT start_time AS ts FROM sessions UNION SELECT date_trunc('hour', start_time) FROM sessions
),
begun AS (SELECT DISTINCT start_time, count(*) OVER (ORDER BY start_time) AS n FROM sessions),
ended AS (SELECT DISTINCT end_time, count(*) OVER (ORDER BY end_time) AS n FROM sessions),
levels AS (
    SELECT ts, date_trunc('hour', ts) AS hour_start, coalesce(begun.n, 0) - coalesce(ended.n, 0) AS level
    FROM moments ASOF LEFT JOIN begun ON ts >= start_time ASOF LEFT JOIN ended ON ts > end_time
),
starts AS (SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS started FROM sessions GROUP BY 1)
SELECT hour_start, started, max(level) AS peak_open, first(ts ORDER BY level DESC, ts) AS peak_time
FROM starts JOIN levels USING (hour_start)
GROUP BY ALL
